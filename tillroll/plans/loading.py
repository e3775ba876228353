"""Jobs that append or merge sales rows into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import as_lookup
from tillroll.operators.loads import LOAD_KEYS, classify_loads
from tillroll.operators.periods import has_valid_date, filter_valid_dates
from tillroll.sources.sales_table import SalesTable
from tillroll.sources.store import PartitionedTable
from tillroll.sources.tables import SCHEMAS, write_partitioned


def load_sales(sales: DataFrame, table: SalesTable, quarantine_path: str) -> None:
    """Append sales to their daily partitions. Write rows with an invalid ``dt`` unchanged to ``quarantine_path``."""
    table.append(filter_valid_dates(sales))
    write_partitioned(sales.filter(~has_valid_date(sales)), quarantine_path, by=[])


class LatestLoads:
    """A sales table in which re-uploading a file replaces its earlier loads.

    The table is partitioned by load week. Only partitions with incoming or superseded loads are rewritten.
    Each superseded load is replaced by one tombstone row (``is_marker``) to record that it was received.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = SCHEMAS["sales_history"]
    ) -> None:
        load_week = F.trunc(F.to_date("loaded_at"), "week")
        self._store = PartitionedTable(
            spark, path, f"{schema}, is_marker boolean", {"load_week": load_week}
        )

    def read(self) -> DataFrame:
        return self._store.read().filter("NOT is_marker").drop("is_marker")

    def superseded(self) -> DataFrame:
        """Return the keys of loads that were replaced by a later load."""
        return self._store.read().filter("is_marker").select(*LOAD_KEYS)

    def merge(self, incoming: DataFrame) -> None:
        """Merge complete loads into the table. The merge is idempotent and loads may arrive in any order."""
        self._store.recover()
        loads = as_lookup(classify_loads(self.read(), incoming))
        latest_loads = loads.filter("is_latest")
        inserts = incoming.join(latest_loads, list(LOAD_KEYS), "left_semi").selectExpr(
            "*", "false AS is_marker"
        )
        tombstones = loads.filter("NOT is_latest").selectExpr(
            *LOAD_KEYS, "true AS is_marker"
        )
        changed_loads = loads.filter("has_arrived OR NOT is_latest")

        def apply_changes(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(changed_loads, list(LOAD_KEYS), "left_anti")
            return unchanged.unionByName(inserts).unionByName(
                tombstones, allowMissingColumns=True
            )

        self._store.rewrite(self._store.partitions_of(changed_loads), apply_changes)
