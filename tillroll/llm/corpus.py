"""Helpers for reading corpus tables, counting words and assigning document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.steps import materialize_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def anti_join_keys(
    documents: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Drop rows whose ``key`` is in the single-column ``excluded_keys``, preserving all columns regardless of name."""
    keyed_rows = documents.select(key.alias("key"), F.struct("*").alias("row"))
    return keyed_rows.join(
        materialize_lookup(excluded_keys.toDF("key").distinct()), "key", "left_anti"
    ).select("row.*")


class KeyedCorpus:
    """Documents with a ``key`` for joining results back to the input rows.

    The key is ``doc_id`` if that column is unique and non-null. Otherwise it is a surrogate key hashed from the id and
    text, so duplicate rows count as one document and different texts with the same id remain separate.
    """

    def __init__(self, documents: DataFrame) -> None:
        self._documents = documents
        self._has_unique_ids = (
            documents.groupBy("doc_id")
            .count()
            .filter("count > 1 OR doc_id IS NULL")
            .isEmpty()
        )
        self._key = (
            F.col("doc_id").cast("bigint")
            if self._has_unique_ids
            else F.xxhash64("doc_id", null_to_empty("text"))
        )

    @property
    def rows(self) -> DataFrame:
        """The ``key``, ``doc_id`` and non-null ``text`` of every input row."""
        return self._documents.select(
            self._key.alias("key"),
            F.col("doc_id").cast("bigint"),
            null_to_empty("text").alias("text"),
        )

    @property
    def texts(self) -> DataFrame:
        """``rows``, deduplicated to one row per document."""
        return self.rows if self._has_unique_ids else self.rows.distinct()

    def without(self, keys: DataFrame) -> DataFrame:
        """Return the deduplicated documents whose key is not in ``keys``, with all input columns."""
        remaining = anti_join_keys(self._documents, self._key, keys)
        if self._has_unique_ids:
            return remaining
        keyed_rows = remaining.select(
            self._key.alias("key"), F.struct("*").alias("row")
        )
        return (
            keyed_rows.groupBy("key")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
            .select("row.*")
        )
