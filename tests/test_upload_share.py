"""Tests for the contribution of new uploads to each period's top ten products."""

from __future__ import annotations

from tests.support import collect_sorted_rows
from tillroll.operators.periods import Calendar
from tillroll.operators.report import build_period_report
from tillroll.plans.chain import Chain
from tillroll.runtime import materialize


def test_upload_share_reaggregates_only_ranked_products(
    spark, tmp_path, shuffled_bytes
):
    chain = Chain(spark, str(tmp_path), "retail")
    chain.import_history(
        spark.range(60_000).selectExpr(
            "date_add(date'2024-03-25', int(id % 15)) AS dt",
            "if(id % 1000 = 0, NULL, 5000000000 + id % 20011) AS product_id",
            "pmod(xxhash64(id), 50) AS sale_amount",
        )
    )
    calendar = Calendar.spanning(chain.table.read())
    report_df = materialize(build_period_report(chain.table.read(), calendar))

    bytes_before_baseline = shuffled_bytes()
    baseline_rows = collect_sorted_rows(chain.upload_share(calendar))
    bytes_after_baseline = shuffled_bytes()
    assert collect_sorted_rows(chain.upload_share(calendar, report_df)) == baseline_rows
    assert len(baseline_rows) == 50 and any(row[3] is None for row in baseline_rows)
    assert (
        shuffled_bytes() - bytes_after_baseline
        < (bytes_after_baseline - bytes_before_baseline) / 10
    )
