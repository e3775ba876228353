"""Analyze the LLM call log: which model answered each request, and how reliable each model is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import format_month
from tillroll.functions.json import cast_variant, as_type, variant_to_string
from tillroll.functions.keys import insight_key
from tillroll.operators.frames import get_latest_records, with_computed
from tillroll.operators.insights import OBJECT_ID_COLUMNS

REQUEST_KEYS = ("run_id", "bucket_name", "report_type", "report_date")


def with_parsed_response(calls: DataFrame, response: Column) -> DataFrame:
    """Add the first choice's ``llm_summary`` and ``finish_reason``, and the token ``usage``; null where absent."""
    first_choice = F.try_variant_get(
        "_reply.choices",
        "$[0]",
        "struct<finish_reason variant, message struct<content variant>>",
    )
    return (
        with_computed(
            calls, "_reply", variant_to_string(response, ["choices", "usage"])
        )
        .withColumns(
            {
                "llm_summary": cast_variant(first_choice["message"]["content"]),
                "finish_reason": cast_variant(first_choice["finish_reason"]),
                "usage": as_type(
                    F.col("_reply.usage"),
                    "struct<prompt_tokens bigint, completion_tokens bigint>",
                ),
            }
        )
        .drop("_reply")
    )


def resolve_fallback(calls: DataFrame) -> DataFrame:
    """Return one row per request, with the response of the first successful model in the fallback order.

    If all calls failed, ``error_text`` comes from the last one. Duplicate log entries for a call are counted once.
    """
    is_failed = F.col("error_text").isNotNull()
    requests = calls.groupBy(*REQUEST_KEYS).agg(
        F.min(
            F.when(
                ~is_failed, F.struct("model_rank", "call_id", "called_at", "response")
            )
        ).alias("winner"),
        F.max(F.when(is_failed, F.struct("model_rank", "call_id", "error_text"))).alias(
            "last_failure"
        ),
        F.count_distinct(F.when(is_failed, F.col("call_id"))).alias("failed_calls"),
    )
    return with_parsed_response(requests, F.col("winner.response")).selectExpr(
        *REQUEST_KEYS,
        "winner.model_rank",
        "winner.call_id",
        "winner.called_at",
        "llm_summary",
        "finish_reason",
        "failed_calls",
        "if(winner IS NULL, last_failure.error_text, NULL) AS error_text",
    )


def get_latest_narratives(calls: DataFrame) -> DataFrame:
    """Return the latest narrative by ``called_at`` for each bucket and insight key, across all requests."""
    narratives = (
        resolve_fallback(calls)
        .filter(F.col("llm_summary").isNotNull())
        .withColumn(
            "object_key", insight_key(F.col("report_type"), F.col("report_date"))
        )
        .select(
            *OBJECT_ID_COLUMNS,
            "called_at",
            "call_id",
            "report_type",
            "report_date",
            "llm_summary",
        )
    )
    return get_latest_records(narratives, OBJECT_ID_COLUMNS, ["called_at", "call_id"])


def model_reliability(calls: DataFrame) -> DataFrame:
    """Count failed, empty and truncated calls, and sum token usage, per month and fallback rank."""
    outcomes = with_parsed_response(
        calls, F.when(F.col("error_text").isNull(), F.col("response"))
    ).select(
        "call_id",
        format_month("called_at").alias("month"),
        "model_rank",
        F.expr("error_text IS NOT NULL AS failed"),
        F.expr("error_text IS NULL AND llm_summary IS NULL AS empty"),
        F.expr("finish_reason = 'length' AS truncated"),
        "usage.*",
    )
    return (
        outcomes.distinct()
        .groupBy("month", "model_rank")
        .agg(
            F.expr("count(*) AS call_count"),
            F.expr("count_if(failed) AS failed_calls"),
            F.expr("count_if(failed) / count(*) AS failure_rate"),
            F.expr("count_if(empty) AS empty_calls"),
            F.expr("count_if(truncated) AS truncated_calls"),
            F.expr("coalesce(sum(prompt_tokens), 0) AS prompt_tokens"),
            F.expr("coalesce(sum(completion_tokens), 0) AS completion_tokens"),
        )
    )
