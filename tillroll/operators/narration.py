"""Generate report summaries with LLMs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.periods import REPORT_KEYS
from tillroll.operators.report import data_block, render_report_tables
from tillroll.runtime import materialize
from tillroll.sources.narrators import Narrator, CompletionRequest

SYSTEM_MESSAGE = "You are a retail data analyst."
MAX_TOKENS = 500
TEMPERATURE = 0.7
PROMPT_TEMPLATE = """\
The tables below are the complete %s sales results of a retail chain for the period labelled %s.
They are your only source. Quote ids and figures exactly as they stand, and never invent an id, a figure or a trend.

%s

Brief the chain's managers in plain business language, under these five headings and in this order:
1. Executive Summary: how the period went, in no more than three sentences.
2. Sales Highlights: bullets on the leading products and cities and on the movement from week to week.
3. Consumer Behavior: bullets on what shoppers bought most regularly.
4. External Influences: bullets on how holidays, weather and discounts went with the size of a sale.
5. Strategic Recommendations: next steps that the tables support."""


def build_prompts(
    report: DataFrame, max_tokens: int = MAX_TOKENS, temperature: float = TEMPERATURE
) -> DataFrame:
    """Build one LLM request per period of a ``build_period_report`` result, using only that period's tables."""
    blocks = render_report_tables(report).select(
        *REPORT_KEYS, data_block().alias("data_block")
    )
    return blocks.withColumns(
        {
            "system_message": F.lit(SYSTEM_MESSAGE),
            "prompt": F.format_string(PROMPT_TEMPLATE, *REPORT_KEYS, "data_block"),
            "max_tokens": F.lit(max_tokens),
            "temperature": F.lit(float(temperature)),
        }
    )


def _call_with_fallback(
    request: CompletionRequest, generators: Sequence[Narrator]
) -> tuple[str | None, str | None, str | None]:
    errors = []
    for generator in generators:
        try:
            summary = generator.narrate(request)
            return (
                generator.name,
                summary,
                f"{generator.name}: empty reply" if summary is None else None,
            )
        except Exception as error:
            errors.append(f"{generator.name}: {error}")
    return None, None, "; ".join(errors)


def narrate(
    prompts: DataFrame, generators: Sequence[Narrator], parallel_calls: int = 4
) -> DataFrame:
    """Return each period's ``llm_summary`` and ``model`` from the first text generator that doesn't raise.

    If every generator raises, or the response has no text, the summary is null and ``error`` gives the reason; other
    periods are unaffected. At most ``parallel_calls`` requests run concurrently. The result is materialised because
    recomputing it would repeat paid, non-deterministic LLM calls.
    """
    if not generators:
        raise ValueError("At least one narrator is needed.")

    def generate_summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            requests = batch[list(CompletionRequest._fields)].itertuples(index=False)
            responses = [
                _call_with_fallback(CompletionRequest(*request), generators)
                for request in requests
            ]
            yield batch[list(REPORT_KEYS)].join(
                pd.DataFrame(responses, batch.index, ["model", "llm_summary", "error"])
            )

    requests = prompts.select(*REPORT_KEYS, *CompletionRequest._fields).repartition(
        parallel_calls, *REPORT_KEYS
    )
    schema = "report_type string, report_date string, model string, llm_summary string, error string"
    return materialize(requests.mapInPandas(generate_summaries, schema))
