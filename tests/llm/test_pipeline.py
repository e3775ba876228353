"""End-to-end tests for the corpus pipeline. The texts and the credential are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.samples import (
    documents,
    mutate_words,
    edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillroll.llm.queries import PIECE_MODEL, tokenizer_path
from tillroll.llm.steps import materialize


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 100 + doc_id)) for doc_id in range(60)]
    dirty_rows = [
        (100, generate_text(100, 120).replace(" ", "### ")),
        (101, mutate_words(clean_rows[50][1], 1, 1)),
        (102, f"{generate_text(102, 300)} password=made-up-for-a-test"),
    ]
    docs_df = input_df = documents(
        spark, [*clean_rows, *dirty_rows, *edge_case_documents()]
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, "unused"))
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id"))
        )

    assert ids_by_stage[0] == Counter(
        [*range(60), 101, 102, -908, 906, 906, 906, 907, None, None]
    )
    assert (
        ids_by_stage[1]
        == ids_by_stage[2]
        == Counter([*range(60), 102, -908, 906, 906, None])
    )
    assert (
        ids_by_stage[3] == ids_by_stage[4]
        and ids_by_stage[3].keys() == ids_by_stage[2].keys()
        and {ids_by_stage[3][doc_id] for doc_id in range(60)} == {1, 2}
    )
    redacted = f"{generate_text(102, 300)} [REDACTED]"
    assert set(
        collect_sorted_rows(previous_df.filter("doc_id = 102"), "text", "n_chars")
    ) == {(redacted, len(redacted))}
    reference = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    )
    assert sorted(
        (reference.decode(token_ids),)
        for (token_ids,) in collect_sorted_rows(docs_df, "token_ids")
    ) == collect_sorted_rows(previous_df, "text")


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, generate_text(1, 60), None, None), (2, None)], [(1, True)])],
)
def test_pipeline_runs_from_input_directory(spark, tmp_path, rows, expected):
    documents(spark, rows, clashing=False).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "round_trip"
        )
        == expected
    )
