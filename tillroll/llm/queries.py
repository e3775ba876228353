"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import null_to_empty, read_corpus_table
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.mixing import MixConfig, plan_mix
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.pieces import SentencePiece
from tillroll.llm.quality import evaluate_quality
from tillroll.llm.secret_scan import BASE_RULES, BlobLedger
from tillroll.llm.substring_dedup import remove_repeated_substrings
from tillroll.llm.token_counts import token_count
from tillroll.llm.toxicity import fit_toxicity
from tillroll.runtime import create_scratch_dir, ensure_min_partitions

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TRAINING_MIX = MixConfig(weights=(5, 2, 1), share=1.5, max_epochs=2)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100.

    Self-matches are excluded, and the distance is returned as ``score``.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0")
    ).withColumnRenamed("distance", "score")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50 bytes or more that appear in an earlier document.

    Returns each document's removal counts and a checksum of the remaining content.
    """
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids with the library parity and round-trip flags."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def encode_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``n_tokens`` and the ``SentencePiece.encode`` fields for each row."""
    model = SentencePiece(
        documents.sparkSession, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded = ensure_min_partitions(documents).select(
        "doc_id", "lang", "source", model.encode("text").alias("pieces")
    )
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(pieces.token_ids)) AS n_tokens",
        "pieces.*",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = token_count(
        spark, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir), "text"
    )
    return (
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
            counts.alias("counted"),
        )
        .select("doc_id", "n_bytes", "counted.*")
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_tokens",
            f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
            "n_chunks",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = ensure_min_partitions(documents).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the results of the rule-based and outlier filters."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a checksum of the base rule findings.

    If ``ledger_path`` points to the ledger of an earlier run, only new content is scanned.
    """

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = BlobLedger(
        spark, ledger_path or create_scratch_dir(spark, "ledger")
    ).scan(documents)
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
