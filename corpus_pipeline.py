"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Any column may contain nulls, rows may be
duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus_table
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.mixing import mix_documents
from tillroll.llm.quality import filter_by_quality
from tillroll.llm.queries import TRAINING_MIX, encode_documents
from tillroll.llm.secret_scan import BlobLedger
from tillroll.llm.steps import materialize
from tillroll.runtime import create_scratch_dir

REDACTED = "[REDACTED]"


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id per connected component (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(docs, width=5, threshold=0.8).representatives()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update ``n_chars``. All rows are kept; null texts stay null."""
    redacted_df = BlobLedger(spark, create_scratch_dir(spark, "ledger")).redact(
        docs, REDACTED
    )
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting each row zero, one or two times."""
    return mix_documents(docs, TRAINING_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, validated against the reference library and by round-trip decoding."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
