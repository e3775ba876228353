"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df, read_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row size count blob draw content kept spans score secrets bucket copies rank pieces a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate mostly unique random words, twelve per line, some containing multibyte characters."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("etaoinshrdlucmwé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return "".join(
        word + (" " if index % 12 else "\n") for index, word in enumerate(words, 1)
    ).rstrip()


def mutate_words(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null and duplicate ids and rows, and null, empty, blank, periodic or non-BMP texts."""
    shared_text = generate_text(900, 70)
    return [
        *[(900, None), (901, ""), (902, " \t\r\n\x0b\x0c"), (903, "one"), (904, "ONE")],
        (905, "a\u00a0b \x00 \U0001f600"),
        *[
            (906, shared_text),
            (906, shared_text),
            (906, generate_text(901, 70)),
            (907, shared_text),
            (-908, generate_text(902, 60)),
        ],
        *[
            (None, generate_text(902, 60)),
            (None, generate_text(903, 60)),
            (None, None),
            (909, "ab" * 400),
            (2**62, "ba" * 300 + "c"),
        ],
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame from (id, text[, lang, source]) rows, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    full_rows = [(*(*row, "en", "web")[:4], len(row[1] or "")) for row in rows]
    return make_df(spark, DOCUMENTS_SCHEMA, full_rows).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


def sample_texts() -> list[tuple[int, str | None]]:
    return [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir("sf0.001"), "documents")
    ]
