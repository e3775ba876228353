"""Counts that describe a text, in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.corpus import WORD_PATTERN, null_to_empty
from tillroll.llm.expressions import let

SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


def text_statistics(text: Column | str) -> Column:
    """A struct of counts, which are all 0 for a null text. The cost is that of sorting the text's words.

    * ``n_words``, and ``word_chars``, the code points in them.
    * ``n_symbols``: characters typical of markup and tables. ``n_capitals``: upper-case letters.
    * ``n_lines``: lines with a word. ``n_dup_lines``: those equal to an earlier one.
    * ``n_repeat_words``: words inside a three-word window that the text has twice or more, the first time included.
    """
    text = null_to_empty(text)

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: let(lines, lambda kept: counts(words, kept)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side."""
    shifts = range(_WINDOW_WORDS)

    def window(_: Column, start: Column) -> Column:
        text = F.concat_ws(" ", *(words[start + shift] for shift in shifts))
        return F.struct(text.alias("text"), start.alias("start"))

    def covered(windows: Column) -> Column:
        def is_repeated(one: Column, place: Column) -> Column:
            before, after = (F.get(windows, place + step)["text"] for step in (-1, 1))
            return (one["text"] == before) | (one["text"] == after)

        starts = F.filter(windows, is_repeated)["start"]
        places = F.transform(
            starts, lambda start: F.array(*(start + shift for shift in shifts))
        )
        return F.size(F.array_distinct(F.flatten(places)))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    return let(F.sort_array(F.transform(first_words, window)), covered)
