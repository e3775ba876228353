"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs hundreds of bytes of memory per character, so long texts are encoded in overlapping chunks. Tokens
near a chunk boundary may be wrong, because the boundary can split a word or a special token. However, the tokenizer
first splits the text into *pre-tokens*, from left to right, and encodes each independently. Once two adjacent chunks
share a complete pre-token at the same offsets, the left chunk is correct up to that sync point and the right chunk
from it onwards, so they are spliced there. If the overlap contains no sync point, it is doubled until it does or the
text ends.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    WordCache,
    lengths_to_offsets,
    split_words,
    segment_sums,
    iter_text_slices,
)
from tillroll.llm.steps import broadcast_object

_SLICE_BYTES = 8 * 2**20
_BATCH_BYTES = 2**12
# A varied sample of words, used to detect whether whitespace between words affects tokenization.
_PROBE_WORDS = (
    "the",
    "New",
    "York",
    "'s",
    "1",
    "234",
    ",",
    "...",
    "\u00e9t\u00e9",
    "\u0301",
    "\u4e2d\u6587",
)
_PROBE_SEPARATORS = (" ", "  ", "\n", "\r\n", "\t", "\x0b", "\x0c")


def token_count(
    spark: SparkSession,
    path: str,
    text: Column | str,
    chunk_chars: int = 2**14,
    overlap_chars: int = 128,
) -> Column:
    """Count the tokens in ``text`` with the ``tokenizers`` file at ``path``, returning a struct with ``n_tokens``.

    No special tokens are added, and nothing is truncated or padded. ``n_chunks`` is the number of chunks spliced, and
    ``n_widenings`` is the number of times an overlap was doubled. A null or empty text has no tokens. The tokenizer's
    memory is bounded by the chunk size or the longest pre-token.
    """
    counter = broadcast_object(
        spark, TokenCounter(Path(path).read_text("utf-8"), chunk_chars, overlap_chars)
    )

    @F.arrow_udf("n_tokens bigint, n_chunks bigint, n_widenings bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            yield pa.StructArray.from_arrays(
                list(counter.value.count(texts)),
                ["n_tokens", "n_chunks", "n_widenings"],
            )

    return count_tokens(text)


class _Chunk:
    """The encoding of ``text[start:end]``."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.ids = encoding.ids
        self._offsets = encoding.offsets
        self._pre_tokens = encoding.word_ids

    def inner_pre_tokens(self, min_offset: int, max_offset: int) -> dict[tuple, int]:
        """Map each pre-token between two text offsets, keyed by ``(start, end, *ids)``, to its first token's index.

        The chunk's first and last pre-tokens are excluded, since the chunk boundaries may have altered them.
        """
        pre_tokens = {}
        first_index = bisect_left(self._offsets, (min_offset - self.start, 0))
        for word_id, group in groupby(
            range(first_index, len(self.ids)), self._pre_tokens.__getitem__
        ):
            indices = list(group)
            start = self.start + self._offsets[indices[0]][0]
            end = self.start + self._offsets[indices[-1]][1]
            if end > max_offset or word_id == self._pre_tokens[-1]:
                break
            if indices[0] and self._pre_tokens[indices[0] - 1] != word_id:
                pre_tokens[start, end, *self.ids[indices[0] : indices[-1] + 1]] = (
                    indices[0]
                )
        return pre_tokens


class TokenCounter:
    """Counts tokens in Arrow arrays. The tokenizer is serialised as JSON and loaded lazily on first use."""

    def __init__(
        self, tokenizer_json: str, chunk_chars: int, overlap_chars: int
    ) -> None:
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("The overlap must be positive and no longer than a chunk.")
        self._definition = tokenizer_json
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _margin(self) -> int:
        """The maximum number of characters that a special token split by a boundary can extend into a chunk."""
        return max(
            (
                len(token.content)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    @cached_property
    def _ignores_white_space(self) -> bool:
        def encode(text: str) -> list[int]:
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        probes = (
            (left, sep, right)
            for left in _PROBE_WORDS
            for sep in _PROBE_SEPARATORS
            for right in _PROBE_WORDS
        )
        return all(
            encode(sep + left + sep + right + sep) == encode(left) + encode(right)
            for left, sep, right in probes
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return a ``(3, len(texts))`` array of token, chunk and overlap widening counts."""
        is_long = (
            pc.utf8_length(texts).to_numpy() > self._chunk_chars + self._overlap_chars
        )
        counts = np.zeros((3, len(texts)), np.int64)
        counts[0, ~is_long], counts[1] = (
            self._count_single_chunks(texts.filter(~is_long)),
            1,
        )
        for row in np.flatnonzero(is_long):
            counts[:, row] = self._count_spliced(texts[row].as_py())
        return counts

    def _count_spliced(self, text: str) -> tuple[int, int, int]:
        left = _Chunk(self._tokenizer, text, 0, self._chunk_chars + self._overlap_chars)
        # n_tokens is the total before the last sync point, minus the current left chunk's tokens before that point.
        n_tokens = 0
        n_chunks = 1
        n_widenings = 0
        right_start = self._chunk_chars
        while left.end < len(text):
            right = _Chunk(
                self._tokenizer, text, right_start, left.end + self._chunk_chars
            )
            overlap = (right_start + self._margin, left.end - self._margin)
            left_indices, right_indices = left.inner_pre_tokens(
                *overlap
            ), right.inner_pre_tokens(*overlap)
            sync_point = next(
                (pre_token for pre_token in left_indices if pre_token in right_indices),
                None,
            )
            if sync_point is None:
                left = _Chunk(
                    self._tokenizer, text, left.start, 2 * left.end - right_start
                )
                n_widenings = n_widenings + 1
            else:
                n_tokens = (
                    n_tokens + left_indices[sync_point] - right_indices[sync_point]
                )
                n_chunks = n_chunks + 1
                left = right
                right_start = right.end - self._overlap_chars
        return n_tokens + len(left.ids), n_chunks, n_widenings

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray:
        """Count tokens in single-chunk texts, encoding each distinct word once if the tokenizer ignores whitespace."""
        if not self._ignores_white_space:
            return np.array(
                [
                    len(self._tokenizer.encode(text, add_special_tokens=False))
                    for text in texts.to_pylist()
                ]
            )
        words, codes, offsets = split_words(texts)
        return segment_sums(self._memo(words).to_numpy()[codes], offsets)

    def _count_words(self, words: pa.Array) -> pa.Array:
        token_counts = [np.zeros(0, np.int64)]
        for batch in iter_text_slices([words], _BATCH_BYTES):
            encoding = self._tokenizer.encode(
                " ".join(batch.to_numpy(zero_copy_only=False)), add_special_tokens=False
            )
            word_offsets = lengths_to_offsets(pc.utf8_length(batch).to_numpy() + 1)
            token_counts.append(
                np.diff(
                    np.searchsorted(
                        [start for start, _ in encoding.offsets], word_offsets
                    )
                )
            )
        return pa.array(np.concatenate(token_counts))
