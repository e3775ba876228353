"""Column functions for SentencePiece encoding and decoding, backed by the ``tokenizers`` library.

The model file is read once and broadcast, and each worker builds its own tokenizer. In typical models no piece spans a
word boundary, so a worker encodes only uncached words, in multithreaded batches. This also makes it cheap enough to
verify every word against the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    WordCache,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from tillroll.llm.piece_model import SPACE_MARKER, PieceModel
from tillroll.llm.steps import broadcast_object

_SLICE_BYTES = 4 * 2**20
_BATCH_BYTES = 2**16
_SPACE = ord(" ")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class SentencePiece:
    """A unigram or BPE tokenizer loaded from ``path``. Each Python worker encodes with ``num_threads`` threads."""

    def __init__(self, spark: SparkSession, path: str, num_threads: int = 2) -> None:
        content = Path(path).read_bytes()
        PieceModel.parse(content)
        self._codec = broadcast_object(spark, PieceCodec(content, num_threads))

    def encode(self, text: Column | str) -> Column:
        """Encode text into a struct of ``token_ids`` (without BOS or EOS tokens) and two validation flags.

        ``parity`` is true if both libraries agree on every word. On a mismatch, the ``sentencepiece`` ids are used.
        ``round_trip`` is true if the ids decode to the input, which fails if normalization changes the text or it
        contains the space marker U+2581. Null or empty text yields no ids. Special tokens such as ``<s>`` are treated
        as plain text. Memory usage scales with the longest text.
        """
        codec_bc = self._codec

        @F.arrow_udf("token_ids array<int>, parity boolean, round_trip boolean")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches, _SLICE_BYTES):
                ids, parity = codec_bc.value.encode(texts)
                round_trip = pc.equal(codec_bc.value.decode(ids), texts)
                yield pa.StructArray.from_arrays(
                    [ids, parity, round_trip], ["token_ids", "parity", "round_trip"]
                )
                # Arrow's memory pool retains freed memory, and the worker is reused for later jobs.
                pa.default_memory_pool().release_unused()

        return encode_pieces(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text.

        A null array decodes to an empty string. Control pieces and null ids are skipped, and invalid UTF-8 is replaced
        with U+FFFD. An out-of-vocabulary id raises an error.
        """
        codec_bc = self._codec

        @F.arrow_udf("string")
        def decode_pieces(batch: pa.Array) -> pa.Array:
            return codec_bc.value.decode(batch)

        return decode_pieces(ids)


class PieceCodec:
    """Encodes and decodes Arrow arrays. Serialized with the raw model bytes and initialized lazily on each worker."""

    def __init__(self, content: bytes, num_threads: int = 1) -> None:
        self._content = content
        self._threads = num_threads

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel.parse(self._content)

    @cached_property
    def _rebuilt(self) -> Tokenizer:
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(self._threads > 1).lower(),
            RAYON_NUM_THREADS=str(self._threads),
        )
        return self._model.tokenizer()

    @cached_property
    def _original(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces())

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.BooleanArray]:
        """Return the token ids for each text and whether both libraries agree on them."""
        words, offsets = (
            _words(texts)
            if self._model.keeps_words_apart
            else (texts, np.arange(len(texts) + 1))
        )
        dict_array = words.dictionary_encode()
        encoded = self._memo(dict_array.dictionary)
        ids_by_word = encoded.field("ids").take(dict_array.indices)
        mismatch_indices = pc.indices_nonzero(
            encoded.field("differs").take(dict_array.indices)
        ).to_numpy()
        parity = np.diff(np.searchsorted(mismatch_indices, offsets)) == 0
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets]
        ), pa.array(parity)

    def _encode_words(self, words: pa.Array) -> pa.StructArray:
        encoded = [pa.array([], _TOKEN_IDS_TYPE)]
        mismatches = []
        for batch in iter_text_slices([words], _BATCH_BYTES):
            strings = batch.to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self._rebuilt.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            expected_ids = self._original.encode(strings, num_threads=1)
            batch_mismatches = [
                actual != expected for actual, expected in zip(ids, expected_ids)
            ]
            encoded.append(
                pa.array(
                    expected_ids if any(batch_mismatches) else ids, _TOKEN_IDS_TYPE
                )
            )
            mismatches += batch_mismatches
        fields = [pa.concat_arrays(encoded), pa.array(mismatches, pa.bool_())]
        return pa.StructArray.from_arrays(fields, ["ids", "differs"])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        pieces = self._surfaces.take(ids.flatten()).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(
                pieces, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )
        prefix = b" " if self._model.adds_prefix else b""
        texts = [
            text.removeprefix(prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with each text's offset into the word array.

    The first space after each word is the delimiter. It is dropped because the model restores it as a prefix.
    """
    data, offsets = flatten_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        (data[1:] == _SPACE)
        & (data[:-1] != _SPACE)
        & (data[:-1] != SPACE_MARKER.encode()[-1])
    )
    is_split[offsets] = is_split[offsets - 1] = False
    splits = np.flatnonzero(is_split)
    splits_before = np.searchsorted(splits, offsets)
    word_offsets = np.insert(
        splits - np.arange(len(splits)), splits_before, offsets - splits_before
    )
    return unflatten_bytes(data[~is_split[:-1]], word_offsets).cast(
        pa.string()
    ), splits_before + np.arange(len(offsets))
