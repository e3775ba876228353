"""Test token encoding and counting against the reference libraries. The garbled texts are synthetic."""

from __future__ import annotations

import random
import struct
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import (
    documents,
    edge_case_documents,
    generate_text,
    sample_texts,
)
from tests.support import assert_same_rows, data_dir, make_df, collect_sorted_rows
from tillroll.llm import piece_model, queries
from tillroll.llm.arrays import WordCache
from tillroll.llm.piece_model import SPACE_MARKER, PieceModel
from tillroll.llm.pieces import PieceCodec, SentencePiece
from tillroll.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, tokenizer_path
from tillroll.llm.steps import broadcast_object
from tillroll.llm.token_counts import TokenCounter, token_count

TEXT_FRAGMENTS = [
    *"  \n\t.,'1é中",
    "the",
    "ing",
    "'s",
    "aaa",
    "Σ",
    "e\u0301",
    "\u1100\u1161",
    "\U0001f9ff",
    "\x00",
    " " * 19,
]
SPECIAL_TOKENS = [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|endof",
]


def random_texts(fragments, count, longest):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def message(*fields):
    """Serialize (field number, value) pairs as a protobuf message. Values may be integers, floats or bytes."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        return encode_varint(field_number << 3) + encode_varint(value)

    return b"".join(encode_field(*pair) for pair in fields)


def unigram_model(byte_fallback, remove_extra_whitespaces):
    """Build a serialized unigram model in which the best segmentation of "the" is not the longest match."""
    scores = {
        SPACE_MARKER: -2.0,
        f"{SPACE_MARKER}the": -9.5,
        f"{SPACE_MARKER}t": -3.1,
        "he": -3.3,
        "ing": -2.7,
        "aa": -2.9,
        "aaa": -3.0,
    }
    scores |= {char: -5.0 - index / 64 for index, char in enumerate("theinga<>s/.")}
    pieces = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        *((name, 0.0, piece_model.CONTROL) for name in ("<s>", "</s>")),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256)
        if byte_fallback
    ]
    pieces += [(text, score, piece_model.NORMAL) for text, score in scores.items()]
    entries = (
        (1, message((1, text.encode()), (2, score), (3, piece_type)))
        for text, score, piece_type in pieces
    )
    return message(
        *entries,
        (2, message((3, 1), (35, byte_fallback))),
        (3, message((4, remove_extra_whitespaces))),
    )


@pytest.fixture(scope="module")
def bpe_model():
    return Path(tokenizer_path(PIECE_MODEL)).read_bytes()


def test_rebuilt_bpe_model_matches_sentencepiece_on_full_texts(bpe_model):
    texts = random_texts([*TEXT_FRAGMENTS, *SPECIAL_TOKENS, SPACE_MARKER], 3000, 14) + [
        text or "" for _, text in sample_texts()
    ]
    encodings = (
        PieceModel.parse(bpe_model)
        .tokenizer()
        .encode_batch(texts, add_special_tokens=False)
    )
    assert [
        encoding.ids for encoding in encodings
    ] == sentencepiece.SentencePieceProcessor(model_proto=bpe_model).encode(texts)


@pytest.mark.parametrize("options", [None, (1, 0), (1, 1), (0, 1)])
def test_per_word_encoding_and_decoding_match_sentencepiece(bpe_model, options):
    model_proto = unigram_model(*options) if options else bpe_model
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(model_proto)
    texts = random_texts(
        [*TEXT_FRAGMENTS, *SPECIAL_TOKENS[:3], *([] if options else [SPACE_MARKER])],
        3000,
        14,
    )
    ids, parity = codec.encode(pa.array(texts))
    assert all(parity.to_pylist()) and ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("squeezes_spaces", [0, 1])
def test_character_map_normalization_matches_sentencepiece(squeezes_spaces):
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=bool(squeezes_spaces),
    )
    model_proto = (
        unigram_model(1, squeezes_spaces) + normalizer.serialized_model_proto()
    )
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(model_proto)
    unnormalized_fragments = ["\ufb01", "\uff54he", "\u00a0", "\u3000", "\u00a8"]
    texts = random_texts(
        [*TEXT_FRAGMENTS, *unnormalized_fragments, "\u200b", "\x01"], 3000, 8
    )
    assert codec.encode(pa.array(texts))[0].to_pylist() == reference.encode(texts)

    ids, parity = codec.encode(
        pa.array(
            [
                "\uff54he\u00a0\ufb01n",
                *random_texts([*unnormalized_fragments, " ", "ing"], 300, 8),
            ]
        )
    )
    assert all(parity.to_pylist()) and codec.decode(ids)[0].as_py() == "the fin"


def test_word_cache_returns_all_values_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words, limit=20
    )
    for words in (["a", "b"], ["c", "a"], ["d" * 9, "b"], [], ["d" * 9, "c"]):
        assert cache(pa.array(words, pa.string())).to_pylist() == words
    assert cache_misses == ["a", "b", "c", "d" * 9, "d" * 9]


def test_reports_parity_mismatch_and_falls_back_to_sentencepiece(bpe_model):
    codec = PieceCodec(bpe_model)
    codec._rebuilt.add_tokens(["stumble"])
    ids, parity = codec.encode(pa.array(texts := ["no stumble here", "none here"]))
    assert parity.to_pylist() == [False, True]
    assert ids.to_pylist() == sentencepiece.SentencePieceProcessor(
        model_proto=bpe_model
    ).encode(texts)


def test_broadcast_codec_works_without_tillroll_installed(spark, bpe_model, tmp_path):
    broadcast_codec = broadcast_object(spark, PieceCodec(bpe_model))
    script = """if True:
        import pickle, sys, pyarrow
        sys.modules["tillroll"] = None
        print(pickle.load(open(sys.argv[1], "rb")).encode(pyarrow.array(["the"]))[0].to_pylist())"""
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script, broadcast_codec._path], cwd=tmp_path
        )
        == b"[[272]]\n"
    )


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel.parse(unigram_model(1, 1) + message((2, message((3, 4)))))


def test_round_trip_on_edge_case_documents(spark):
    model = SentencePiece(spark, tokenizer_path(PIECE_MODEL))
    rows = [
        *edge_case_documents(),
        (1, generate_text(1, 200_000)),
        (2, f"a{SPACE_MARKER}b"),
    ]
    encoded_df = documents(spark, rows).select(
        "doc_id", model.encode("text").alias("pieces")
    )
    assert_same_rows(
        collect_sorted_rows(
            encoded_df.select(
                "doc_id",
                model.decode("pieces.token_ids"),
                "pieces.round_trip",
                "pieces.parity",
            )
        ),
        [
            (doc_id, (text or "").replace(SPACE_MARKER, " "), doc_id != 2, True)
            for doc_id, text in rows
        ],
    )
    edge_case_ids_df = make_df(
        spark, "ids array<int>", [(None,), ([1, 272, None, 2],), ([3 + 0xC3],)]
    )
    assert collect_sorted_rows(edge_case_ids_df.select(model.decode("ids"))) == [
        ("",),
        ("the",),
        ("\ufffd",),
    ]
    assert queries.encode_documents(documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize(("chunk", "overlap"), [(40, 1), (90, 45), (10_000, 128)])
def test_chunked_token_counts_match_full_text_counts(name, chunk, overlap):
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    texts = random_texts(
        [*TEXT_FRAGMENTS, *SPECIAL_TOKENS, "x" * 70, "\u0301" * 40, "!" * 50], 300, 150
    ) + ["", " " * 900, "y" * 900]
    expected = [
        len(encoding)
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        list(TokenCounter(tokenizer_json, chunk, overlap).count(pa.array(texts))[0])
        == expected
    )


def test_widens_overlap_only_when_chunks_cannot_be_aligned():
    counter = TokenCounter(
        Path(tokenizer_path(COUNTING_TOKENIZER)).read_text("utf-8"), 1000, 100
    )
    _, chunk_counts, widening_counts = counter.count(
        pa.array(["word " * 600, "word " * 190 + "z" * 300 + " word" * 350])
    )
    assert (list(chunk_counts), list(widening_counts)) == ([3, 3], [0, 2])


def test_counts_tokens_in_edge_case_documents(spark):
    path = tokenizer_path(COUNTING_TOKENIZER)
    rows = [*edge_case_documents(), (1, generate_text(1, 100_000))]
    tokenizer = Tokenizer.from_file(path)
    token_count_col = token_count(spark, path, F.col("text"))["n_tokens"]
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(documents(spark, rows).select("doc_id", token_count_col)),
        expected,
    )
    assert documents(spark, []).select(token_count_col).collect() == []


def test_queries_match_reference_tokenizers_on_sample_data(spark, bpe_model):
    input_dir = data_dir("sf0.001")
    texts = sorted((doc_id, text or "") for doc_id, text in sample_texts())
    reference = sentencepiece.SentencePieceProcessor(model_proto=bpe_model)
    encoded_rows = collect_sorted_rows(
        queries.piece_encodings(spark, input_dir),
        "doc_id",
        "token_ids",
        "parity",
        "round_trip",
    )
    assert encoded_rows == [
        (doc_id, reference.encode(text), True, True) for doc_id, text in texts
    ]

    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    expected_counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    actual_counts = collect_sorted_rows(
        queries.token_counts(spark, input_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual_counts == [(*row, row[2] > 2048) for row in expected_counts]
