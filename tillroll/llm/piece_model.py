"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

# The character that represents a space inside pieces.
SPACE_MARKER = "\u2581"
# Enum values for piece types and model types in the protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model fields needed for encoding and decoding. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model. Field numbers and defaults follow SentencePiece's ``ModelProto``.

        Raises:
            ValueError: if it is not a unigram or BPE model that uses the space marker as a word prefix.
        """
        fields = list(_fields(content))
        entries = (dict(_fields(value)) for number, value in fields if number == 1)
        pieces = [
            Piece(
                e[1].decode(),
                struct.unpack("<f", e.get(2, bytes(4)))[0],
                e.get(3, NORMAL),
            )
            for e in entries
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        space_as_suffix = trainer.get(24, False)
        escapes_spaces = normalizer.get(5, True)
        if (
            not pieces
            or trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or space_as_suffix
            or not escapes_spaces
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the space before each word are supported."
            )
        return cls(
            pieces,
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " \u2047 ".encode()),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Whether words can be encoded independently: each gets a space prefix and no piece spans a word boundary."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return (
            self.adds_prefix
            and not spans_words
            and (self.squeezes_spaces or not self.character_map)
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(piece.text[3:5])
            text_bytes = piece.text.replace(SPACE_MARKER, " ").encode()
            return {CONTROL: b"", UNKNOWN: self.unknown_surface}.get(
                piece.kind, text_bytes
            )

        return list(map(decode_piece, self.pieces))

    def tokenizer(self) -> Tokenizer:
        """Build the equivalent ``tokenizers`` tokenizer. It treats control piece names as plain text."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(r"\A | \z"), ""),
            ]
        if self.adds_prefix:
            steps.append(normalizers.Prepend(" "))
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        return tokenizer

    @property
    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Special pieces are prefixed with a space so they never match, since normalized text contains no spaces.
        """
        scores = [piece.score for piece in self.pieces if piece.kind == NORMAL]

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind in (NORMAL, USER_DEFINED):
                return piece.text, piece.score
            return (
                (piece.text, 8 * min(scores) - 100)
                if piece.kind == BYTE
                else (f" {piece.text}", 0.0)
            )

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), self._unknown_id, self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving merges from the vocabulary because the file stores none.

        Two pieces merge if their concatenation is also a piece, highest score first. SentencePiece breaks ties by
        taking the leftmost pair, which keeps extending the left piece, so longer left pieces rank first.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocab = {piece.text: i for i, piece in enumerate(self.pieces)}
        unknown = self.pieces[self._unknown_id]
        return models.BPE(
            vocab,
            merges,
            unk_token=unknown.text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        elif tag & 7 in (1, 2, 5):
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        else:
            raise ValueError("This is not a SentencePiece model.")
        yield tag >> 3, value
