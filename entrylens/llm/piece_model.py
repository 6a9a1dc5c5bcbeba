"""Parse a SentencePiece model file and rebuild it with components from the tokenizers library."""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from entrylens.llm.character_map import CharacterMap

METASPACE = "▁"

# Field numbers from the public sentencepiece_model.proto, for the model, piece, trainer and normaliser messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_UNIGRAM, _BPE = 1, 2
_VARINT = 0
_LENGTH_PREFIXED = 2
_FIXED_WIDTHS = {1: 8, 5: 4}

# Append this message to a serialised model to disable its character map, dummy prefix and whitespace collapsing.
IDENTITY_NORMALISER_SPEC = bytes(
    [
        *(_NORMALISER << 3 | _LENGTH_PREFIXED, 6),
        *(_CHARACTER_MAP << 3 | _LENGTH_PREFIXED, 0),
        *(_DUMMY_PREFIX << 3 | _VARINT, False),
        *(_SQUEEZE_SPACES << 3 | _VARINT, False),
    ]
)


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings of a unigram or BPE model. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialised model. Raises ValueError for word or character models and unsupported space handling."""
        model = _fields(model_proto)
        trainer, normaliser = (
            _parse_singular_fields(b"".join(model[field_number]))
            for field_number in (_TRAINER, _NORMALISER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of words are supported"
            )
        pieces = [
            _parse_piece(_parse_singular_fields(piece)) for piece in model[_PIECES]
        ]
        if (
            not any(piece.kind == PieceType.UNKNOWN for piece in pieces)
            or not model[_TRAINER]
        ):
            raise ValueError("not a whole SentencePiece model")
        return cls(
            pieces=pieces,
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, 1)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, 1)),
        )

    def normalising_steps(self) -> list[Callable[[str], str]]:
        """Return the character mapping and whitespace collapsing steps that the model enables."""
        steps = [CharacterMap(self.character_map).apply] if self.character_map else []
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " ").normalize_str)
            steps.append(
                normalizers.Replace(Regex(rf"\A |[ {METASPACE}]+\z"), "").normalize_str
            )
        return steps

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalised text. It adds no dummy prefix, so it can also encode substrings."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        steps = [
            pre_tokenizers.Metaspace(METASPACE, prepend_scheme="never", split=False)
        ]
        if self.is_unigram and self.byte_fallback:
            # Split literal text such as <0x41> so that it does not match a byte-fallback token.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<0(?=x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        user_defined_tokens = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_defined_tokens]
        )
        return tokenizer

    def keeps_words_apart(self) -> bool:
        """Return True if no piece spans a word boundary."""
        return not any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == PieceType.BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        special_surfaces = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface,
        }
        return special_surfaces.get(
            piece.kind, piece.text.replace(METASPACE, " ").encode()
        )

    def dummy_spaces(self, ids: Iterable[int]) -> int:
        """Count the leading dummy spaces to strip when decoding `ids`."""
        count = 0
        for piece in (
            self.pieces[token_id] for token_id in ids if token_id < len(self.pieces)
        ):
            count += (
                self.dummy_prefix or self.squeezes_spaces
            ) and piece.text.startswith(METASPACE)
            if piece.kind != PieceType.CONTROL and not (
                self.squeezes_spaces and piece.text == METASPACE
            ):
                break
        return count

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Special pieces such as </s> get a leading space so they never match the input, whose spaces are all escaped.
        """
        min_score = min(
            piece.score for piece in self.pieces if piece.kind == PieceType.NORMAL
        )
        special_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        vocab = [
            (f" {text}", min_score) if kind in special_types else (text, score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, with a merge for any two pieces that concatenate to a third, highest score first.

        SentencePiece merges leftmost on tied scores, as in runs of spaces. Longer left parts sort first to match this.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores[merge[0] + merge[1]], -len(merge[0])))
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self._unknown_id()].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into values keyed by field number: varints as integers, everything else as bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        elif wire_type == _LENGTH_PREFIXED or wire_type in _FIXED_WIDTHS:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == _LENGTH_PREFIXED
                else (_FIXED_WIDTHS[wire_type], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        else:
            raise ValueError("not a SentencePiece model")
        if pos > len(message):
            raise ValueError("the SentencePiece model is cut off")
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("the SentencePiece model is cut off")
