"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"
# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields needed for encoding and decoding."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    byte_fallback: bool
    unknown_text: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse the model protobuf, using the field numbers and defaults from its public schema."""
        fields = list(_fields(content))
        pieces = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        algorithm = trainer.get(3, UNIGRAM)
        whitespace_as_suffix = trainer.get(24, False)
        if not pieces or algorithm not in (UNIGRAM, BPE):
            raise ValueError("Not a unigram or BPE SentencePiece model")
        if whitespace_as_suffix or not normalizer.get(5, True):
            raise ValueError(
                "Only models that mark the space before a word are supported"
            )
        return cls(
            pieces=tuple(piece[1].decode() for piece in pieces),
            scores=tuple(
                struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces
            ),
            kinds=tuple(piece.get(3, NORMAL) for piece in pieces),
            algorithm=algorithm,
            byte_fallback=bool(trainer.get(35, False)),
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with this model's normaliser, space marker, scores and byte fallback.

        Control pieces in the input are treated as plain text.
        """
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        normalizer_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            normalizer_steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.adds_prefix:
            normalizer_steps.append(normalizers.Prepend(" "))
        tokenizer.normalizer = normalizers.Sequence(normalizer_steps)
        pre_tokenizer_steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, "never", split=False)
        ]
        user_defined = self._of_kind(USER_DEFINED)
        if self.algorithm == BPE and user_defined:
            user_defined_pattern = "|".join(
                map(re.escape, sorted(user_defined, key=len, reverse=True))
            )
            pre_tokenizer_steps.append(
                pre_tokenizers.Split(Regex(user_defined_pattern), "isolated")
            )
            tokenizer.model.ignore_merges = True
        if self.byte_fallback and (self.algorithm == UNIGRAM or user_defined):
            # Split literal text like "<0x41>" so whole-piece lookups do not match it as a byte piece.
            pre_tokenizer_steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(pre_tokenizer_steps)
        return tokenizer

    def has_independent_words(self) -> bool:
        """Return whether words can be encoded independently, with no piece spanning a word boundary."""
        return self.adds_prefix and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_text.encode()}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, piece.replace(SPACE_MARKER, " ").encode()
                )
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def _of_kind(self, target_kind: int) -> dict[str, float]:
        entries = zip(self.pieces, self.scores, self.kinds)
        return {piece: score for piece, score, kind in entries if kind == target_kind}

    def _names(self) -> list[str]:
        """Return the piece names, prefixing unknown, control and unused pieces with a space.

        Normalised text never contains a space, so the prefixed pieces cannot match.
        """
        excluded_kinds = (UNKNOWN, CONTROL, UNUSED)
        return [
            " " * (kind in excluded_kinds) + piece
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def _unigram(self) -> models.Unigram:
        entries = list(zip(self._names(), self.scores))
        return models.Unigram(entries, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model with merges ranked by the score of the merged piece.

        When scores tie, as for runs of spaces, SentencePiece merges leftmost first. Ranking the
        longer left part first has the same effect: the leftmost piece grows as far as it can.
        """
        scores = self._of_kind(NORMAL)
        merges = sorted(
            (-score, -split_index, piece[:split_index], piece[split_index:])
            for piece, score in scores.items()
            for split_index in range(1, len(piece))
            if piece[:split_index] in scores and piece[split_index:] in scores
        )
        names = self._names()
        return models.BPE(
            {name: token_id for token_id, name in enumerate(names)},
            [merge[2:] for merge in merges],
            unk_token=names[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        elif wire_type in (1, 2, 5):
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, position = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[position : position + size]
            position = position + size
        if wire_type not in (0, 1, 2, 5) or position > len(message):
            raise ValueError("The model file is not a whole protobuf message")
        yield number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value, position + index + 1
    raise ValueError("The model file is not a whole protobuf message")
