"""SentencePiece encoding with offsets into the original text, and decoding.

Texts are normalised with an alignment to their source and then merged into pieces, whose offsets
are mapped back through the alignment. This allows spans on the raw text, such as a loss mask, to
be mapped to tokens.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickloom.llm.merges import MAX_WORD_LENGTH, MergeRules, flatten_token_ids
from tickloom.llm.normalisation import SPACE_MARKER, CharacterMap, Normaliser
from tickloom.llm.rows import text_or_empty
from tickloom.llm.words import binary_array, expand_group_indices
from tickloom.llm.workers import map_texts, broadcast_model

# Protobuf field numbers in ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
# Enum values for the model type and the piece type.
_BPE = 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
# Append to a model file to clear its character map and disable adding or removing spaces.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame, model_path: str, decode: bool = False, *, text_col: str = "text"
) -> DataFrame:
    """Add token `ids` matching the sentencepiece library, plus their `starts` and `ends` offsets.

    Offsets are UTF-8 byte positions in the original text. If one character produces several pieces,
    the last gets its span and the others get empty spans. With `decode`, a `decoded` column holds
    the round-tripped text, which shows where the model is lossy.

    Null text is treated as empty and has no pieces, and invalid UTF-8 is repaired first. Rows are
    encoded independently, so document ids may be null or duplicated. Texts are never truncated,
    other columns pass through, and empty input produces empty output.
    """
    model_bc = broadcast_model(
        docs.sparkSession, SentencePieceModel(Path(model_path).read_bytes())
    )

    def encode(texts: list[bytes]) -> Iterator[tuple]:
        model = model_bc.value
        for ids, offsets in model.encode(texts):
            yield ids, offsets[:-1], offsets[1:], *(
                [model.decode(ids)] if decode else []
            )

    schema = (
        "ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * decode
    )
    return map_texts(docs, F.make_valid_utf8(text_or_empty(text_col)), schema, encode)


def decode_pieces(df: DataFrame, model_path: str, *, ids_col: str = "ids") -> DataFrame:
    """Decode each array of token ids into a `decoded` text column.

    Null arrays are treated as empty and null ids are skipped. Out-of-vocabulary ids raise an error.
    """
    model_bc = broadcast_model(
        df.sparkSession, SentencePieceModel(Path(model_path).read_bytes())
    )

    @F.arrow_udf("string")
    def decode_udf(id_arrays: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.decode(ids.values.to_numpy()) for ids in id_arrays],
            pa.utf8(),
        )

    return df.withColumn(
        "decoded", decode_udf(F.coalesce(F.array_compact(ids_col), F.array()))
    )


class SentencePieceModel:
    """A parsed SentencePiece model that encodes text with source offsets.

    Whitespace as a suffix is unsupported, as are user-defined symbols with a character map.
    """

    def __init__(self, model_file: bytes) -> None:
        fields = list(_parse_protobuf_fields(model_file))
        trainer_spec, normaliser_spec = (
            dict(
                _parse_protobuf_fields(
                    b"".join(value for number, value in fields if number == section)
                )
            )
            for section in (_TRAINER, _NORMALISER)
        )
        charsmap = normaliser_spec.get(_CHARACTER_MAP, b"")
        entries = (
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        )
        piece_types = [entry.get(_PIECE_TYPE, _NORMAL) for entry in entries]
        if trainer_spec.get(_SPACE_AS_SUFFIX) or (
            charsmap and _USER_DEFINED in piece_types
        ):
            raise ValueError(
                "suffix spaces, and own symbols with a character map, are unsupported"
            )
        flags = (
            bool(normaliser_spec.get(key, 1))
            for key in (_ADDS_PREFIX, _SQUEEZES_SPACES, _MARKS_SPACES)
        )
        self.normaliser = Normaliser(CharacterMap(charsmap), *flags)
        self._decoder = SentencePieceProcessor(model_proto=model_file)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_file + _NO_NORMALISATION
        )

        ids = list(range(self._decoder.get_piece_size()))
        pieces = self._decoder.id_to_piece(ids)
        byte_lengths = [len(piece.encode()) for piece in pieces]
        self._widths = np.where(self._decoder.is_byte(ids), 1, byte_lengths)
        scores = self._decoder.get_score(ids)
        normal_pieces = {
            pieces[i]: (i, scores[i]) for i in ids if piece_types[i] == _NORMAL
        }
        is_plain_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE and not {
            _USER_DEFINED,
            _UNUSED,
        } & {*piece_types}
        self._merger = (
            _WordMerger(normal_pieces)
            if is_plain_bpe and _WordMerger.suits(normal_pieces)
            else None
        )

    def encode(self, texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's n token ids and the n + 1 source offsets of their boundaries."""
        normalised, alignments = zip(*map(self.normaliser.normalise, texts))
        if self._merger:
            encoded = self._merger.segment(normalised, self._segmenter.encode)
        else:
            encoded = [
                np.array(self._segmenter.encode(text), np.int32) for text in normalised
            ]
        for ids, text, alignment in zip(encoded, normalised, alignments):
            byte_lengths = self._widths[ids]
            if (ids == self._segmenter.unk_id()).any():
                # The id of an unknown piece doesn't give its length, so re-encode as strings.
                pieces = self._segmenter.encode(text.decode(), out_type=str)
                byte_lengths = [len(piece.encode()) for piece in pieces]
            yield ids, np.concatenate(
                [alignment[:1], alignment[np.cumsum(byte_lengths, dtype=np.int64)]]
            )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._decoder.decode(ids.tolist()) if len(ids) else ""


class _WordMerger:
    """Applies BPE merges once per distinct word in a batch. `pieces` maps piece to (id, score)."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]]) -> None:
        ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self._character_ids = np.full(sys.maxunicode + 1, -1, np.int32)
        rules = []
        for rank, piece in enumerate(
            sorted(pieces, key=lambda piece: -pieces[piece][1])
        ):
            splits = (
                (ids.get(piece[:i]), ids.get(piece[i:])) for i in range(1, len(piece))
            )
            rules += [(rank, *pair, ids[piece]) for pair in splits if None not in pair]
            if len(piece) == 1:
                self._character_ids[ord(piece)] = ids[piece]
        self._rules = MergeRules(rules)

    @staticmethod
    def suits(pieces: Mapping[str, tuple[int, float]]) -> bool:
        """Return whether no piece crosses a word boundary and only runs of spaces tie in score."""
        scores = [
            score
            for text, (_, score) in pieces.items()
            if text[1:] and "▁▁" not in text
        ]
        spans_words = any(re.search("[^▁]▁", piece) for piece in pieces)
        return "▁" in pieces and not spans_words and len(scores) == len(set(scores))

    def segment(self, texts: Sequence[bytes], fallback: Callable) -> list[np.ndarray]:
        """Encode each text, using `fallback` for long words, unknown characters and space runs."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([*map(len, texts)])
        markers = np.flatnonzero(data == SPACE_MARKER[0])
        markers = markers[
            (data[markers + 1] == SPACE_MARKER[1])
            & (data[markers + 2] == SPACE_MARKER[2])
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers] = True
        is_boundary[markers + len(SPACE_MARKER)] = False
        is_boundary[0] = is_boundary[text_ends] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            binary_array(data, word_offsets).view(pa.large_string()).dictionary_encode()
        )

        distinct_words = words.dictionary
        lengths = pc.utf8_length(distinct_words).to_numpy().copy()
        starts = np.cumsum(lengths) - lengths
        concatenated = "".join(distinct_words.to_numpy(zero_copy_only=False))
        symbols = self._character_ids[
            np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        ]
        needs_fallback = (lengths > MAX_WORD_LENGTH) | (
            np.minimum.reduceat(symbols, starts) < 0
        )
        needs_fallback |= pc.starts_with(distinct_words, "▁▁").to_numpy(
            zero_copy_only=False
        )
        lengths[~needs_fallback] = self._rules.apply(
            symbols, starts[~needs_fallback], lengths[~needs_fallback]
        )
        fallback_ids = zip(
            np.flatnonzero(needs_fallback),
            map(fallback, distinct_words.filter(needs_fallback).to_pylist()),
        )
        ids, id_offsets = flatten_token_ids(
            symbols, starts, lengths, dict(fallback_ids)
        )

        indices, token_counts = expand_group_indices(
            id_offsets, words.indices.to_numpy()
        )
        cumulative_counts = np.append(0, np.cumsum(token_counts))
        return np.split(
            ids[indices],
            cumulative_counts[np.searchsorted(word_offsets, text_ends[:-1])],
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
