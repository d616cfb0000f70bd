"""SentencePiece BPE encoding using a last-token table, and decoding.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
Each prefix therefore has exactly one valid last piece: the candidate ending at that position that is compatible with
the last piece of the preceding prefix. An Aho-Corasick automaton finds the candidates, a forward pass fills the
table, and backtracking recovers the ids. No merges are applied to the text, and the runtime is linear in its length.
"""

from __future__ import annotations

import math
import re
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from stageloom.llm.batches import map_chunks, sizes_to_offsets, with_struct_fields
from stageloom.llm.documents import sanitize_text
from stageloom.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARKER, PieceModel

_MAX_CACHE_SIZE = 400_000
_NO_PIECE = -1
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(text: Column, model: PieceModel) -> Column:
    """Encode text as piece ids, without BOS or EOS ids. Null or empty text yields an empty array."""
    return map_chunks(PieceEncoder(model).encode, "array<int>", sanitize_text(text))


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode piece ids to text. A null array yields an empty string; null or out-of-range ids decode as unknown."""
    return map_chunks(PieceDecoder(model).decode, "string", ids)


def with_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` of each row's ``text`` and the text ``decoded`` from them, in a single Python UDF."""
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs, map_chunks(round_trip, "ids array<int>, decoded string", sanitize_text())
    )


class PieceEncoder:
    """Encodes arrays of texts, with bounded caches for segment encodings and piece-pair compatibility."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        normal_ids = [piece for piece, kind in enumerate(model.kinds) if kind == NORMAL]
        self._scores = {model.texts[piece]: model.scores[piece] for piece in normal_ids}
        self._byte_ids = {
            _parse_byte_piece(model.texts[piece]): piece
            for piece, kind in enumerate(model.kinds)
            if kind == BYTE
        }
        self._automaton = ahocorasick.Automaton()
        for piece in normal_ids:
            self._automaton.add_word(
                model.texts[piece], (piece, len(model.texts[piece]))
            )
        self._automaton.make_automaton()
        # Text can be split at a character boundary if no piece contains the byte pair spanning that boundary.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for pair in {pair for text in self._scores for pair in pairwise(text.encode())}:
            self._can_cut[pair] = False
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._segments: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text. The input must not contain nulls."""
        for cache in (self._pairs, self._segments):
            if len(cache) > _MAX_CACHE_SIZE:
                cache.clear()
        segments, segment_offsets = self._cut(texts)
        segment_dict = segments.dictionary_encode()
        segment_cache = self._segments
        encoded = [
            segment_cache.get(segment)
            or segment_cache.setdefault(segment, self._encode_segment(segment))
            for segment in segment_dict.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(encoded, pa.list_(pa.int32())).take(segment_dict.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(segment_offsets), ids.values)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span. Return the segments and each text's offset into them."""
        prefix = b" " if self._model.leading_space else b""
        normalized = (
            pc.replace_substring(texts, SPACE_MARKER, " ").cast(pa.binary()).to_pylist()
        )
        prefixed = [text and prefix + text for text in normalized]
        text_offsets = sizes_to_offsets([len(text) for text in prefixed])
        content = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._can_cut[content[:-1], content[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return segments, np.searchsorted(boundaries, text_offsets)

    def _encode_segment(self, segment: str) -> tuple[int, ...]:
        # The extra entry at index -1 is a sentinel for the empty prefix.
        last_pieces = [_NO_PIECE] * (len(segment) + 1)
        pair_cache = self._pairs
        for end, (piece, length) in self._automaton.iter(segment):
            if last_pieces[end] == _NO_PIECE:
                pair = last_pieces[end - length], piece
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    is_compatible = pair_cache[pair] = self._is_compatible(*pair)
                if is_compatible:
                    last_pieces[end] = piece
        reversed_ids, end, piece_texts = [], len(segment) - 1, self._model.texts
        while end >= 0:
            piece = last_pieces[end]
            if piece == _NO_PIECE:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(segment[end].encode())
                ]
                end -= 1
            else:
                reversed_ids.append(piece)
                end -= len(piece_texts[piece])
        return tuple(reversed_ids[::-1])

    def _is_compatible(self, left: int, right: int) -> bool:
        """Return whether both pieces fully merge before any merge spans their boundary. The leftmost merge wins ties."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = (
                self._scores.get(tail + head, -math.inf) if tail else -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return head == self._model.texts[right]
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return a piece's merge history as one (first symbol, last symbol, next merge score) tuple per step."""
        if piece not in self._histories:
            symbols = [""] if piece == _NO_PIECE else list(self._model.texts[piece])
            history = self._histories[piece] = []
            while True:
                scores = [
                    self._scores.get(first + second, -math.inf)
                    for first, second in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                history.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                merge_index = scores.index(best_score)
                symbols[merge_index : merge_index + 2] = [
                    symbols[merge_index] + symbols[merge_index + 1]
                ]
        return self._histories[piece]


class PieceDecoder:
    """Decodes arrays of id lists. Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD."""

    def __init__(self, model: PieceModel) -> None:
        unknown_surface = model.unknown_text.encode()
        converters = {
            NORMAL: str.encode,
            CONTROL: lambda _: b"",
            BYTE: lambda text: bytes([_parse_byte_piece(text)]),
        }
        pieces = list(zip(model.texts, model.kinds, strict=True))
        surfaces = [
            converters[kind](text) if kind in converters else unknown_surface
            for text, kind in pieces
        ]
        # The extra last entry is shared by all out-of-vocabulary ids.
        self._surfaces = pa.array([*surfaces, unknown_surface])
        self._is_silent = np.array([*(kind == CONTROL for kind in model.kinds), False])
        self._has_lead = [
            *(
                model.leading_space and kind == NORMAL and text[0] == " "
                for text, kind in pieces
            ),
            False,
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to a string."""
        oov_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(oov_id).to_numpy()
        ids = np.where((ids < 0) | (ids > oov_id), oov_id, ids)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        # Bytes separated by a control id must not combine into one character.
        run_offsets = np.union1d(offsets, np.flatnonzero(self._is_silent[ids]))
        runs = pc.binary_join(
            pa.LargeListArray.from_arrays(run_offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        texts = (
            "".join(map(_decode_utf8, runs[start:end]))
            for start, end in pairwise(run_offsets.searchsorted(offsets))
        )
        non_control = np.flatnonzero(~self._is_silent[ids])
        texts_with_starts = zip(
            texts, non_control.searchsorted(offsets[:-1]), strict=True
        )
        return pa.array(
            [
                text and text[self._has_lead[ids[non_control[start]]] :]
                for text, start in texts_with_starts
            ],
            pa.string(),
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))


def _parse_byte_piece(piece_text: str) -> int:
    return int(piece_text.strip("<>"), 16)
