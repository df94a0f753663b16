"""SentencePiece BPE encoding and decoding that matches the library without its merge loop.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair is the BPE encoding of its own text. Each prefix of a text therefore has one
possible last token: the piece ending there that is compatible with the preceding token. An
Aho-Corasick automaton finds the candidate pieces, one forward pass fills the table of last tokens,
and backtracking through the table yields the ids.
"""

import math
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stockloom.llm.piece_model import SPACE_MARKER, PieceModel
from stockloom.llm.tasks import (
    BATCH_BYTES,
    Columns,
    as_bytes,
    as_text,
    apply_struct_udf,
)
from stockloom.llm.words import WordEncodingCache, encode_word_lists

_PAIR_CACHE_SIZE = 2**17


@dataclass(frozen=True)
class SentencePieces:
    """Column functions for one model. The model is serialized with the tasks; no shuffle occurs."""

    content: bytes

    @classmethod
    def from_file(cls, path: str) -> "SentencePieces":
        """Load a model file on the driver. Raises `ValueError` if the model is unsupported."""
        content = Path(path).read_bytes()
        PieceModel.parse(content)
        return cls(content)

    def encode(
        self, text: Column | str, begin: bool = False, end: bool = True
    ) -> Column:
        """Encode each full text as token ids, with optional BOS/EOS. Null is treated as empty."""

        def encode_batch(texts: pa.Array) -> Columns:
            return {"ids": _load_codec(self.content).encode_all(texts, begin, end)}

        return apply_struct_udf(encode_batch, "ids array<int>", text, BATCH_BYTES)[
            "ids"
        ]

    def decode(self, ids: Column | str) -> Column:
        """Decode each id list to text, or to null if it is null or has a null or invalid id."""

        def decode_batch(id_lists: pa.Array) -> Columns:
            decode = _load_codec(self.content).decode
            return {
                "text": [
                    (
                        decode(row.values.fill_null(-1).to_numpy())
                        if row.is_valid
                        else None
                    )
                    for row in id_lists
                ]
            }

        return apply_struct_udf(decode_batch, "text string", ids)["text"]

    def round_trip(
        self, text: Column | str, begin: bool = False, end: bool = True
    ) -> Column:
        """Encode and decode in one pass, returning a struct of `ids` and `decoded` text."""

        def round_trip_batch(texts: pa.Array) -> Columns:
            codec = _load_codec(self.content)
            ids = codec.encode_all(texts, begin, end)
            return {"ids": ids, "decoded": list(map(codec.decode, ids))}

        return apply_struct_udf(
            round_trip_batch, "ids array<int>, decoded string", text, BATCH_BYTES
        )


class _MergeState(NamedTuple):
    """One state in the sequence of BPE merges that builds a piece from its characters."""

    next_rank: float
    first_symbol: str
    last_symbol: str


class PieceCodec:
    """An in-process SentencePiece BPE encoder and decoder."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._size = len(model.surfaces)
        self._histories: dict[int, list[_MergeState]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, token_id in model.ids.items():
            history = self._history(piece)
            # A piece is unreachable in any encoding if BPE does not produce it from its own text.
            if history[-1].first_symbol == piece:
                self._histories[token_id] = history
                self._automaton.add_word(piece, (token_id, len(piece)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._encoded = WordEncodingCache(self._encode_segment)
        self._spans_words = any(re.search("[^ ] |\n", piece) for piece in model.ids)
        self._surfaces = np.array(model.surfaces, object)
        self._is_control = np.isin(np.arange(self._size), model.control_ids)
        self._spaced = {
            token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
        }

    def encode_all(self, texts: pa.Array, begin: bool, end: bool) -> list[np.ndarray]:
        """Return the token ids of each text."""
        bos_bytes = array("i", [self._model.begin_id] * begin).tobytes()
        eos_bytes = array("i", [self._model.end_id] * end).tobytes()
        prefix = b" " * self._model.dummy_prefix
        space_marker = SPACE_MARKER.encode()
        normalized = [
            text and prefix + text.replace(space_marker, b" ")
            for text in as_bytes(texts)
        ]
        encoded = encode_word_lists(self._segments(normalized), self._encoded)
        return [np.frombuffer(bos_bytes + ids + eos_bytes, np.int32) for ids in encoded]

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids to text, or return None if any id is out of vocabulary."""
        if ((ids < 0) | (ids >= self._size)).any():
            return None
        is_control = self._is_control[ids]
        # Split at control tokens so the bytes on either side cannot combine into one character.
        spans = np.split(self._surfaces[ids], np.flatnonzero(is_control))
        text = "".join(as_text(b"".join(span.tolist())) for span in spans)
        if (
            text
            and self._model.dummy_prefix
            and ids[is_control.argmin()] in self._spaced
        ):
            return text[1:]
        return text

    def _segments(self, texts: list[bytes]) -> pa.ListArray:
        """Split texts at boundaries no piece can span, so encodings can be cached per word."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            byte_values = np.frombuffer(data, np.uint8)
            is_space = byte_values == ord(" ")
            is_newline = byte_values == ord("\n")
            is_boundary[1:-1] = (
                (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), segments
        )

    def _encode_segment(self, raw: bytes) -> bytes:
        segment = as_text(raw)
        # last_token[n] is the (id, length) of the last token of the first n characters. It is None
        # at the start and after an out-of-vocabulary character, where any token may follow.
        last_token: list[tuple[int, int] | None] = [None] * (len(segment) + 1)
        is_compatible = self._compatible
        vocab_size = self._size
        for position, match in self._automaton.iter(segment):
            end = position + 1
            if last_token[end] is None:
                previous = last_token[end - match[1]]
                if previous is None or is_compatible(
                    previous[0] * vocab_size + match[0]
                ):
                    last_token[end] = match
        ids, end = array("i"), len(segment)
        while end:
            if match := last_token[end]:
                ids.append(match[0])
                end -= match[1]
            else:
                end -= 1
                ids.extend(
                    self._model.byte_ids[byte]
                    for byte in reversed(segment[end].encode())
                )
        ids.reverse()
        return ids.tobytes()

    def _history(self, piece: str) -> list[_MergeState]:
        ranks = self._model.ranks
        symbols = list(piece)
        steps = []
        while True:
            merge_ranks = [
                ranks.get(left + right, math.inf) for left, right in pairwise(symbols)
            ]
            rank = min(merge_ranks, default=math.inf)
            steps.append(_MergeState(rank, symbols[0], symbols[-1]))
            if rank == math.inf:
                return steps
            idx = merge_ranks.index(rank)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether two adjacent tokens both form before any merge crosses their boundary."""
        left_steps, right_steps = (
            iter(self._histories[token_id]) for token_id in divmod(pair_key, self._size)
        )
        left, right = next(left_steps), next(right_steps)
        while True:
            boundary_rank = self._model.ranks.get(
                left.last_symbol + right.first_symbol, math.inf
            )
            # When ranks tie, the leftmost merge is applied first.
            if boundary_rank < left.next_rank and boundary_rank <= right.next_rank:
                return False
            if left.next_rank == right.next_rank == math.inf:
                return True
            if left.next_rank <= right.next_rank:
                left = next(left_steps)
            else:
                right = next(right_steps)


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> PieceCodec:
    return PieceCodec(PieceModel.parse(content))
