"""Split batches of text into words and cache per-word encodings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stockloom.llm.tasks import as_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_THRESHOLD = 32
_MAX_ARRAYS = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word and the word offsets of each text."""
    raw_texts = as_bytes(texts)
    data = b" ".join([b"", *raw_texts, b" " * 8]).lower()
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    boundaries = np.flatnonzero(is_whitespace[:-1] != is_whitespace[1:]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words eight bytes at a time through a strided view with a uint64 at every byte offset.
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending_indices = np.arange(len(starts))
    for offset in range(0, _LONG_WORD_THRESHOLD, 8):
        remaining_bytes = lengths[pending_indices] - offset
        block = (
            blocks[starts[pending_indices] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = mix64(hashes[pending_indices] ^ block)
        pending_indices = pending_indices[remaining_bytes > 8]
    for index in pending_indices:
        hashes[index] = xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes, np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in raw_texts)])
    )


class WordEncodingCache:
    """Caches the result of `encode_fn` for each word, using at most `max_bytes` of arrays.

    When full, it evicts the newer half, since frequent words tend to appear first in natural text.
    """

    def __init__(
        self, encode_fn: Callable[[bytes], bytes], max_bytes: int = 40 * 2**20
    ) -> None:
        self._compute = encode_fn
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.binary(), "code": pa.binary()}
        ).empty_table()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the encoding of each word. `words` must be distinct."""
        words = words.cast(pa.binary())
        positions = pc.index_in(self._known["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_encodings = pa.array(map(self._compute, as_bytes(new_words)), pa.binary())
        encodings = pa.concat_arrays(
            [*self._known["code"].filter(positions.is_valid()).chunks, new_encodings]
        )

        new_entries = pa.table({"word": new_words, "code": new_encodings})
        self._known = pa.concat_tables([self._known, new_entries])
        while self._known.nbytes > self._max_bytes:
            self._known = self._known[: len(self._known) // 2]
        if self._known["word"].num_chunks > _MAX_ARRAYS:
            self._known = self._known.combine_chunks()
        return encodings.take(
            pc.inverse_permutation(np.concatenate([hit_indices, miss_indices]))
        )


def encode_with_dedup(
    words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode all words, passing each distinct word to `encode_fn` only once."""
    dict_array = words.dictionary_encode()
    return encode_fn(dict_array.dictionary).take(dict_array.indices)


def encode_word_lists(
    word_lists: pa.ListArray, encode_fn: Callable[[pa.Array], pa.Array]
) -> list[bytes]:
    """Return the concatenated word encodings for each list of words."""
    encoded_lists = type(word_lists).from_arrays(
        word_lists.offsets, encode_with_dedup(word_lists.values, encode_fn)
    )
    return as_bytes(pc.binary_join(encoded_lists, b""))
