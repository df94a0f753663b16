"""Shingling, one-permutation MinHash, LSH banding and exact Jaccard checks within small groups."""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa

from stockloom.llm.words import GOLDEN_RATIO_64, hash_words, mix64

_BITS_PER_SHINGLE = 4
_MIN_PARITY_BITS = 256


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct `width`-word shingle hashes per text; a shorter text has just one."""
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    remaining_words = np.repeat(offsets[1:], word_counts) - np.arange(len(word_hashes))
    shingles = word_hashes
    for shift in range(1, width):
        shingles = shingles * GOLDEN_RATIO_64 + np.roll(word_hashes, -shift) * (
            remaining_words > shift
        )
    shingles = mix64(shingles)
    sets = []
    for start, count in zip(offsets.tolist(), word_counts.tolist(), strict=False):
        hashes = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def compute_signatures(sets: Sequence[np.ndarray], bins: int) -> np.ndarray:
    """Compute one-permutation MinHash: each set's minimum hash in each of `bins` equal ranges.

    Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first
    non-empty bin in its own random probe sequence, which is the same for all sets. An empty set
    has an all-zero signature.
    """
    hashes = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    flat_indices = set_indices * bins + ((hashes >> 32) * bins >> 32).astype(np.int64)
    is_bin_min = np.diff(flat_indices, prepend=-1) != 0
    signatures = np.zeros((len(sets), bins), np.uint64)
    filled = np.zeros((len(sets), bins), bool)
    signatures.ravel()[flat_indices[is_bin_min]] = hashes[is_bin_min]
    filled.ravel()[flat_indices[is_bin_min]] = True

    rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for probes in _densification_order(bins):
        if not len(rows):
            break
        hits = filled[rows, probes[empty_bins]]
        signatures[rows[hits], empty_bins[hits]] = signatures[
            rows[hits], probes[empty_bins[hits]]
        ]
        rows, empty_bins = rows[~hits], empty_bins[~hits]
    return signatures


@cache
def _densification_order(bins: int) -> np.ndarray:
    """Return the probe sequences: row n holds the bin that each bin probes on attempt n."""
    return (
        mix64(np.arange(bins * bins, dtype=np.uint64) * GOLDEN_RATIO_64)
        .reshape(bins, bins)
        .argsort(axis=0)
    )


def compute_lsh_buckets(
    sets: Sequence[np.ndarray], bands: int, rows_per_band: int
) -> np.ndarray:
    """Return each set's LSH bucket per band. Two sets collide if all rows of the band match."""
    signatures = compute_signatures(sets, bands * rows_per_band).reshape(
        len(sets), rows_per_band, bands
    )
    buckets = np.arange(bands, dtype=np.uint64)
    for row in range(rows_per_band):
        buckets = mix64(buckets + signatures[:, row])
    return buckets.astype(np.int64)


def parity_bitmap(members: np.ndarray) -> bytes:
    """Build a bitmap with a few bits per member, each set if an odd number of members map to it.

    The Hamming distance of two bitmaps is a close lower bound on the size of the sets' symmetric
    difference.
    """
    num_bits = _parity_bits(len(members))
    return np.packbits(
        np.bincount((members % num_bits).astype(np.intp), minlength=num_bits) & 1
    ).tobytes()


def _parity_bits(size: int) -> int:
    return max(_MIN_PARITY_BITS, 1 << (_BITS_PER_SHINGLE * size).bit_length())


def is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Return whether the Jaccard similarity of two sets is at least `threshold`."""
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap >= threshold * (len(left) + len(right) - overlap)


def iter_candidate_matches(
    sizes: np.ndarray,
    bitmaps: Sequence[bytes],
    cluster_ids: np.ndarray,
    threshold: Fraction,
    max_queries: int | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with its candidate matches among later sets in other clusters.

    Size and bitmap filters prune nearly all dissimilar sets, with no false negatives. The caller
    may merge `cluster_ids` in place between yields. If `max_queries` is given, only that many
    leading sets are used as queries.
    """
    numerator, denominator = threshold.as_integer_ratio()
    widths = np.array([8 * len(bitmap) for bitmap in bitmaps])

    @cache
    def fold_bitmaps(num_bits: int) -> tuple[np.ndarray, np.ndarray]:
        is_foldable = widths >= num_bits
        arrays = (
            np.frombuffer(bitmaps[row], np.uint64)
            for row in np.flatnonzero(is_foldable)
        )
        folded = [
            np.bitwise_xor.reduce(array.reshape(-1, num_bits // 64)) for array in arrays
        ]
        return np.array(folded), np.cumsum(is_foldable) - 1

    for query, size in enumerate(sizes[:-1][:max_queries].tolist()):
        candidates = (
            query + 1 + np.flatnonzero(cluster_ids[query + 1 :] != cluster_ids[query])
        )
        min_size = math.ceil(size * threshold)
        candidates = candidates[
            (sizes[candidates] >= min_size)
            & (sizes[candidates] * numerator <= size * denominator)
        ]
        if len(candidates):
            folded, folded_index = fold_bitmaps(_parity_bits(min_size))
            diff_bits = folded[folded_index[candidates]] ^ folded[folded_index[query]]
            distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            is_close = distances * (denominator + numerator) <= (
                sizes[candidates] + size
            ) * (denominator - numerator)
            if is_close.any():
                yield query, candidates[is_close]


def merge_similar_clusters(
    sets: Sequence[np.ndarray], cluster_ids: np.ndarray, threshold: Fraction
) -> None:
    """Merge clusters that contain similar sets in place, keeping the smaller cluster id."""
    sizes = np.array([len(members) for members in sets])
    bitmaps = [parity_bitmap(members) for members in sets]
    for query, candidates in iter_candidate_matches(
        sizes, bitmaps, cluster_ids, threshold
    ):
        for candidate in candidates:
            min_id, max_id = sorted((cluster_ids[query], cluster_ids[candidate]))
            if min_id != max_id and is_similar(sets[query], sets[candidate], threshold):
                cluster_ids[cluster_ids == max_id] = min_id
