"""Exact inner products of integer vectors by Kronecker substitution.

The same component of several candidates is biased to be non-negative and packed into separate bit
fields of one 64-bit word. Multiplying that word by an anchor's component multiplies every field,
and summing over the components leaves one inner product in each field.
"""

from dataclasses import dataclass

import numpy as np

_WORD_BITS = 64


@dataclass(frozen=True)
class PackedCandidates:
    """Bit-packed candidates. `words` has a row per candidate group and a column per component."""

    words: np.ndarray
    count: int
    bias: int
    bound: int
    field_bits: int

    @classmethod
    def of(cls, candidates: np.ndarray, bound: int) -> "PackedCandidates":
        """Pack matrix rows into the narrowest bit fields that hold scores up to ±`bound`."""
        bias = -int(candidates.min(initial=0))
        field_bits = max(
            2 * bound, int(candidates.max(initial=0)) + bias, 1
        ).bit_length()
        shifts = _shifts(field_bits)
        count, dimensions = candidates.shape
        num_groups = -(-count // len(shifts))
        biased = np.full((num_groups * len(shifts), dimensions), bias, np.uint64)
        biased[:count] += candidates.astype(np.uint64)
        fields = biased.reshape(num_groups, len(shifts), dimensions) << shifts[:, None]
        return cls(np.bitwise_or.reduce(fields, axis=1), count, bias, bound, field_bits)

    @property
    def per_word(self) -> int:
        """The number of candidates packed into each word."""
        return _WORD_BITS // self.field_bits

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner products, with one row per anchor and one column per candidate.

        Negative anchor components cause intermediate borrows from adjacent fields. All arithmetic
        is modulo 2**64, so the borrows cancel once the bias is removed and every field is offset
        by `bound`, which puts it in the range [0, 2 * bound].
        """
        shifts = _shifts(self.field_bits)
        factors = anchors.astype(np.uint64)
        sums = np.einsum("ac,gc->ag", factors, self.words)
        offset = np.uint64(self.bound) - factors.sum(axis=1) * np.uint64(self.bias)
        sums += (offset * (np.uint64(1) << shifts).sum())[:, None]
        fields = np.stack([sums >> shift for shift in shifts], axis=2).reshape(
            len(anchors), -1
        )
        fields &= np.uint64(2**self.field_bits - 1)
        return fields[:, : self.count].view(np.int64) - self.bound


def _shifts(field_bits: int) -> np.ndarray:
    return np.arange(_WORD_BITS // field_bits, dtype=np.uint64) * np.uint64(field_bits)
