"""Karmarkar-Karp multiway differencing: partition items into windows with near-equal sums."""

import heapq
import math
from collections.abc import Sequence

# A window is a (total length, item indices) pair.
Window = tuple[int, tuple[int, ...]]


def balance(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Partition the items into at most `num_windows` windows with near-equal sums.

    Each item starts as its own partial partition. The two partitions with the greatest difference
    between their largest and smallest sums are merged, pairing the largest window of one with the
    smallest of the other so the differences cancel. Each is stored as a heap of non-empty windows.
    """
    partitions = [
        (-length, i, length, [(length, (i,))]) for i, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_sum, windows = heapq.heappop(partitions)
        _, _, other_max_sum, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # Each side's largest windows pair with the other's empty ones; the rest merge pairwise.
        overlap = range(len(windows) + len(other_windows) - num_windows)
        ascending = [heapq.heappop(windows) for _ in overlap]
        descending = [heapq.heappop(other_windows) for _ in overlap][::-1]
        other_windows += [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(ascending, descending, strict=True)
        ]
        for window in other_windows:
            heapq.heappush(windows, window)
        max_sum = max(max_sum, other_max_sum, max(other_windows)[0])
        min_sum = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(partitions, (min_sum - max_sum, tiebreaker, max_sum, windows))
    return partitions[0][3] if partitions else []


def fit(
    lengths: Sequence[int], capacity: int, most_windows: int
) -> list[Window] | None:
    """Pack items into balanced windows within `capacity`; return None if `most_windows` is too few.

    The window count starts at its lower bound and grows on each attempt to absorb the overflow.
    """
    num_windows = math.ceil(sum(lengths) / capacity)
    while num_windows <= most_windows:
        windows = balance(lengths, num_windows)
        overflow = sum(max(total - capacity, 0) for total, _ in windows)
        if not overflow:
            return windows
        num_windows += math.ceil(overflow / capacity)
    return None
