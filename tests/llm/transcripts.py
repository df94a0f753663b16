"""Two pure-Python reference implementations of conversation repair, independent of the library."""

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = ("user", "assistant")

# Total cost, audit string of edit codes, and the repaired turns as (role, text) pairs.
Repair = tuple[int, str, tuple[tuple[str, str], ...]]


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(turns):
        if not text.strip(WHITESPACE):
            faults.append("blank")
        elif (role, text) in turns[:index]:
            faults.append("duplicate")
        else:
            faults.append(None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated")
    return faults


def role_initials(turns: Iterable[tuple[str, str]]) -> str:
    return "".join(role[:1] or "-" for role, _ in turns)


def candidate_edits(
    turns: list, faults: list, index: int
) -> Iterator[tuple[int, str, tuple, int]]:
    """Yield (cost, edit code, emitted turns, next index) for each possible edit at `index`."""
    for role in ROLES:
        yield 5, "I", ((role, ""),), index
    if index < len(turns):
        yield 2, "D", (), index + 1
        if faults[index] in (None, "truncated"):
            penalty = 5 if faults[index] else 0
            yield penalty, "K", (turns[index],), index + 1
            for role in ROLES:
                yield penalty + 1, "R", ((role, turns[index][1]),), index + 1


def brute_force_repair(turns: list[tuple[str, str]]) -> Repair:
    """Find the best repair by trying all edit sequences no costlier than deleting every turn."""
    faults = find_faults(turns)

    def enumerate_repairs(
        index: int, cost: int, audit: str, repaired: tuple
    ) -> Iterator[Repair]:
        if index == len(turns) and VALID_ROLE_PATTERN.fullmatch(
            role_initials(repaired)
        ):
            yield cost, audit, repaired
        for edit_cost, edit_code, emitted, next_index in candidate_edits(
            turns, faults, index
        ):
            if cost + edit_cost <= 2 * len(turns):
                yield from enumerate_repairs(
                    next_index, cost + edit_cost, audit + edit_code, repaired + emitted
                )

    return min(enumerate_repairs(0, 0, "", ()))


def by_search(turns: list[tuple[str, str]]) -> Repair:
    """Run Dijkstra's algorithm over (index, last role) states, breaking ties by audit string."""
    faults = find_faults(turns)
    heap = [(0, "", (), 0)]
    visited = set()
    while True:
        cost, audit, repaired, index = heapq.heappop(heap)
        initials = role_initials(repaired)
        if index == len(turns) and VALID_ROLE_PATTERN.fullmatch(initials):
            return cost, audit, repaired
        if (
            re.fullmatch("s?(ua)*u?", initials)
            and (index, initials[-1:]) not in visited
        ):
            visited.add((index, initials[-1:]))
            for edit_cost, edit_code, emitted, next_index in candidate_edits(
                turns, faults, index
            ):
                heapq.heappush(
                    heap,
                    (
                        cost + edit_cost,
                        audit + edit_code,
                        repaired + emitted,
                        next_index,
                    ),
                )


def build_report(conv_id: int | None, rows: list[tuple], repair=by_search) -> tuple:
    """Build the repair report for one conversation from its (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = repair(turns)
    transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_faults(turns).count, ["blank", "duplicate", "truncated"]),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials(turns))),
        cost,
        audit,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )


def build_reports(rows: Iterable[tuple], repair=by_search) -> list[tuple]:
    """Build one report per conversation from (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return [
        build_report(conv_id, conv_rows, repair)
        for conv_id, conv_rows in conversations.items()
    ]
