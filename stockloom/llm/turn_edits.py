"""Finds the minimum-cost edits that make conversation turns alternate, in O(sqrt(n)) memory.

A valid conversation is either empty, or an optional system turn followed by user-assistant pairs.
Roles are identified by their first letter. Each turn is a *step* that lists the allowed *moves*
from each state of this state machine, and a repair is the minimum-cost path through the steps.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
DELETE, INSERT, KEEP, REROLE = "DIKR"

# Pairs of role initials allowed on consecutive turns.
VALID_ROLE_PAIRS = frozenset([b"su", b"ua", b"au"])

_TRANSITIONS = {
    (START, b"s"): AFTER_SYSTEM,
    (START, b"u"): AFTER_USER,
    (AFTER_SYSTEM, b"u"): AFTER_USER,
    (AFTER_USER, b"a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, b"u"): AFTER_USER,
}


@dataclass(frozen=True)
class EditCosts:
    """Per-edit costs and the penalty for retaining a truncated turn. Keeping is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "an edit costs at least 1, and a truncated turn at least 0"
            )


class Move(NamedTuple):
    """A state transition: its one-letter edit codes, their total cost and the resulting state."""

    edits: str
    cost: int
    state: int


# The allowed moves from each state, in tie-breaking order.
Step = Sequence[Sequence[Move]]
# The minimum remaining cost from each state.
CostToGo = tuple[float, ...]


def expected_role(state: int) -> bytes:
    """Return the role assigned to a turn that is inserted or relabelled in `state`."""
    return b"assistant" if state == AFTER_USER else b"user"


def next_state(state: int, role: bytes) -> int:
    """Return the state after a turn with `role`, which must be allowed in `state`."""
    return _TRANSITIONS[state, role[:1]]


@cache
def turn_step(initial: bytes, fault: str | None, costs: EditCosts) -> Step:
    """Return the allowed moves for a turn from each state, in ASCII order of their edit codes.

    Blank and duplicate turns can only be deleted. Insert-then-delete is omitted because the
    equivalent delete-then-insert sorts earlier. Two consecutive insertions are omitted because
    they never reduce the cost before another turn.
    """
    penalty = costs.truncated if fault == TRUNCATED else 0

    def iter_keep_or_rerole_moves(edits: str, cost: int, state: int) -> Iterator[Move]:
        if (state, initial) in _TRANSITIONS:
            yield Move(edits + KEEP, cost, _TRANSITIONS[state, initial])
        yield Move(
            edits + REROLE, cost + costs.rerole, next_state(state, expected_role(state))
        )

    def iter_moves(state: int) -> Iterator[Move]:
        yield Move(DELETE, costs.delete, state)
        if fault not in (BLANK, DUPLICATE):
            yield from iter_keep_or_rerole_moves(
                INSERT, penalty + costs.insert, next_state(state, expected_role(state))
            )
            yield from iter_keep_or_rerole_moves("", penalty, state)

    return tuple(tuple(iter_moves(state)) for state in STATES)


@cache
def closing_step(costs: EditCosts) -> Step:
    """Return the final step, which inserts any missing turns and ends the path in `START`."""
    missing = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return tuple(
        (Move(INSERT * n, costs.insert * n, START),) for n in map(missing.get, STATES)
    )


def find_min_cost_path(
    steps: Sequence[Step], start_state: int, end_state: int
) -> list[Move] | None:
    """Return the minimum-cost path between two states, or None if there is no path.

    The path has one move per step, with ties broken by move order. The backward pass checkpoints
    the cost-to-go only at the end of each block of about sqrt(n) steps. The forward pass recomputes
    each block from its checkpoint, so about 2 * sqrt(n) cost vectors are in memory at a time.
    """
    block_size = math.isqrt(len(steps)) + 1
    blocks = [
        slice(start, start + block_size) for start in range(0, len(steps), block_size)
    ]
    checkpoints = [tuple(0 if state == end_state else math.inf for state in STATES)]
    for block in reversed(blocks):
        checkpoints.append(_compute_costs_to_go(steps[block], checkpoints[-1])[-1])
    if checkpoints.pop()[start_state] == math.inf:
        return None
    path, state = [], start_state
    for block in blocks:
        block_costs = _compute_costs_to_go(steps[block][1:], checkpoints.pop())
        for step in steps[block]:
            cost_to_go = block_costs.pop()
            total_costs = [
                cost + cost_to_go[to_state] for _, cost, to_state in step[state]
            ]
            path.append(step[state][total_costs.index(min(total_costs))])
            state = path[-1].state
    return path


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose consecutive steps into one, preserving costs and move order but dropping the edits.

    Every path ends by consuming the last turn, so no path's edit string is a prefix of another's,
    and their sort order is unaffected by subsequent edits.
    """

    def iter_moves(start_state: int) -> Iterator[Move]:
        for end_state in STATES:
            if (path := find_min_cost_path(steps, start_state, end_state)) is not None:
                yield Move(
                    "".join(m.edits for m in path), sum(m.cost for m in path), end_state
                )

    return [
        [move._replace(edits="") for move in sorted(iter_moves(start_state))]
        for start_state in STATES
    ]


def _compute_costs_to_go(steps: Sequence[Step], cost_to_go: CostToGo) -> list[CostToGo]:
    """Return the cost-to-go after the last step, then before each step in reverse order."""
    cost_vectors = [cost_to_go]
    for step in reversed(steps):
        cost_to_go = tuple(
            [
                min([cost + cost_to_go[state] for _, cost, state in moves])
                for moves in step
            ]
        )
        cost_vectors.append(cost_to_go)
    return cost_vectors
