"""Detect faults in chat transcripts and repair them with minimum-cost edits.

A typical conversation is shuffled once and repaired in one task by `turn_edits.find_min_cost_path`.
An oversized conversation is split into ordered segments. Each segment is composed into one step,
the minimum-cost path through those steps determines each segment's start and end state, and the
segments are then repaired in parallel. Both strategies produce the same result.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame

from stockloom import limits
from stockloom.llm.corpus import broadcast_if_small
from stockloom.llm.tasks import CHUNK_BYTES, Chunks, Columns, map_chunks
from stockloom.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    VALID_ROLE_PAIRS,
    START,
    TRUNCATED,
    EditCosts,
    Move,
    Step,
    compose_steps,
    find_min_cost_path,
    closing_step,
    expected_role,
    next_state,
    turn_step,
)
from stockloom.operators.joins import lookup
from stockloom.operators.keys import salt_duplicates
from stockloom.operators.relational import (
    aggregate,
    derive,
    project,
    repartition_for_fanout,
)
from stockloom.sources.scratch import materialize

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_AUDIT_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in COUNT_COLUMNS), "audit string"]
)
_TURNS_TYPE = "array<struct<turn: bigint, role: {0}, text: {0}>>"
_REPAIRED_SCHEMA = f"conv_id bigint, part bigint, {_AUDIT_SCHEMA}, turns {_TURNS_TYPE.format('binary')}"
_NEIGHBOUR_TYPE = "struct<turn: bigint, initial: binary>"
_TRANSITION_TYPE = "array<array<struct<edits: string, cost: bigint, state: int>>>"
_SEGMENT_CONTEXT_TYPE = (
    f"struct<first: int, last: int, closes: boolean, before: {_NEIGHBOUR_TYPE}>"
)

_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_TURN_FAULT_SQL = f"""CASE right(trim(TRAILING ' \\t\\n\\u000B\\u000C\\r' FROM coalesce(text, '')), 1)
    WHEN '' THEN '{BLANK}' WHEN '.' THEN NULL WHEN '!' THEN NULL WHEN '?' THEN NULL
    ELSE '{TRUNCATED}' END"""
# Per-turn memory overhead in a task, excluding the text.
_TURN_BYTES = 256

_Row = dict[str, object]
_UNSEGMENTED_CONTEXT: _Row = {
    "first": START,
    "last": START,
    "closes": True,
    "before": None,
}


@dataclass(frozen=True)
class ConversationRepair:
    """Repairs conversations using the given edit costs, segmenting any above `segment_bytes`."""

    costs: EditCosts = EditCosts()
    segment_bytes: int = 4 * CHUNK_BYTES

    def repair(self, conversations: DataFrame) -> DataFrame:
        """Repair a table of turns with integer `conv_id` and `turn` columns, `role` and `text`.

        Returns one `is_whole` row per conversation, or several ordered by `part` if oversized:

        - `turns`: the repaired turns in order. Inserted turns have a null number and empty text.
        - `audit` and `cost`: one letter per edit (Delete, Insert, Keep or Rerole) and the total
          cost. Ties between minimum-cost repairs are broken by the lowest audit in ASCII order.
        - `blank`, `duplicate` and `truncated`: turn counts by first matching fault: only ASCII
          whitespace, the same role and text as an earlier turn, or not ending in one of `.!?`.
        - `gaps` and `illegal`: counts of missing turn numbers and invalid role transitions.

        Turns are sorted by number (nulls first), role and text. A null role or text is treated as
        empty, and rows with a null `conv_id` form one conversation. Identical rows count as
        duplicates. Texts are never split, regardless of length. Other columns are ignored, and
        empty input returns no rows.
        """
        turns = project(
            conversations,
            conv_id="bigint(conv_id)",
            turn="bigint(turn)",
            role="binary(coalesce(role, ''))",
            text="binary(coalesce(text, ''))",
            fault=_TURN_FAULT_SQL,
        )
        sizes = aggregate(
            turns, ["conv_id"], size=f"sum(length(text) + {_TURN_BYTES}L)"
        )
        oversized = sizes.filter(f"size > {self.segment_bytes}")
        large_ids = materialize(project(oversized, large_id="conv_id"))
        num_large = large_ids.count()
        if not num_large:
            return self._repair_whole(turns)
        large_ids, is_large = broadcast_if_small(
            large_ids, num_large
        ), turns.conv_id.eqNullSafe(large_ids.large_id)
        unsegmented = self._repair_whole(turns.join(large_ids, is_large, "left_anti"))
        return unsegmented.union(
            self._repair_in_parts(turns.join(large_ids, is_large, "left_semi"))
        )

    def _repair_whole(self, turns: DataFrame) -> DataFrame:
        def repair_group(rows: Iterable[_Row]) -> Iterator[_Row]:
            yield {"part": 0, **self._repaired(list(rows), **_UNSEGMENTED_CONTEXT)}

        return _format_repairs(
            _map_sorted_groups(
                turns, ["conv_id"], _TURN_SORT_COLUMNS, repair_group, _REPAIRED_SCHEMA
            ),
            "true",
        )

    def _repair_in_parts(self, turns: DataFrame) -> DataFrame:
        def repair_segment(rows: Iterable[_Row]) -> Iterator[_Row]:
            turns = list(rows)
            yield self._repaired(turns, **turns[0]["frame"])

        segment_key = ["conv_id", "part"]
        segments = self._segments(turns)
        with_context = lookup(
            segments, self._frames(segments), segment_key, nulls_match=True
        )
        return _format_repairs(
            _map_sorted_groups(
                with_context, segment_key, ["place"], repair_segment, _REPAIRED_SCHEMA
            ),
            "false",
        )

    def _segments(self, turns: DataFrame) -> DataFrame:
        """Split sorted turns into segments, setting `part`, position `place` and final `fault`."""
        salted = derive(
            salt_duplicates(turns, "share", max(self.segment_bytes // _TURN_BYTES, 1)),
            said="concat(sha2(role, 256), sha2(text, 256))",
        )
        first_seen = aggregate(
            salted, ["conv_id", "said"], earliest="min(struct(turn, share))"
        )
        flagged = derive(
            lookup(salted, first_seen, ["conv_id", "said"], nulls_match=True),
            is_repeat="struct(turn, share) > earliest",
        )

        def assign_segments(chunks: Chunks) -> Iterator[Columns]:
            prev_key = None
            for part, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
                faults = []
                for row in chunk.select(
                    ["conv_id", "said", "fault", "is_repeat"]
                ).to_pylist():
                    is_duplicate = row["is_repeat"] or prev_key == (
                        row["conv_id"],
                        row["said"],
                    )
                    faults.append(
                        DUPLICATE
                        if is_duplicate and row["fault"] != BLANK
                        else row["fault"]
                    )
                    prev_key = row["conv_id"], row["said"]
                passthrough = {
                    name: chunk[name] for name in ["conv_id", *_TURN_SORT_COLUMNS]
                }
                positions = range(len(chunk))
                yield {
                    **passthrough,
                    "fault": faults,
                    "part": [part] * len(chunk),
                    "place": positions,
                }

        sort_cols = ["conv_id", *_TURN_SORT_COLUMNS, "share"]
        partitioned = flagged.repartitionByRange(
            limits.get_shuffle_partitions(turns.sparkSession), *sort_cols
        )
        schema = f"{turns.schema.toDDL()}, part bigint, place int"
        segments = map_chunks(
            partitioned.sortWithinPartitions(*sort_cols),
            assign_segments,
            schema,
            self.segment_bytes,
        )
        return materialize(segments)

    def _frames(self, segments: DataFrame) -> DataFrame:
        """Compute each segment's start state, end state and preceding turn without reading text."""

        def summarize_segment(rows: Iterable[_Row]) -> Iterator[_Row]:
            turns = list(rows)
            steps = [
                turn_step(turn["initial"], turn["fault"], self.costs) for turn in turns
            ]
            yield {
                "step": compose_steps(steps),
                "end": (turns[-1]["turn"], turns[-1]["initial"]),
            }

        def resolve_contexts(rows: Iterable[_Row]) -> Iterator[_Row]:
            parts = list(rows)
            steps: list[Step] = [
                [[Move(**move) for move in moves] for moves in part["step"]]
                for part in parts
            ]
            *path, _ = find_min_cost_path(
                [*steps, closing_step(self.costs)], START, START
            )
            state, before = START, None
            for part, move in zip(parts, path, strict=True):
                closes = part is parts[-1]
                context = state, START if closes else move.state, closes, before
                yield {"part": part["part"], "frame": context}
                state, before = move.state, part["end"]

        metadata = project(
            segments, "* EXCEPT (role, text)", initial="substring(role, 1, 1)"
        )
        summary_schema = f"conv_id bigint, part bigint, step {_TRANSITION_TYPE}, end {_NEIGHBOUR_TYPE}"
        summaries = _map_sorted_groups(
            metadata, ["conv_id", "part"], ["place"], summarize_segment, summary_schema
        )
        context_schema = f"conv_id bigint, part bigint, frame {_SEGMENT_CONTEXT_TYPE}"
        return materialize(
            _map_sorted_groups(
                summaries, ["conv_id"], ["part"], resolve_contexts, context_schema
            )
        )

    def _repaired(
        self,
        turns: list[_Row],
        first: int,
        last: int,
        closes: bool,
        before: _Row | None,
    ) -> _Row:
        """Repair consecutive turns from state `first` to state `last` and return the result row."""
        faults, initials = list(_detect_faults(turns)), [
            turn["role"][:1] for turn in turns
        ]
        steps = [
            turn_step(*pair, self.costs) for pair in zip(initials, faults, strict=True)
        ]
        path = find_min_cost_path(
            [*steps, closing_step(self.costs)] if closes else steps, first, last
        )
        audit = "".join(move.edits for move in path)
        turn_numbers = [turn["turn"] for turn in turns]
        if before:
            initials, turn_numbers = [before["initial"], *initials], [
                before["turn"],
                *turn_numbers,
            ]
        observed = set(turn_numbers) - {None}
        return {
            "gaps": (
                max(observed) - min(observed) + 1 - len(observed) if observed else 0
            ),
            **{fault: faults.count(fault) for fault in FAULTS},
            "illegal": sum(
                a + b not in VALID_ROLE_PAIRS for a, b in pairwise(initials)
            ),
            "cost": sum(move.cost for move in path),
            "audit": audit,
            "turns": list(_apply_edits(turns, audit, first)),
        }


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per repaired turn. `part` and `place` give the order within a conversation."""
    turns = project(
        repairs, "conv_id", "part", "posexplode(turns) AS (place, repaired)"
    )
    return project(turns, "conv_id", "part", "place", "repaired.*")


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, full `audit` and transcript SHA-256.

    The transcript has one `role:text` line per repaired turn. Segmented conversations are hashed
    incrementally, so their full transcript is never held in memory.
    """

    def merge_parts(parts: Iterable[_Row]) -> Iterator[_Row]:
        counts, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update(separator + part["transcript"])
                separator = b"\n"
        yield {
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    transcript = (
        "binary(array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\\n'))"
    )
    report_cols = ["conv_id", *COUNT_COLUMNS, "audit"]
    unsegmented = project(
        repairs.filter("is_whole"),
        *report_cols,
        repaired_sha256=f"sha2({transcript}, 256)",
    )
    parts = project(
        repairs.filter("NOT is_whole"), *report_cols, "part", transcript=transcript
    )
    schema = f"conv_id bigint, {_AUDIT_SCHEMA}, repaired_sha256 string"
    return unsegmented.union(
        _map_sorted_groups(parts, ["conv_id"], ["part"], merge_parts, schema)
    )


def _detect_faults(turns: list[_Row]) -> Iterator[str | None]:
    seen = set()
    for turn in turns:
        dedup_key = turn["role"], turn["text"]
        yield (
            DUPLICATE if dedup_key in seen and turn["fault"] != BLANK else turn["fault"]
        )
        seen.add(dedup_key)


def _apply_edits(turns: list[_Row], audit: str, state: int) -> Iterator[tuple]:
    """Apply the edits in `audit` and yield (number, role, text) for each resulting turn."""
    remaining = iter(turns)
    for edit in audit:
        turn = {"turn": None, "text": b""} if edit == INSERT else next(remaining)
        if edit != DELETE:
            role = turn["role"] if edit == KEEP else expected_role(state)
            state = next_state(state, role)
            yield turn["turn"], role, turn["text"]


def _format_repairs(repairs: DataFrame, is_whole: str) -> DataFrame:
    # Text passes through Python as bytes so that invalid UTF-8 is preserved.
    return derive(
        repairs,
        turns=f"CAST(turns AS {_TURNS_TYPE.format('string')})",
        is_whole=is_whole,
    )


def _map_sorted_groups(
    df: DataFrame,
    key_cols: list[str],
    sort_cols: list[str],
    func: Callable[[Iterable[_Row]], Iterable[_Row]],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through `func`, adding the group key to every output row."""

    def process_partition(chunks: Chunks) -> Iterator[Columns]:
        chunks_read = chunks_flushed = 0
        results: list[_Row] = []

        def iter_rows() -> Iterator[_Row]:
            nonlocal chunks_read
            for chunk in chunks:
                yield from chunk.to_pylist()
                chunks_read += 1

        for key, group in groupby(iter_rows(), itemgetter(*key_cols)):
            key_fields = dict(
                zip(key_cols, key if len(key_cols) > 1 else [key], strict=True)
            )
            results += (key_fields | result for result in func(group))
            # Flush once per input chunk to keep the buffered results to about one chunk in size.
            if chunks_flushed < chunks_read:
                yield {
                    name: [result[name] for result in results] for name in results[0]
                }
                results, chunks_flushed = [], chunks_read

    return map_chunks(
        repartition_for_fanout(df, key_cols).sortWithinPartitions(
            *key_cols, *sort_cols
        ),
        process_partition,
        schema,
    )
