"""Tests for conversation repair against brute force. All turns defined here are synthetic."""

import random
import tracemalloc
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloom.llm import jobs
from stockloom.llm.conversation_repair import (
    ConversationRepair,
    build_repair_report,
    explode_repaired_turns,
)
from stockloom.llm.turn_edits import (
    START,
    EditCosts,
    find_min_cost_path,
    closing_step,
    turn_step,
)
from tests.llm.transcripts import (
    brute_force_repair,
    by_search,
    find_faults,
    build_reports,
)
from tests.support.frames import get_final_plan, sort_rows, collect_sorted

ROLES = ["user", "user", "user", "assistant", "assistant", "assistant", "system"]
EDGE_CASE_ROLES = [None, "", " ", "agent", "User", "tool", "übel"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Again.",
    "cut off",
    "Done?! \x0b\n",
    "no. ",
    "🙂",
]


def make_turns_df(spark, rows):
    """Build a turns DataFrame with extra columns that conflict with the repair's internal names."""
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = {
        name: pa.array([row[n] for row in rows], types[name])
        for n, name in enumerate(types)
    }
    conflicting_names = (
        "fault part place share said size turns cost audit large_id a.b".split()
    )
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(conflicting_names, columns["role"]))
    )


def random_conversation(conv_id, length: int, rng: random.Random) -> list[tuple]:
    """Generate turns with numbering errors, invalid roles, edge-case texts and duplicate rows.

    Turn numbers may be skipped, duplicated or null.
    """
    rows = []
    for position in range(length):
        turn = rng.choice([position] * 6 + [position + 3, -position, None])
        role = rng.choice(ROLES * 4 + EDGE_CASE_ROLES)
        text = rng.choice([f"Remark {position}."] * 20 + EDGE_CASE_TEXTS)
        rows += [(conv_id, turn, role, text)] * rng.choice([1] * 12 + [2, 7])
    return rows


def test_short_conversations_get_lexicographically_smallest_min_cost_audit():
    intact_templates = [
        (role, "Remark {}.") for role in ("system", "user", "assistant", "tool")
    ]
    templates = [*intact_templates, ("user", "Remark {}"), ("user", "")]
    costs = EditCosts()
    for length in range(5):
        for combination in product(templates, repeat=length):
            turns = [
                (role, text.format(position))
                for position, (role, text) in enumerate(combination)
            ]
            role_initials = [role[:1].encode() for role, _ in turns]
            steps = [
                turn_step(*role_and_fault, costs)
                for role_and_fault in zip(role_initials, find_faults(turns))
            ]
            path = find_min_cost_path([*steps, closing_step(costs)], START, START)
            actual = sum(transition.cost for transition in path), "".join(
                transition.edits for transition in path
            )
            assert actual == brute_force_repair(turns)[:2] == by_search(turns)[:2]


def test_min_cost_path_has_low_memory_overhead():
    costs = EditCosts()
    steps = [
        turn_step(role_initial, None, costs)
        for role_initial in [b"u", b"u", b"a"] * 20_000
    ]
    tracemalloc.start()
    find_min_cost_path([*steps, closing_step(costs)], START, START)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    # Storing a separate cost-to-go table for every step would take 200 bytes per step.
    assert peak_bytes < 25 * len(steps)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Is it in stock?"),
        (1, 1, "user", "Is it in stock?"),
        (1, 2, "user", "Yes, two are left."),
        (1, 5, "user", " "),
        (1, 6, "assistant", "And if you wou"),
    ]
    repairs = ConversationRepair().repair(make_turns_df(spark, rows))
    report = build_repair_report(repairs).drop("repaired_sha256")
    assert collect_sorted(report) == [(1, 2, 1, 1, 1, 3, 7, "KKDRDD")]
    assert collect_sorted(
        explode_repaired_turns(repairs), "place", "turn", "role", "text"
    ) == [
        (0, 0, "system", "Be brief."),
        (1, 1, "user", "Is it in stock?"),
        (2, 2, "assistant", "Yes, two are left."),
    ]


@pytest.mark.parametrize("segment_bytes", [10**6, 1], ids=["whole", "in parts"])
def test_inserts_turns_when_insertion_is_cheapest(spark, segment_bytes):
    rows = [
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Anyone?"),
        (2, 1, "system", "Wait."),
    ]
    repair = ConversationRepair(EditCosts(rerole=9, delete=9, insert=1), segment_bytes)
    repairs = repair.repair(make_turns_df(spark, rows))
    assert collect_sorted(build_repair_report(repairs), "conv_id", "audit") == [
        (1, "KIKI"),
        (2, "KII"),
    ]
    assert [
        row[3:]
        for row in collect_sorted(explode_repaired_turns(repairs).filter("conv_id = 1"))
    ] == [
        (1, "user", "Hello?"),
        (None, "assistant", ""),
        (2, "user", "Anyone?"),
        (None, "assistant", ""),
    ]


@pytest.mark.parametrize("segment_bytes", [10**6, 5000, 600])
def test_edge_case_conversations_match_brute_force_for_any_segment_size(
    spark, segment_bytes
):
    rng = random.Random(segment_bytes)
    lengths = {
        None: 30,
        -1: 400,
        **{conv_id: conv_id % 25 + 1 for conv_id in range(150)},
    }
    rows = [
        row
        for conv_id, length in lengths.items()
        for row in random_conversation(conv_id, length, rng)
    ]
    rng.shuffle(rows)
    repairs = ConversationRepair(segment_bytes=segment_bytes).repair(
        make_turns_df(spark, rows)
    )
    assert collect_sorted(build_repair_report(repairs)) == sort_rows(
        build_reports(rows)
    )


def test_splits_large_conversations_and_duplicate_turns_across_tasks(spark):
    rows = [(1, None, "user", "Hello?")] * 3000
    rows += [(1, 7, ROLES[n % 7], f"Remark {n}.") for n in range(3000)]
    segmented = ConversationRepair(segment_bytes=30_000).repair(
        make_turns_df(spark, rows)
    )
    unsegmented = ConversationRepair().repair(make_turns_df(spark, rows))
    assert max(size for (size,) in collect_sorted(segmented, "length(audit)")) < 200
    assert collect_sorted(build_repair_report(segmented)) == collect_sorted(
        build_repair_report(unsegmented)
    )


def test_preserves_multi_megabyte_texts(spark):
    long_text = "word " * 2_000_000
    rows = [
        (1, 1, "user", long_text + "?"),
        (1, 2, "assistant", long_text + "!"),
        (1, 3, "user", long_text + "?"),
    ]
    report = build_repair_report(
        ConversationRepair().repair(make_turns_df(spark, rows))
    )
    assert collect_sorted(report) == build_reports(rows)


def test_invalid_utf8_passes_through_unchanged(spark):
    # Deliberately corrupted text.
    df = spark.sql(
        """VALUES (1, 1, 'user', string(X'FF2E')), (1, 2, 'assistant', 'What?')
           AS turns(conv_id, turn, role, text)"""
    )
    turns = explode_repaired_turns(ConversationRepair().repair(df))
    assert collect_sorted(turns.filter("turn = 1"), "hex(text)") == [("FF2E",)]


def test_empty_input_returns_no_rows(spark):
    repairs = ConversationRepair().repair(make_turns_df(spark, []))
    assert (
        collect_sorted(build_repair_report(repairs))
        == collect_sorted(explode_repaired_turns(repairs))
        == []
    )


def test_sample_matches_brute_force_with_single_shuffle(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/conversations.parquet")
    rows = [tuple(row.values()) for row in table.to_pylist()]
    report = build_repair_report(jobs.repaired_conversations(spark, corpus_dir))
    assert collect_sorted(report) == sort_rows(build_reports(rows))
    assert get_final_plan(report).count("Exchange") == 1
