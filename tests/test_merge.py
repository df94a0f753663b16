"""Tests for merge rules, using hand-computed cases and a row-by-row Python reference."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.operators.keys import salt_duplicates
from stockloom.operators.merge import (
    IfChanged,
    IfNewer,
    MergeRule,
    NullKeyPolicy,
    Overwrite,
    classify_merge_actions,
    replay_batches,
    upsert,
    with_digest,
)
from stockloom.sources.scratch import materialize
from tests.support.frames import make_df, sort_rows, collect_sorted
from tests.support.sessions import with_settings

SCHEMA = "id string, value string, batch_no int, row_version bigint"

# Pair each policy with an equivalent predicate on (id, value, batch_no, row_version) tuples.
POLICIES = {
    "overwrite": (Overwrite(), lambda new, old: True),
    "if_newer": (IfNewer(), lambda new, old: version(new) > version(old)),
    "if_changed": (
        IfChanged(("value", "row_version")),
        lambda new, old: (new[1] or "", new[3] or 0) != (old[1] or "", old[3] or 0),
    ),
    "if_changed_strictly": (
        IfChanged(("value",), strict=("row_version",)),
        lambda new, old: (new[1] or "") != (old[1] or "")
        or len({new[3], old[3]} - {None}) == 2,
    ),
}


def version(row):
    return -1 if row[3] is None else row[3]


def random_rows(seed):
    rng = random.Random(seed)
    values = {}
    rows = []
    for _ in range(300):
        key = rng.choice([None, *map(str, range(40))])
        batch_no = rng.randint(1, 5)
        row_version = rng.choice([None, None, 0, 1, 2])
        value = values.setdefault(
            (key, batch_no, row_version), rng.choice([None, "", "", "a"])
        )
        rows.append((key, value, batch_no, row_version))
    return rows


def reference_merge(rows, should_update):
    """Merge in Python and return the final rows and the action for each key in each batch."""
    target = {}
    null_key_rows = [row for row in rows if row[0] is None]
    actions = [(None, row[2], "inserted") for row in null_key_rows]
    keyed_rows = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: (row[2], row[0])
    )
    for (batch_no, key), versions in groupby(
        keyed_rows, key=lambda row: (row[2], row[0])
    ):
        row = max(versions, key=version)
        if key not in target or should_update(row, target[key]):
            actions.append((key, batch_no, "updated" if key in target else "inserted"))
            target[key] = row
        else:
            actions.append((key, batch_no, "unchanged"))
    return sort_rows([*target.values(), *null_key_rows]), sort_rows(actions)


@pytest.mark.parametrize("policy", POLICIES)
def test_upsert_replay_and_merge_actions_match_reference(spark, policy):
    on_match, should_update = POLICIES[policy]
    rule = MergeRule(("id",), on_match, null_keys=NullKeyPolicy.DISTINCT)
    rows = random_rows(seed=len(policy))
    staged_df = make_df(spark, SCHEMA, rows)
    expected_rows, expected_actions = reference_merge(rows, should_update)

    target_df = staged_df.filter("false")
    for batch_no in range(1, 6):
        target_df = materialize(
            upsert(target_df, staged_df.filter(f"batch_no = {batch_no}"), rule)
        )

    assert collect_sorted(target_df) == expected_rows
    assert collect_sorted(replay_batches(staged_df, rule)) == expected_rows
    assert collect_sorted(classify_merge_actions(staged_df, rule)) == expected_actions


@pytest.mark.parametrize(
    ("policy", "updated"),
    [
        (
            "overwrite",
            {"newer", "older", "same version", "blank for null", "null value"},
        ),
        ("if_newer", {"newer", "null value"}),
        ("if_changed", {"newer", "older", "same version", "null value"}),
    ],
)
def test_policy_updates_expected_rows(spark, policy, updated):
    cases = {
        "newer": (("a", 1), ("b", 2)),
        "older": (("a", 2), ("b", 1)),
        "same version": (("a", 1), ("b", 1)),
        "blank for null": ((None, 1), ("", 1)),
        "null value": (("a", 1), (None, 2)),
    }
    existing = {case: (case, old[0], 1, old[1]) for case, (old, _) in cases.items()}
    incoming = {case: (case, new[0], 2, new[1]) for case, (_, new) in cases.items()}
    rule = MergeRule(("id",), POLICIES[policy][0])

    merged_df = upsert(
        make_df(spark, SCHEMA, existing.values()),
        make_df(spark, SCHEMA, incoming.values()),
        rule,
    )

    assert collect_sorted(merged_df) == sort_rows(
        (incoming if case in updated else existing)[case] for case in cases
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.none() | st.text(), st.integers(1, 4))
    )
)
def test_if_newer_is_idempotent_and_independent_of_batch_order(spark, records):
    rows = [(*record, row_version) for row_version, record in enumerate(records)]
    staged_df = make_df(spark, SCHEMA, rows)
    rule = MergeRule(("id",), IfNewer())
    latest_rows = sort_rows({row[0]: row for row in rows}.values())

    merged_df = replay_batches(staged_df, rule)

    assert (
        collect_sorted(merged_df)
        == collect_sorted(upsert(merged_df, staged_df, rule))
        == latest_rows
    )


def test_row_version_in_merge_key_retains_every_version(spark):
    staged_df = make_df(
        spark, SCHEMA, [("k", "a", 1, 1), ("k", "b", 1, 2), ("k", "resent", 2, 1)]
    )
    merged_df = replay_batches(staged_df, MergeRule(("id", "row_version")))
    assert collect_sorted(merged_df, "row_version", "value") == [
        (1, "resent"),
        (2, "b"),
    ]


def test_preserved_column_is_unchanged_on_update_and_null_on_insert(spark):
    target_df = make_df(spark, SCHEMA, [("known", "ours", 1, 1)])
    batch_df = make_df(
        spark, SCHEMA, [("known", "theirs", 2, 2), ("new", "theirs", 2, 1)]
    )
    merged_df = upsert(target_df, batch_df, MergeRule(("id",), preserved=("value",)))
    assert collect_sorted(merged_df) == [("known", "ours", 2, 2), ("new", None, 2, 1)]


def test_detects_single_column_change_in_wide_table(spark):
    columns = tuple(f"field_{i}" for i in range(134))
    schema = (
        f"id string, {' int, '.join(columns)} int, batch_no int, row_version bigint"
    )
    zeros = [0] * len(columns)
    nulls = [None] * len(columns)
    target_df = make_df(
        spark, schema, [("same", *zeros, 1, 1), ("changed", *zeros, 1, 1)]
    )
    batch_df = make_df(
        spark, schema, [("same", *nulls, 2, 1), ("changed", *zeros[1:], 9, 2, 1)]
    )
    merged_df = upsert(target_df, batch_df, MergeRule(("id",), IfChanged(columns)))
    assert collect_sorted(merged_df, "id", "batch_no") == [("changed", 2), ("same", 1)]


def test_digests_differ_exactly_when_tracked_columns_differ(spark):
    column_values = {
        "a": "NULL, '', ' ', 'x', 'xx'",
        "b": "NULL, '', 'x'",
        "amount": "NULL, 0.0, 0.0001",
        "moment": "NULL, TIMESTAMP_NTZ'1900-01-01', TIMESTAMP_NTZ'1900-01-01 00:00:00.000001'",
        "tags": "NULL, array(1, NULL), array(NULL, 1)",
    }
    df = spark.range(1)
    for name, values in column_values.items():
        df = df.selectExpr("*", f"explode(array({values})) AS {name}")
    rule = MergeRule(("id",), IfChanged(tuple(column_values)))
    digest_df, _ = with_digest(df, rule, "digest")
    new_df, old_df = (
        digest_df.selectExpr(f"struct(*) AS {side}") for side in ("new", "old")
    )

    change_exprs = (
        rule.on_match.accepts("new", "old", df.schema),
        "new.digest != old.digest",
    )

    assert set(
        collect_sorted(new_df.crossJoin(old_df).selectExpr(*change_exprs).distinct())
    ) == {(0, 0), (1, 1)}


def test_digest_ignores_added_blank_column_and_column_order(spark):
    def compute_digest(*columns: str) -> list[tuple]:
        df = spark.range(1).selectExpr("id", *columns)
        rule = MergeRule(("id",), IfChanged(tuple(df.columns[1:])))
        return collect_sorted(with_digest(df, rule, "digest")[0], "digest")

    assert compute_digest("1 AS a", "2 AS c") == compute_digest(
        "2 AS c", "'' AS b", "1 AS a"
    )


def test_surrogate_keys_are_contiguous_stable_and_deterministic(spark):
    rule = MergeRule(("id",), null_keys=NullKeyPolicy.DISTINCT, surrogate_key="key")
    staged_df = make_df(spark, SCHEMA, random_rows(seed=3)).filter("batch_no <= 2")
    initial_df = materialize(replay_batches(staged_df.filter("batch_no = 1"), rule))
    final_rows = collect_sorted(replay_batches(staged_df, rule))

    assert [row[0] for row in final_rows] == list(range(1, len(final_rows) + 1))
    assert Counter(collect_sorted(initial_df, "key", "id")) <= Counter(
        row[:2] for row in final_rows
    )
    assert collect_sorted(replay_batches(staged_df.repartition(5), rule)) == final_rows
    assert (
        collect_sorted(upsert(initial_df, staged_df.filter("batch_no = 2"), rule))
        == final_rows
    )


def test_salting_splits_duplicates_into_bounded_groups_without_losing_rows(spark):
    df = make_df(spark, "id string", [(None,)] * 7 + [("a",)] * 3 + [("b",)]).toDF(
        "item no."
    )
    group_sizes = Counter(
        map(tuple, salt_duplicates(df, "share", share_rows=3).collect())
    )
    assert group_sizes == {
        (None, 0): 3,
        (None, 1): 3,
        (None, 2): 1,
        ("a", 0): 3,
        ("b", 0): 1,
    }


def test_many_null_key_duplicates_get_contiguous_keys_across_partitions(spark):
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    staged_df = session.range(450_000).selectExpr(
        "string(NULL) AS id", "1 AS batch_no", "1L AS row_version"
    )
    merged_df = replay_batches(
        staged_df,
        MergeRule(("id",), null_keys=NullKeyPolicy.DISTINCT, surrogate_key="key"),
    )
    key_partitions = merged_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).toArrow()
    assert sorted(key_partitions["key"].to_pylist()) == list(range(1, 450_001))
    assert len(key_partitions["task"].unique()) > 1
