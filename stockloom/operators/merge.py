"""Keyed upserts of versioned rows that arrive in numbered batches.

A `MergeRule` defines the merge key and the behaviour on a match. The same rule is used by:

- `merge_changes` and `upsert`, which apply one batch to the target table;
- `merge_full_extract`, which applies a full snapshot of the source;
- `replay_batches`, which computes the final state without storing intermediate results;
- `classify_merge_actions`, which reports the merge action for each key and batch.

Each batch is deduplicated to the highest version per key. Only `merge_full_extract` deletes rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DatetimeType,
    NumericType,
    StringType,
    StructType,
)

from stockloom.functions.sql import (
    any_of,
    comma_separated,
    literal,
    all_not_null,
    over,
    quoted,
)
from stockloom.operators.joins import join_one_to_one, lookup
from stockloom.operators.keys import assign_surrogate_keys, salt_duplicates
from stockloom.operators.relational import (
    derive,
    first_per_key,
    select_in_order,
    project,
    union_by_name,
)

BATCH = "batch_no"
VERSION = "row_version"

# Key history windows are sorted by batch descending, so FOLLOWING rows are earlier batches.
_NEWEST_FIRST = (f"{BATCH} DESC",)
_EARLIER_BATCHES = "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"

# JSON options that preserve microseconds and do not depend on session settings.
_LOSSLESS_JSON_OPTIONS = """map('timeZone', 'UTC', 'ignoreNullFields', 'true',
    'timestampFormat', 'y-M-d H:m:s.SSSSSS', 'timestampNTZFormat', 'y-M-d H:m:s.SSSSSS')"""


class MatchPolicy(ABC):
    """Decides whether an incoming row replaces the stored row with the same key."""

    #: The columns used by the update condition.
    watched: tuple[str, ...] = ()

    #: A sort order that ranks each key's final row first, or None if no such order exists.
    precedence: tuple[str, ...] | None = None

    @abstractmethod
    def accepts(self, incoming: str, stored: str, schema: StructType) -> str:
        """Return the SQL update condition, given two structs of the watched columns."""

    def stored_before(
        self, row_expr: str, key_columns: tuple[str, ...], schema: StructType
    ) -> str:
        """Return a window expression for the prior stored state, given one row per key and batch."""
        return f"lead({row_expr}) {over(key_columns, _NEWEST_FIRST)}"


class Overwrite(MatchPolicy):
    """Always updates on a match, even if the incoming version is older."""

    precedence = (f"{BATCH} DESC", f"{VERSION} DESC")

    def accepts(self, incoming: str, stored: str, schema: StructType) -> str:
        return "true"


class IfNewer(MatchPolicy):
    """Updates only if the incoming version is strictly greater; null sorts lowest."""

    watched = (VERSION,)
    precedence = (f"{VERSION} DESC", BATCH)

    def accepts(self, incoming: str, stored: str, schema: StructType) -> str:
        return f"struct({incoming}.{VERSION}) > struct({stored}.{VERSION})"

    def stored_before(
        self, row_expr: str, key_columns: tuple[str, ...], schema: StructType
    ) -> str:
        return f"max({row_expr}) {over(key_columns, _NEWEST_FIRST, _EARLIER_BATCHES)}"


class IfChanged(MatchPolicy):
    """Updates only if a watched column has changed.

    In `defaulted` columns, null equals the type's default value: '', 0 or 1900-01-01.
    In `strict` columns, a null on either side never counts as a change.
    """

    def __init__(
        self, defaulted: tuple[str, ...], strict: tuple[str, ...] = ()
    ) -> None:
        self.defaulted = defaulted
        self.strict = strict
        self.watched = (*defaulted, *strict)

    def accepts(self, incoming: str, stored: str, schema: StructType) -> str:
        change_conditions = [
            f"{incoming}.{name} != {stored}.{name}" for name in self.strict
        ]
        for name in self.defaulted:
            default = _blank_value(schema[name].dataType)
            new, old = (
                f"coalesce({row}.{quoted(name)}, {default})"
                for row in (incoming, stored)
            )
            change_conditions.append(f"NOT {new} <=> {old}")
        return any_of(change_conditions)

    def stored_before(
        self, row_expr: str, key_columns: tuple[str, ...], schema: StructType
    ) -> str:
        if not self.strict:
            return super().stored_before(row_expr, key_columns, schema)
        # Strict comparison is not transitive (1 "equals" null "equals" 2), so the previous
        # batch alone is not enough. Reduce the full history, which has one element per batch.
        history = f"reverse(collect_list({row_expr}) {over(key_columns, _NEWEST_FIRST, _EARLIER_BATCHES)})"
        should_update = f"kept IS NULL OR {self.accepts('later', 'kept', schema)}"
        typed_null = f"if(false, {row_expr}, NULL)"
        return f"aggregate({history}, {typed_null}, (kept, later) -> if({should_update}, later, kept))"


def _blank_value(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "''"
    if isinstance(data_type, NumericType):
        return "0"
    if isinstance(data_type, DatetimeType):
        return f"CAST('1900-01-01' AS {data_type.simpleString()})"
    return "NULL"


class NullKeyPolicy(Enum):
    """How nulls in the merge key are handled."""

    #: Null keys are not allowed; the load rejects any batch that contains one.
    FORBIDDEN = auto()
    #: Rows with null keys never match and are always inserted, including duplicates.
    DISTINCT = auto()
    #: Keys are compared with null-safe equality.
    EQUAL = auto()


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging staged rows into a target table.

    Attributes:
        key: The merge key columns. Including the version column retains every version.
        on_match: When to update a matched row with the incoming values, including nulls.
        null_keys: How rows with a null in the merge key are matched.
        tie_break: Columns used only to break ties between rows with the same key, batch
            and version. The row with the lowest values is kept; the columns are not stored.
        preserved: Columns that the merge never writes: null on insert, unchanged on update.
        surrogate_key: A leading column of stable numeric keys, assigned on insert.
    """

    key: tuple[str, ...]
    on_match: MatchPolicy = Overwrite()
    null_keys: NullKeyPolicy = NullKeyPolicy.FORBIDDEN
    tie_break: tuple[str, ...] = ()
    preserved: tuple[str, ...] = ()
    surrogate_key: str | None = None

    @property
    def inherited(self) -> tuple[str, ...]:
        """The columns that keep their stored value on update."""
        return (
            (self.surrogate_key, *self.preserved)
            if self.surrogate_key
            else self.preserved
        )

    @property
    def reads_stored_rows(self) -> bool:
        """Whether computing a batch's changes requires reading the target table."""
        return bool(self.on_match.watched or self.inherited)


def with_digest(
    df: DataFrame,
    rule: MergeRule,
    digest_column: str,
    column_mapping: Mapping[str, str] | None = None,
) -> tuple[DataFrame, MergeRule]:
    """Return `df` with a hash of its defaulted columns, and a rule that compares the hash instead.

    Storing the digest lets a merge skip reading those columns. It excludes null and default values
    and hashes the rest with their column names, so it is stable when the source adds or reorders
    columns. The hash is 64 bits, so a collision hides about one change in 10**19.

    `column_mapping` maps watched columns to their names in `df`, where these differ. Policies other
    than `IfChanged` need no digest, so the inputs are returned unchanged.
    """
    policy = rule.on_match
    if not isinstance(policy, IfChanged):
        return df, rule
    hash_inputs = ["0"]
    for name in sorted(policy.defaulted):
        field = df.schema[(column_mapping or {}).get(name, name)]
        column = quoted(field.name)
        default = _blank_value(field.dataType)
        is_populated = (
            f"{column} IS NOT NULL" if default == "NULL" else f"{column} != {default}"
        )
        if not isinstance(field.dataType, AtomicType):
            # Convert to JSON first: hashing a nested value ignores the position of its nulls.
            column = f"to_json({column}, {_LOSSLESS_JSON_OPTIONS})"
        hash_inputs.append(
            f"if({is_populated}, xxhash64({literal(name)}, {column}), NULL)"
        )
    hashed_df = project(
        df, "*", **{digest_column: f"xxhash64({comma_separated(hash_inputs)})"}
    )
    return hashed_df, replace(rule, on_match=IfChanged((digest_column,), policy.strict))


def merge_changes(
    target_df: DataFrame | None, batch_df: DataFrame, rule: MergeRule, last_key: int = 0
) -> DataFrame:
    """Return the rows that one batch inserts or updates, ready to be written.

    `target_df` only needs the rows matching the batch's keys, and is None for an empty table.
    `last_key` is the highest surrogate key assigned so far.
    """
    changes_df = _deduplicate_batches(batch_df, rule, rule.key).drop(*rule.preserved)
    if target_df is not None and rule.reads_stored_rows:
        comparison_struct = _comparison_struct_expr(rule)
        existing_df = project(
            target_df, *rule.key, *rule.inherited, _stored=comparison_struct
        )
        should_update = rule.on_match.accepts("_incoming", "_stored", batch_df.schema)
        incoming_df = project(changes_df, "*", _incoming=comparison_struct)
        if rule.null_keys is NullKeyPolicy.EQUAL:
            joined_df = lookup(incoming_df, existing_df, rule.key, nulls_match=True)
        else:
            joined_df = join_one_to_one(incoming_df, existing_df, rule.key)
        changes_df = joined_df.filter(f"_stored IS NULL OR {should_update}").drop(
            "_incoming", "_stored"
        )
    return _finalize_merged_rows(
        changes_df, batch_df, rule, inserted_in=BATCH, last_key=last_key
    )


def upsert(target_df: DataFrame, batch_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return `target_df` with one batch upserted. The caller is responsible for writing it."""
    last_key = 0
    if rule.surrogate_key:
        last_key = target_df.selectExpr(
            f"coalesce(max({rule.surrogate_key}), 0)"
        ).first()[0]
    changes_df = merge_changes(target_df, batch_df, rule, last_key)
    nulls_match = rule.null_keys is NullKeyPolicy.EQUAL
    unchanged_df = lookup(
        target_df, changes_df, rule.key, "left_anti", nulls_match=nulls_match
    )
    return unchanged_df.unionByName(changes_df)


def merge_full_extract(
    target_df: DataFrame, extract_df: DataFrame, rule: MergeRule
) -> tuple[DataFrame, DataFrame]:
    """Return the merged table and the target rows deleted because the full extract lacks them.

    Both DataFrames must have the same columns and no null keys. Preserved columns are taken from
    the extract on insert and never updated.
    """
    value_columns = [
        name for name in target_df.columns if name not in (*rule.key, *rule.preserved)
    ]
    value_struct = f"struct({comma_separated(map(quoted, value_columns))})"
    preserved_aliases = {f"_held_{name}": name for name in rule.preserved}
    deduplicated_df = _deduplicate_batches(extract_df, rule, rule.key)
    joined_df = join_one_to_one(
        project(deduplicated_df, *rule.key, *rule.preserved, _incoming=value_struct),
        project(target_df, *rule.key, **preserved_aliases, _stored=value_struct),
        rule.key,
    )
    should_update = rule.on_match.accepts("_incoming", "_stored", extract_df.schema)
    merged_df = project(
        joined_df,
        *rule.key,
        **{
            name: f"if(_stored IS NULL, {name}, {alias})"
            for alias, name in preserved_aliases.items()
        },
        _row=f"if(_stored IS NULL OR {should_update}, _incoming, _stored)",
    )
    current_df = project(merged_df, *rule.key, *rule.preserved, "_row.*")
    deleted_df = join_one_to_one(
        target_df, project(extract_df, *rule.key).distinct(), rule.key, "left_anti"
    )
    return select_in_order(current_df, target_df.columns), select_in_order(
        deleted_df, target_df.columns
    )


def replay_batches(staged_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the result of merging all batches in order, including surrogate keys."""
    precedence = rule.on_match.precedence
    if precedence and not rule.surrogate_key:
        final_df = first_per_key(
            _filter_matchable(staged_df, rule), rule.key, [*precedence, *rule.tie_break]
        )
    else:
        changes_df = _build_key_histories(staged_df, rule).filter(
            "action != 'unchanged'"
        )
        final_df = first_per_key(changes_df, rule.key, _NEWEST_FIRST)
    inserted_in = f"coalesce(_first_batch, {BATCH})"
    final_df = final_df.drop(*rule.preserved)
    return _finalize_merged_rows(
        final_df, staged_df, rule, inserted_in=inserted_in, last_key=0
    )


def classify_merge_actions(staged_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the key, batch and merge `action` of each row left after per-batch deduplication.

    The action is 'inserted', 'updated' or 'unchanged'.
    """
    columns = (*rule.key, BATCH)
    action_dfs = [project(_build_key_histories(staged_df, rule), *columns, "action")]
    if rule.null_keys is NullKeyPolicy.DISTINCT:
        action_dfs.append(
            project(_filter_unmatchable(staged_df, rule), *columns, action="'inserted'")
        )
    return union_by_name(action_dfs)


def _filter_matchable(df: DataFrame, rule: MergeRule) -> DataFrame:
    return (
        df.filter(all_not_null(rule.key))
        if rule.null_keys is NullKeyPolicy.DISTINCT
        else df
    )


def _filter_unmatchable(df: DataFrame, rule: MergeRule) -> DataFrame:
    return df.filter(f"NOT {all_not_null(rule.key)}")


def _deduplicate_batches(
    df: DataFrame, rule: MergeRule, key_columns: tuple[str, ...]
) -> DataFrame:
    return first_per_key(
        _filter_matchable(df, rule), key_columns, [f"{VERSION} DESC", *rule.tie_break]
    )


def _comparison_struct_expr(rule: MergeRule) -> str:
    return f"struct({comma_separated(map(quoted, [*rule.on_match.watched, BATCH]))})"


def _build_key_histories(staged_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the latest row per key and batch, with its `action` and the key's `_first_batch`.

    Deduplicating first limits each window to one row per batch, however often a key repeats.
    """
    policy = rule.on_match
    deduplicated_df = _deduplicate_batches(staged_df, rule, (*rule.key, BATCH))
    comparison_df = project(
        project(deduplicated_df, "*", _incoming=_comparison_struct_expr(rule)),
        "*",
        _stored=policy.stored_before("_incoming", rule.key, staged_df.schema),
        _first_batch=f"min({BATCH}) {over(rule.key)}",
    )
    should_update = policy.accepts("_incoming", "_stored", staged_df.schema)
    return project(
        comparison_df,
        "* EXCEPT (_incoming, _stored)",
        action=f"""CASE WHEN _stored IS NULL THEN 'inserted'
                        WHEN {should_update} THEN 'updated'
                        ELSE 'unchanged' END""",
    )


def _finalize_merged_rows(
    df: DataFrame,
    staged_df: DataFrame,
    rule: MergeRule,
    *,
    inserted_in: str,
    last_key: int,
) -> DataFrame:
    """Append unmatchable null-key rows, assign surrogate keys to new rows and order the columns."""
    if rule.null_keys is NullKeyPolicy.DISTINCT:
        null_key_df = _filter_unmatchable(staged_df, rule).drop(*rule.preserved)
        df = union_by_name(
            [
                df,
                (
                    salt_duplicates(null_key_df, "_share")
                    if rule.surrogate_key
                    else null_key_df
                ),
            ]
        )
    column_types = {
        name: data_type
        for name, data_type in staged_df.dtypes
        if name not in rule.tie_break
    }
    if rule.surrogate_key:
        column_types = {rule.surrogate_key: "bigint", **column_types}
    missing_columns = [name for name in rule.inherited if name not in df.columns]
    if missing_columns:
        df = derive(
            df,
            **{name: f"CAST(NULL AS {column_types[name]})" for name in missing_columns},
        )
    if rule.surrogate_key:
        identity_exprs = list(rule.key)
        if rule.null_keys is NullKeyPolicy.DISTINCT:
            identity_exprs += [
                f"if({all_not_null(rule.key)}, NULL, {VERSION})",
                "nullif(_share, 0)",
            ]
        df = assign_surrogate_keys(
            df, rule.surrogate_key, identity_exprs, cohort=inserted_in, after=last_key
        )
    return select_in_order(df, list(column_types))
