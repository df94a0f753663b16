"""Merge-on-read catalog tables with one partition of changed rows per batch, bucketed by key.

A row is current if no later partition contains its key. All rows for a key share a bucket, so this
anti join needs no shuffle, nor do downstream joins and aggregations on the bucket columns.
Filters are pushed down to the main scan, and only keys are read when checking later partitions.
Files are sorted by key, so looking up a batch's keys reads only the Parquet pages near them.
"""

import math
from collections.abc import Callable
from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom import limits
from stockloom.functions.sql import (
    all_of,
    comma_separated,
    literal,
    all_not_null,
    quoted,
)
from stockloom.operators.joins import prefilter_by_keys, prefilter_by_ranges
from stockloom.operators.merge import BATCH, NullKeyPolicy
from stockloom.operators.relational import aggregate, select_in_order, project
from stockloom.sources import views
from stockloom.sources.partitions import (
    MONTH,
    METADATA_FILE,
    INTERNAL_COLUMN_PREFIX,
    Metadata,
    Partitions,
    exclude_internal_columns,
)

# A transformation that filters rows without modifying them.
RowFilter = Callable[[DataFrame], DataFrame]

_KEY_HASH = f"{INTERNAL_COLUMN_PREFIX}key_hash"
_ROWS_PER_BUCKET = 4_000_000
# A bucket larger than this multiple of the batch's average bucket size indicates a hot key.
_MAX_SKEW_RATIO = 1.5
# Keep Parquet pages small, as a page is the smallest unit that a lookup can read.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class TableLayout:
    """A table's key, bucketing and partitioning configuration.

    Attributes:
        key: The columns that identify a record. A batch has at most one row per key.
        null_keys: How nulls in the key are handled.
        bucket_by: The key columns used to join to other tables. Defaults to the full key.
        month: A SQL expression for the month number used to subpartition each batch.
        numbered_by: The partition column that holds the batch number.
    """

    key: tuple[str, ...]
    null_keys: NullKeyPolicy = NullKeyPolicy.FORBIDDEN
    bucket_by: tuple[str, ...] = ()
    month: str | None = None
    numbered_by: str = BATCH

    @property
    def bucket_columns(self) -> tuple[str, ...]:
        """The bucketing columns. Null-safe keys are hashed, as null-safe joins ignore buckets."""
        return (
            (_KEY_HASH,)
            if self.null_keys is NullKeyPolicy.EQUAL
            else self.bucket_by or self.key
        )

    @property
    def sort_columns(self) -> list[str]:
        """The sort order within a file. `company` goes last because of its low cardinality."""
        columns = dict.fromkeys([*self.bucket_by, *self.key])
        return sorted(columns, key=lambda name: name == "company")

    @property
    def same_key(self) -> str:
        """The join condition that matches keys between the aliases `kept` and `other`."""
        conditions = [f"kept.{name} = other.{name}" for name in self.bucket_columns]
        if non_bucket_keys := [
            name for name in self.key if name not in self.bucket_columns
        ]:
            # Use <= and >=, as Spark would partition on every equi-join key and shuffle both sides.
            left_keys, right_keys = (
                comma_separated(f"{alias}.{name}" for name in non_bucket_keys)
                for alias in ("kept", "other")
            )
            conditions += [
                f"struct({left_keys}) {op} struct({right_keys})" for op in ("<=", ">=")
            ]
        return all_of(conditions)

    @property
    def is_superseded(self) -> str:
        """The `same_key` condition, also requiring `other` to be from a later batch."""
        return f"{self.same_key} AND other.{self.numbered_by} > kept.{self.numbered_by}"

    def filed(self, rows: DataFrame) -> DataFrame:
        """Add the columns needed for partitioning and bucketing."""
        extra_columns = (
            {} if self.numbered_by in rows.columns else {self.numbered_by: "int(NULL)"}
        )
        if self.null_keys is NullKeyPolicy.EQUAL:
            extra_columns[_KEY_HASH] = f"xxhash64({comma_separated(self.key)})"
        if self.month:
            extra_columns[MONTH] = self.month
        return project(rows, "*", **extra_columns) if extra_columns else rows


class BucketedTable:
    """A snapshot of a table taken when it was opened, plus batches added through this instance."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.layout = layout
        self.partitions = Partitions(spark, path, layout.numbered_by)
        self.batches = self.partitions.numbers
        self._spark, self._folder = spark, self.partitions.folder
        self._name = views.external_table_name(self._folder.path)
        self._is_listed = False

    @property
    def exists(self) -> bool:
        """Whether the table has a batch or was created empty."""
        return bool(self.partitions.numbers) or self._folder.exists(METADATA_FILE)

    @property
    def version(self) -> int | None:
        """The latest batch number, or None if there are no batches."""
        return max(self.batches, default=None)

    @property
    def schema(self) -> StructType:
        """The stored schema, including internal columns."""
        return StructType.fromJson(self._definition["schema"])

    def through(self, version: int | None) -> "BucketedTable":
        """Return a snapshot for reading the table as of `version`."""
        self._list_files()
        snapshot = copy(self)
        snapshot.batches = [
            n for n in self.batches if version is not None and n <= version
        ]
        return snapshot

    def create(self, template: DataFrame, about_rows: int = 0) -> None:
        """Create an empty table, so that its schema is available before the first batch.

        `about_rows` is the estimated row count, used to choose the number of buckets.
        """
        schema = self.layout.filed(template).schema.toNullable()
        num_buckets = self._buckets_for(about_rows)
        self._folder.create_json(
            METADATA_FILE, {"schema": schema.jsonValue(), "buckets": num_buckets}
        )

    def aligned(self, rows: DataFrame, about_rows: int) -> DataFrame:
        """Repartition by bucket, so that grouping by key and then writing takes a single shuffle.

        Rows are returned unchanged if a bucket would be heavily skewed. It is then better to
        shuffle twice and deduplicate hot keys before the first shuffle. Checking a large batch
        for skew triggers a Spark job.
        """
        if self.layout.null_keys is not NullKeyPolicy.FORBIDDEN:
            return rows
        num_buckets = self._buckets(about_rows)
        max_group_rows = limits.MAX_GROUP_ROWS.of(self._spark)
        if about_rows > max_group_rows:
            bucket_expr = f"pmod(hash({comma_separated(self.layout.bucket_columns)}), {num_buckets})"
            bucket_sizes = aggregate(
                project(rows, bucket=bucket_expr), ["bucket"], size="count(*)"
            )
            max_bucket_size = max(
                (size for _, size in bucket_sizes.collect()), default=0
            )
            if max_bucket_size > max(
                max_group_rows, _MAX_SKEW_RATIO * about_rows / num_buckets
            ):
                return rows
        return self._by_bucket(rows, num_buckets)

    def add(
        self,
        batch_no: int,
        rows: DataFrame,
        build_metadata: Callable[..., Metadata] = dict,
        about_rows: int = 0,
        **metrics: str,
    ) -> None:
        """Upsert rows as a new batch, which must be later than all existing batches.

        After the write, `build_metadata` is called with the observed `metrics`, and its result is
        published with the batch. `about_rows` determines the bucket count of a new table.
        """
        if any(existing_no >= batch_no for existing_no in self.partitions.numbers):
            raise ValueError(f"{self._folder.path} is already past batch {batch_no}")
        rows = self.layout.filed(rows)
        observation = Observation()
        num_buckets = self._buckets(about_rows)
        aggregates = (F.expr(sql).alias(name) for name, sql in metrics.items())
        repartitioned = self._by_bucket(rows, num_buckets).observe(
            observation, F.count("*").alias("n"), *aggregates
        )
        draft = self.partitions.new_draft(batch_no)
        self._write(repartitioned, self._folder.path_of(draft), num_buckets)
        observed_metrics = observation.get
        schema = rows.schema.toNullable().jsonValue()
        row_count = observed_metrics.pop("n")
        base_metadata = {
            "schema": schema,
            "buckets": num_buckets,
            "rows": row_count,
            "total": self._total + row_count,
        }
        self.partitions.publish(
            draft, batch_no, {**base_metadata, **build_metadata(**observed_metrics)}
        )
        self.batches = self.partitions.numbers
        if self._is_listed or self._spark.catalog.tableExists(self._name):
            self._list_batch(batch_no)

    def current(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the current rows, optionally filtered. Later batches do not affect the result."""
        stored_rows = self._stored()
        rows = row_filter(stored_rows) if row_filter else stored_rows
        if self.layout.null_keys is not NullKeyPolicy.DISTINCT:
            return self._shown(self._unsuperseded(rows, stored_rows, self.batches))
        # There may be many null-key rows, so read them separately to avoid a skewed bucketed scan.
        has_key = all_not_null(self.layout.key)
        keyed_rows = self._unsuperseded(rows.filter(has_key), stored_rows, self.batches)
        return self._shown(keyed_rows.union(rows.filter(f"NOT {has_key}")))

    def current_from(self, start_month: int) -> DataFrame:
        """Return the current rows from `start_month` onward.

        An update may move a row to an earlier month, but only after the first batch containing a
        requested month. Earlier batches, and that batch's earlier months, are therefore pruned.
        """
        stored_rows = self._stored()
        partitions = self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        partition_values = (
            [int(segment.partition("=")[2]) for segment in name.split("/")]
            for (name,) in partitions
        )
        first_batch = min(
            (batch_no for batch_no, month in partition_values if month >= start_month),
            default=math.inf,
        )
        batches = [batch_no for batch_no in self.batches if batch_no >= first_batch]
        recent_rows = stored_rows.filter(f"{MONTH} >= {start_month}")
        return self._shown(self._unsuperseded(recent_rows, stored_rows, batches))

    def matching(self, lookup_keys: DataFrame, max_key_count: int) -> DataFrame:
        """Return a superset of the current rows matching `lookup_keys`, with internal columns.

        `max_key_count` is an upper bound on the row count of `lookup_keys`.
        """
        rows = self._stored()
        if self._total > limits.MAX_FULL_SCAN_ROWS.of(self._spark):
            rows = prefilter_by_ranges(
                rows, lookup_keys, self.layout.sort_columns[0], max_key_count
            )
        rows = prefilter_by_keys(rows, lookup_keys, self.layout.key, max_key_count)
        return self._unsuperseded(rows, rows, self.batches)

    def count_since(self, version: int | None) -> int:
        """Count the rows written after `version`, using only batch metadata."""
        later_batches = (n for n in self.batches if version is None or n > version)
        return sum(
            self.partitions.note_of(batch_no)["rows"] for batch_no in later_batches
        )

    def written_since(self, version: int | None) -> DataFrame:
        """Return the rows written by batches after `version`."""
        return self._shown(self._stored(after=version))

    def replaced_since(self, version: int | None) -> DataFrame:
        """Return the rows that were current at `version` and have since been superseded."""
        new_rows = self._stored(after=version)
        previous_rows = self.through(version).matching(
            new_rows, self.count_since(version)
        )
        return self._shown(
            self._joined(previous_rows, new_rows, self.layout.same_key, "left_semi")
        )

    def publish(
        self, namespace: str, name: str, month_alias: str | None = None
    ) -> None:
        """Publish the current rows as the view `namespace.name`, which also reflects later batches.

        `month_alias` exposes the month partition column under that name. Filtering on it, or
        joining it to a few months, prunes the partitions of all other months.
        """
        self._list_files()
        columns = list(map(quoted, exclude_internal_columns(self.schema.names)))
        if month_alias:
            columns.append(f"kept.{MONTH} AS {quoted(month_alias)}")
        join_condition = self.layout.is_superseded
        if self.batches:
            join_condition += (
                f" AND other.{self.layout.numbered_by} > {self.batches[0]}"
            )
        query = f"""SELECT /*+ MERGE(other) */ {comma_separated(columns)}
            FROM {self._name} kept LEFT ANTI JOIN {self._name} other ON {join_condition}"""
        views.publish_view(self._spark, namespace, name, query)

    @property
    def _definition(self) -> Metadata:
        if self.partitions.numbers:
            return self.partitions.note_of(self.partitions.numbers[-1])
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored at {self._folder.path}")
        return self._folder.read_json(METADATA_FILE)

    @property
    def _total(self) -> int:
        """The total row count across all batches."""
        return self.partitions.note_of(self.version)["total"] if self.batches else 0

    def _stored(self, after: int | None = None) -> DataFrame:
        self._list_files()
        bounds = [
            f"<= {literal(self.version)}",
            *([] if after is None else [f"> {after}"]),
        ]
        batch_filter = all_of(f"{self.layout.numbered_by} {bound}" for bound in bounds)
        return self._spark.table(self._name).filter(batch_filter)

    def _shown(self, rows: DataFrame) -> DataFrame:
        return select_in_order(rows, exclude_internal_columns(self.schema.names))

    def _unsuperseded(
        self, rows: DataFrame, candidates: DataFrame, batches: list[int]
    ) -> DataFrame:
        """Drop `rows` superseded by a row in `candidates`. All `rows` must come from `batches`."""
        if len(batches) < 2:
            return rows
        later_rows = candidates.filter(f"{self.layout.numbered_by} > {batches[0]}")
        return self._joined(rows, later_rows, self.layout.is_superseded, "left_anti")

    def _joined(
        self, left: DataFrame, right: DataFrame, condition: str, how: str
    ) -> DataFrame:
        return left.alias("kept").join(
            right.alias("other").hint("merge"), F.expr(condition), how
        )

    def _buckets(self, about_rows: int) -> int:
        return (
            self._definition["buckets"]
            if self.exists
            else self._buckets_for(about_rows)
        )

    def _buckets_for(self, rows: int) -> int:
        min_buckets = max(
            self._spark.sparkContext.defaultParallelism, rows // _ROWS_PER_BUCKET
        )
        return limits.BUCKETS.of(self._spark) or 1 << (min_buckets - 1).bit_length()

    def _by_bucket(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition for one file per bucket. Spark skips the shuffle if it is redundant."""
        if self.layout.null_keys is NullKeyPolicy.DISTINCT:
            # Duplicate null-key rows share a bucket; rebalancing lets adaptive execution split it.
            return rows.hint("rebalance", num_buckets, *self.layout.bucket_columns)
        return rows.repartition(num_buckets, *self.layout.bucket_columns)

    def _write(self, rows: DataFrame, path: str, num_buckets: int) -> None:
        # Bucketed writes require a table. This one is external, so dropping it keeps its files.
        layout = self.layout
        table_name = views.external_table_name(path)
        views.ensure_database(self._spark, views.FILES_DATABASE)
        writer = rows.drop(layout.numbered_by).write.bucketBy(
            num_buckets, *layout.bucket_columns
        )
        writer = writer.sortBy(*layout.sort_columns).options(
            path=path, **_SMALL_PAGE_OPTIONS
        )
        writer.saveAsTable(
            table_name, "parquet", partitionBy=[MONTH] if layout.month else None
        )
        self._spark.sql(f"DROP TABLE {table_name}")

    def _list_files(self) -> None:
        """Ensure that the table and all its partitions are registered in the catalog."""
        if not self._is_listed:
            self._define()
            self._spark.catalog.recoverPartitions(self._name)
            self._is_listed = True

    def _list_batch(self, batch_no: int) -> None:
        """Register a new batch's partitions, avoiding a full partition recovery where possible."""
        if not self._is_listed or self._define():
            self._is_listed = False
            self._list_files()
            return
        partition_specs = [f"{self.layout.numbered_by} = '{batch_no}'"]
        if self.layout.month:
            month_dirs = self._folder.subfolders(self.partitions.name_of(batch_no))
            partition_specs = [
                f"{partition_specs[0]}, {month_dir}" for month_dir in month_dirs
            ]
        if partition_specs:
            partition_clauses = " ".join(
                f"PARTITION ({spec})" for spec in partition_specs
            )
            self._spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_clauses}"
            )

    def _define(self) -> bool:
        layout = self.layout
        partition_columns = (
            [layout.numbered_by, MONTH] if layout.month else [layout.numbered_by]
        )
        definition = f"""({self.schema.toDDL()}) USING parquet PARTITIONED BY ({comma_separated(partition_columns)})
            CLUSTERED BY ({comma_separated(layout.bucket_columns)}) SORTED BY ({comma_separated(layout.sort_columns)})
            INTO {self._definition["buckets"]} BUCKETS"""
        return views.register_external_table(
            self._spark, self._name, definition, self._folder.path
        )
