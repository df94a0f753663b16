"""Parquet reporting tables: a table overwritten by each run, and an append-only batch log.

Both commit through `Partitions`, so a failed job leaves them unchanged.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.functions.sql import comma_separated, literal, quoted
from stockloom.operators.merge import BATCH
from stockloom.operators.relational import select_in_order
from stockloom.sources.partitions import (
    INTERNAL_COLUMN_PREFIX,
    Metadata,
    Partitions,
    exclude_internal_columns,
)
from stockloom.sources.views import (
    register_external_table,
    external_table_name,
    publish_view,
)

_RUN_COLUMN = f"{INTERNAL_COLUMN_PREFIX}run"


class StoredTable:
    """A table made up of its latest run's output plus any partitions that run did not overwrite.

    An instance sees the runs committed before it was opened, plus its own writes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._runs = Partitions(spark, path, _RUN_COLUMN)
        self._folder = self._runs.folder

    @property
    def exists(self) -> bool:
        """Whether any run has been committed, even an empty one."""
        return bool(self._runs.numbers)

    @property
    def progress(self) -> Metadata:
        """The progress metadata committed by the latest run."""
        return self._note.get("progress", {})

    @property
    def partitions(self) -> dict[str, int]:
        """The run holding each partition written by `replace_partitions`, keyed by string value."""
        return self._note.get("partitions", {})

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later runs do not affect the returned DataFrame."""
        rows = self._runs.read(self._folders_in_use(), self._schema)
        return select_in_order(rows, exclude_internal_columns(self._schema.names))

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        progress: Metadata | None = None,
    ) -> None:
        """Overwrite the table with `rows`, aborting if `check` raises on the written data."""
        uncommitted_dir = self._write_draft(rows, partition_by)
        if check:
            check(
                self._spark.read.schema(rows.schema).parquet(
                    self._folder.path_of(uncommitted_dir)
                )
            )
        self._finish_run(
            uncommitted_dir, rows.schema, partition_by, progress=progress or {}
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        column: str,
        values: Iterable[int | date] | None,
        progress: Metadata | None = None,
        copied_rows: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions of `column` listed in `values`, keeping the others.

        A listed partition with no rows becomes empty. If `values` is None, all are overwritten.
        `copied_rows` are additional rows read from this table. They are already grouped by
        partition, so they are not shuffled.
        """
        uncommitted_dir = self._write_draft(rows, [column], copied_rows)
        written_values = [
            name.partition("=")[2] for name in self._folder.subfolders(uncommitted_dir)
        ]
        partitions = dict.fromkeys(written_values, self._next_run)
        if values is not None:
            replaced_values = set(map(str, values))
            if unexpected_values := sorted(set(written_values) - replaced_values):
                raise ValueError(
                    f"rows fall outside the replaced partitions: {column}={unexpected_values[0]}"
                )
            partitions |= {
                value: run
                for value, run in self.partitions.items()
                if value not in replaced_values
            }
        details = {"progress": progress or {}, "partitions": partitions}
        self._finish_run(uncommitted_dir, rows.schema, [column], **details)

    def publish(self, namespace: str, name: str) -> None:
        """Expose the table as the SQL view `namespace.name`, which also reflects later runs."""
        columns = comma_separated(
            map(quoted, exclude_internal_columns(self._schema.names))
        )
        publish_view(
            self._spark, namespace, name, f"SELECT {columns} FROM {self._list_files()}"
        )

    def unused_folders(self) -> list[str]:
        """Return paths of superseded runs, partitions and uncommitted writes for a retention job.

        Readers that opened the table before the latest run may still need them.
        """
        candidates = self._runs.abandoned_drafts()
        for run in self._runs.numbers[:-1]:
            name = self._runs.name_of(run)
            partition_dirs = (
                self._folder.subfolders(name) if run in self.partitions.values() else []
            )
            candidates += [f"{name}/{partition}" for partition in partition_dirs] or [
                name
            ]
        return [
            self._folder.path_of(name)
            for name in sorted({*candidates} - {*self._folders_in_use()})
        ]

    @property
    def _note(self) -> Metadata:
        return self._runs.note_of(self._runs.numbers[-1]) if self.exists else {}

    @property
    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored at {self._folder.path}")
        return StructType.fromJson(self._note["schema"])

    @property
    def _next_run(self) -> int:
        return max(self._runs.numbers, default=0) + 1

    def _folders_in_use(self) -> list[str]:
        run_dir_name = self._runs.name_of
        if "partitions" not in self._note:
            return [run_dir_name(run) for run in self._runs.numbers[-1:]]
        (column,) = self._note["partition_by"]
        return [
            f"{run_dir_name(run)}/{column}={value}"
            for value, run in self.partitions.items()
        ]

    def _write_draft(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        copied_rows: DataFrame | None = None,
    ) -> str:
        uncommitted_dir = self._runs.new_draft(self._next_run)
        if partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *partition_by)
        if copied_rows is not None:
            rows = rows.unionByName(copied_rows)
        rows.write.parquet(
            self._folder.path_of(uncommitted_dir),
            partitionBy=list(partition_by) or None,
        )
        return uncommitted_dir

    def _finish_run(
        self,
        uncommitted_dir: str,
        schema: StructType,
        partition_by: Sequence[str],
        **details: Metadata,
    ) -> None:
        layout = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
        }
        self._runs.publish(uncommitted_dir, self._next_run, layout | details)
        if self._spark.catalog.tableExists(external_table_name(self._folder.path)):
            self._list_files()

    def _list_files(self) -> str:
        """Register the active directories as an external table and return its name."""
        name = external_table_name(self._folder.path)
        columns = self._note["partition_by"]
        partition_clause = (
            f"PARTITIONED BY ({comma_separated(columns)})" if columns else ""
        )
        definition = f"({self._schema.toDDL()}) USING parquet {partition_clause}"
        location = self._folder.path_of(self._runs.name_of(self._runs.numbers[-1]))
        register_external_table(self._spark, name, definition, location)
        if self.partitions:
            folders = map(self._folder.path_of, self._folders_in_use())
            partition_specs = " ".join(
                f"PARTITION ({columns[0]} = {literal(value)}) LOCATION {literal(folder)}"
                for value, folder in zip(self.partitions, folders, strict=True)
            )
            self._spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        elif columns:
            self._spark.catalog.recoverPartitions(name)
        return name


class BatchLog:
    """An append-only table with one partition per batch."""

    def __init__(self, spark: SparkSession, path: str, column: str = BATCH) -> None:
        self.partitions = Partitions(spark, path, column)
        self._spark, self._column = spark, column

    def add(
        self, batch_no: int, rows: DataFrame, metadata: Metadata | None = None
    ) -> None:
        """Append a batch idempotently, skipping it if it is already committed."""
        if batch_no not in self.partitions.numbers:
            uncommitted_dir = self.partitions.new_draft(batch_no)
            rows.drop(self._column).write.parquet(
                self.partitions.folder.path_of(uncommitted_dir)
            )
            self.partitions.publish(uncommitted_dir, batch_no, metadata or {})

    def read(self, columns: Mapping[str, str]) -> DataFrame:
        """Read all batches. `columns` maps names to types and includes the batch column."""
        schema = comma_separated(
            f"{quoted(name)} {data_type}" for name, data_type in columns.items()
        )
        batch_dirs = map(self.partitions.name_of, self.partitions.numbers)
        return select_in_order(self.partitions.read(batch_dirs, schema), list(columns))
