"""Numbered, write-once Parquet partitions with atomic commits.

Overwriting a Parquet directory clears it first, so a failed job loses data. Instead, Spark writes
to an uncommitted directory hidden from readers, and a single rename commits it:

    <table>/_drafts/7.<id>/   becomes   <table>/batch_no=7/

A metadata file in the partition records the writer's progress, keeping data and progress
consistent. Nothing is ever deleted, and a table supports only one writer at a time.
"""

from collections.abc import Iterable, Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.sources.folders import Folder

Metadata = Mapping[str, Any]

# Prefix for internal bookkeeping columns, which are hidden from a table's readers.
INTERNAL_COLUMN_PREFIX = "stockloom_"
# Internal column that partitions a table by month, as a number such as 202406.
MONTH = f"{INTERNAL_COLUMN_PREFIX}month"

METADATA_FILE = "_note.json"
_UNCOMMITTED_DIR = "_drafts"


def exclude_internal_columns(columns: list[str]) -> list[str]:
    """Return `columns` without the internal bookkeeping columns."""
    return [name for name in columns if not name.startswith(INTERNAL_COLUMN_PREFIX)]


class Partitions:
    """A table's `<column>=<number>` partitions: the initial listing plus this object's commits."""

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        self._spark = spark
        self.folder = Folder(spark, path)
        self._prefix = f"{column}="
        names = (
            name for name in self.folder.subfolders() if name.startswith(self._prefix)
        )
        self.numbers = sorted(int(name.removeprefix(self._prefix)) for name in names)
        self._notes: dict[int, Metadata] = {}

    def name_of(self, number: int) -> str:
        """Return a partition's directory name."""
        return f"{self._prefix}{number}"

    def note_of(self, number: int) -> Metadata:
        """Return the metadata committed with a partition."""
        if number not in self._notes:
            self._notes[number] = self.folder.read_json(
                f"{self.name_of(number)}/{METADATA_FILE}"
            )
        return self._notes[number]

    def read(self, names: Iterable[str], schema: StructType | str) -> DataFrame:
        """Read the given partitions or partition subdirectories. `names` may be empty."""
        paths = list(map(self.folder.path_of, names))
        reader = self._spark.read.schema(schema)
        return (
            reader.option("basePath", self.folder.path) if paths else reader
        ).parquet(*paths)

    def new_draft(self, number: int) -> str:
        """Return a unique relative path for writing an uncommitted partition."""
        return f"{_UNCOMMITTED_DIR}/{number}.{uuid4().hex}"

    def publish(self, uncommitted_dir: str, number: int, metadata: Metadata) -> None:
        """Commit a directory as partition `number`, raising `FileExistsError` if it exists."""
        self.folder.create_json(f"{uncommitted_dir}/{METADATA_FILE}", metadata)
        self.folder.rename(uncommitted_dir, self.name_of(number))
        self.numbers = sorted([*self.numbers, number])

    def abandoned_drafts(self) -> list[str]:
        """List uncommitted directories whose number is taken. Others may still be in progress."""
        uncommitted_dirs = self.folder.subfolders(_UNCOMMITTED_DIR)
        return [
            f"{_UNCOMMITTED_DIR}/{name}"
            for name in uncommitted_dirs
            if int(name.split(".")[0]) in self.numbers
        ]
