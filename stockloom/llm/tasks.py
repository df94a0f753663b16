"""Helpers for running NumPy and Arrow code in Spark tasks on chunks of bounded size."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloom.operators.relational import repartition_for_fanout
from stockloom.sources.folders import Folder
from stockloom.sources.scratch import create_scratch_dir

Columns = Mapping[str, Any]
Chunks = Iterator[pa.RecordBatch]

# A chunk's intermediate arrays use tens of times as much memory as its text. A single text value
# is never split across chunks.
CHUNK_BYTES = 2**20
_ROW_BYTES = 256

# Operations that run once per distinct word process a whole batch, where the ratio of distinct
# words to total words is about 1:4.
BATCH_BYTES = 2**22
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = Lock()
_cleanup_callbacks: list[Callable[[], None]] = []


@cache
def _ship_package_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parent.parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    spark = SparkSession.active()
    scratch_folder = Folder(spark, create_scratch_dir(spark))
    archive_name = f"{package_dir.name}-modules.zip"
    scratch_folder.create_bytes(archive_name, buffer.getvalue())
    context.addPyFile(f"{scratch_folder.path}/{archive_name}")


def prepare_workers() -> None:
    """Ship this package to the executors and limit the Arrow batch size.

    The package is not shipped again if it was already submitted as an archive. A batch size
    already configured on the session is not overridden.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    with _ship_lock:
        _ship_package_once(spark.sparkContext)


def kept_between_tasks[**Arguments, Kept](
    build: Callable[Arguments, Kept],
) -> Callable[Arguments, Kept]:
    """Cache the latest result of `build` on a worker until another operator maps chunks on it."""
    cached_build = lru_cache(maxsize=1)(build)
    _cleanup_callbacks.append(cached_build.cache_clear)
    return cached_build


@lru_cache(maxsize=1)
def take_over_worker(operator: str) -> None:
    """Free memory held by this process's previous operator. No-op if the operator is unchanged.

    Workers are reused throughout an application, so without this cleanup peak memory would be the
    sum over all operators rather than the maximum.
    """
    for cleanup in _cleanup_callbacks:
        cleanup()
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of bytes, replacing nulls with empty bytes."""
    return (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_text(raw: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        surrogate_replacements = dict.fromkeys(range(0xDC80, 0xDD00), "�")
        return raw.decode(errors="surrogateescape").translate(surrogate_replacements)


def find_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values in an array."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return [
        slice(*span)
        for span in pairwise([0, *boundaries.tolist(), len(keys)])
        if span[0] < span[1]
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Chunks:
    """Split record batches into non-empty chunks of about `chunk_bytes`, preserving row order."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        total_bytes = max(row_sizes.sum(), 1)
        chunk_ids = (
            (np.cumsum(row_sizes) - 1)
            * max(round(total_bytes / chunk_bytes), 1)
            // total_bytes
        )
        yield from (batch[row_slice] for row_slice in find_runs(chunk_ids))
        # Workers are reused across tasks, and the allocator would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def map_chunks(
    df: DataFrame,
    func: Callable[[Chunks], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's chunks. It must yield the columns of `schema` by name."""
    prepare_workers()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    operator = func.__module__

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Chunks:
        take_over_worker(operator)
        for columns in func(iter_chunks(batches, chunk_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key_col: str,
    sort_cols: list[str],
    func: Callable[[pa.RecordBatch, list[slice]], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to chunks of complete, sorted groups, passing the row slice of each group.

    Unlike `applyInArrow`, this remains efficient for millions of small groups. `key_col` must be
    numeric, and the caller is responsible for bounding the group size.
    """

    def process_groups(chunks: Chunks) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []

        def flush() -> Columns:
            batch = pa.concat_batches(pending)
            pending.clear()
            return func(batch, find_runs(batch[key_col].to_numpy()))

        for chunk in chunks:
            last_group = find_runs(chunk[key_col].to_numpy())[-1]
            if last_group.start or (
                pending and pending[-1][key_col][-1] != chunk[key_col][0]
            ):
                pending.append(chunk[: last_group.start])
                yield flush()
            pending.append(chunk[last_group])
        if pending:
            yield flush()

    return map_chunks(
        repartition_for_fanout(df, [key_col]).sortWithinPartitions(key_col, *sort_cols),
        process_groups,
        schema,
    )


def apply_struct_udf(
    func: Callable[[pa.Array], Columns],
    schema: str,
    input_col: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of `input_col` and return a struct column matching `schema`.

    Only `input_col` is serialized to Python, and no existing column is modified or renamed.
    """
    prepare_workers()
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch([batch], ["value"])], chunk_bytes)
        results = [
            pa.RecordBatch.from_pydict(func(chunk[0]), arrow_schema) for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    return F.arrow_udf(process_batch, return_type)(input_col)
