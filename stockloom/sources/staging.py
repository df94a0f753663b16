"""Readers for the staging area: one Parquet file or directory per table, named <table>.parquet.

A directory may be partitioned. When partitioned by `batch_no`, a merge reads only its own batch.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.relational import select_in_order
from stockloom.sources.folders import Folder
from stockloom.sources.schemas import StagingTable

# By default, a stream skips files whose timestamp is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


class SchemaMismatchError(Exception):
    """Raised when a declared column is missing from the staged files or has a different type."""


def staging_path(staging_dir: str, table: StagingTable) -> str:
    """Return the path of a table's staged data."""
    return f"{staging_dir}/{table.name}.parquet"


def read_staged(
    spark: SparkSession, staging_dir: str, table: StagingTable
) -> DataFrame:
    """Read all staged rows of a table, including duplicates, using its declared schema.

    An amount column is read with scale 20 if it has that scale in the table's first file.
    """
    reader = spark.read.schema(_resolve_staged_schema(spark, staging_dir, table))
    return select_in_order(
        reader.parquet(staging_path(staging_dir, table)), list(table.columns)
    )


def read_staged_validated(
    spark: SparkSession,
    staging_dir: str,
    table: StagingTable,
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Like `read_staged`, but raise `SchemaMismatchError` on missing columns or wrong types.

    Reading with a declared schema would silently fill a missing column with nulls. Validation
    reads only file footers. Extra columns are allowed, and kept if `keep_extra_columns` is set.
    """
    staged_df = spark.read.parquet(staging_path(staging_dir, table), mergeSchema=True)
    actual_types = dict(staged_df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, declared {declared_type}"
        for name, declared_type in table.as_precise_as(actual_types).columns.items()
        if actual_types.get(name) != declared_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
    return select_in_order(
        staged_df,
        list({**table.columns, **(actual_types if keep_extra_columns else {})}),
    )


def stream_staged(
    spark: SparkSession,
    staging_dir: str,
    table: StagingTable,
    max_files_per_trigger: int,
) -> DataFrame:
    """Stream a table's existing and newly arriving staged files using its declared schema."""
    path = staging_path(staging_dir, table)
    if Folder(spark, path).is_file():
        # A plain streaming source path must be a directory, but a glob can match a single file.
        path = f"{staging_dir}/{{{table.name}}}.parquet"
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": _MAX_FILE_AGE}
    schema = _resolve_staged_schema(spark, staging_dir, table)
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _resolve_staged_schema(
    spark: SparkSession, staging_dir: str, table: StagingTable
) -> str:
    if not table.amounts:
        return table.ddl
    try:
        actual_types = spark.read.parquet(
            staging_path(staging_dir, table), mergeSchema=False
        ).dtypes
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # No file has arrived yet.
        return table.ddl
    return table.as_precise_as(dict(actual_types)).ddl
