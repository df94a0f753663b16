"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stockloom.sources.folders import Folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return _create_local_scratch_root()


@cache
def _create_local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='stockloom-')}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the scratch root that is deleted on application exit."""
    return Folder(spark, get_scratch_root(spark)).create_temporary("stockloom")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage and gives the planner the compressed size of the data.
    """
    return _materialize_as_parquet(df, {})


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a growing lookup table that should be broadcast only while it is small.

    Spark chooses broadcast joins by file size, and code columns compress to a few bytes per row.
    The files are written uncompressed so that the table's size is not underestimated.
    """
    return _materialize_as_parquet(
        df, {"compression": "none", "parquet.enable.dictionary": "false"}
    )


def _materialize_as_parquet(df: DataFrame, options: dict[str, str]) -> DataFrame:
    spark = df.sparkSession
    path = create_scratch_dir(spark)
    df.write.options(**options).parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)
