"""Helpers for publishing DataFrames and stored tables as SQL views."""

import hashlib
import re
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from stockloom.functions.sql import literal, quoted

# Database in which stored files are registered as external tables. Published views select from it.
FILES_DATABASE = "stockloom_files"

_CATALOG_LOCK = Lock()


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name`, preserving column order, and return it."""
    df.createOrReplaceTempView(name)
    return df


def publish_view(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    """Create or replace the view `namespace.name`, visible to all sessions sharing the catalog."""
    ensure_database(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(namespace)}.{quoted(name)} AS {query}")


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create a database if it does not exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}")


def external_table_name(path: str) -> str:
    """Return the catalog table name for a fully qualified path, stable across sessions."""
    sanitized_name = re.sub("[^a-z0-9]+", "_", path.rpartition("/")[2].lower())
    return f"{FILES_DATABASE}.{sanitized_name}_{_short_hash(path)}"


def register_external_table(
    spark: SparkSession, name: str, definition: str, location: str
) -> bool:
    """Register a table with the columns and clauses in `definition`, unless it is up to date.

    Return whether the table was created or replaced. It is external, so replacing it does not
    affect the data files.
    """
    definition = f"{definition} LOCATION {literal(location)}"
    definition_hash = _short_hash(definition)
    with _CATALOG_LOCK:
        if not spark.catalog.tableExists(name):
            ensure_database(spark, FILES_DATABASE)
        elif spark.catalog.getTable(name).description == definition_hash:
            return False
        else:
            spark.sql(f"DROP TABLE {name}")
        spark.sql(
            f"CREATE TABLE {name} {definition} COMMENT {literal(definition_hash)}"
        )
    return True


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
