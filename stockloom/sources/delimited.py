"""Read and write CSV extract files: UTF-8, with a header and RFC 4180 quoting.

An empty field is null and a quoted empty field is an empty string, so every value in a staging
table survives a write/read round trip.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.relational import project
from stockloom.sources.schemas import StagingTable

# Corrupt record column: the raw text of a record that does not match the schema, otherwise null.
UNPARSED = "unparsed_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_extracts(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write `df` as CSV extract files to a new directory at `path`, partitioned by batch."""
    project(df, "*", batch="batch_no").write.partitionBy("batch").options(
        **_CSV_OPTIONS, lineSep=line_sep
    ).csv(path)


def read_extracts(
    spark: SparkSession, path: str, table: StagingTable, line_sep: str = "\n"
) -> DataFrame:
    """Read all records under `path` using the table's declared schema, plus `unparsed_record`.

    A header that does not list the declared columns in order is an error. Values may contain line
    breaks, so each file is read by a single task. Split large extracts into multiple files.
    """
    return (
        spark.read.schema(f"{table.ddl}, {UNPARSED} string")
        .options(
            **_CSV_OPTIONS,
            lineSep=line_sep,
            multiLine=True,
            recursiveFileLookup=True,
            enforceSchema=False,
            columnNameOfCorruptRecord=UNPARSED,
            # Spark also reads any string equal to this marker as null, so it must not match data.
            nullValue=uuid4().hex,
        )
        .csv(path)
    )
