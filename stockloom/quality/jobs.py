"""Entry points for data validation, quarantine and audit jobs.

A `source_dir` is a loaded warehouse or a staging area.
"""

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated import entities
from stockloom.curated.tables import read_curated_tables
from stockloom.operators.relational import union_by_name
from stockloom.parallel import parallel_map
from stockloom.quality import audits, quarantine
from stockloom.quality.constraints import constraint_violations
from stockloom.sources.delimited import UNPARSED, read_extracts
from stockloom.sources.schemas import ITEM_CARD, STAGING_TABLES, StagingTable
from stockloom.sources.scratch import create_scratch_dir
from stockloom.sources.staging import read_staged_validated, read_staged
from stockloom.sources.stored import StoredTable

# One load for each merge rule: overwrite, update if newer, update if changed, keep all versions.
_AUDITED_LOADS = (
    entities.ITEM_LEDGER,
    entities.PURCHASE_LINE,
    entities.ITEM_VARIANT,
    entities.SALES_HEADER,
)


def check_constraints(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count null keys, length violations and duplicate keys in every staging table.

    Raises `SchemaMismatchError` if a declared column is missing or has the wrong type.
    """

    def check_table(table: StagingTable) -> DataFrame:
        return constraint_violations(
            read_staged_validated(spark, staging_dir, table), table
        )

    return union_by_name(parallel_map(spark, check_table, STAGING_TABLES))


def ingest_item_files(
    spark: SparkSession,
    extracts_dir: str,
    warehouse_dir: str | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Load extract files into the typed item staging table and quarantine invalid records.

    Returns the records of both tables, with a `reject_reason` on the quarantined ones.
    """
    root = warehouse_dir or create_scratch_dir(spark)
    staging = StoredTable(spark, f"{root}/bronze/{ITEM_CARD.name}")
    rejects = StoredTable(spark, f"{root}/quarantine/{ITEM_CARD.name}")
    records = read_extracts(spark, extracts_dir, ITEM_CARD, line_end)
    quarantine.ingest_records(records, ITEM_CARD, staging, rejects)
    return union_by_name([staging.read(), rejects.read().drop(UNPARSED)])


def conform_pos_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write typed POS lines partitioned by company and month, and quarantine invalid lines.

    Returns the totals of both tables.
    """
    root = warehouse_dir or create_scratch_dir(spark)
    typed = StoredTable(spark, f"{root}/silver/typed_pos_sale")
    rejects = StoredTable(spark, f"{root}/quarantine/pos_sale")
    quarantine.conform_pos_lines(
        read_curated_tables(spark, source_dir)["pos_sale"], typed, rejects
    )
    return quarantine.conformance_totals(typed.read(), rejects.read())


def merge_audit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count inserted, updated, unchanged and superseded rows per batch for each merge rule."""
    return audits.merge_audit(
        (entity, read_staged(spark, staging_dir, entity.source))
        for entity in _AUDITED_LOADS
    )


def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the fact rows whose item, store, location or ledger entry is missing."""
    return audits.orphan_reference_audit(read_curated_tables(spark, source_dir))


def pos_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the variants and months where posted POS sales do not match the stock ledger."""
    tables = read_curated_tables(spark, source_dir)
    return audits.pos_ledger_reconciliation(
        tables["pos_sale"], tables["pos_status"], tables["item_ledger"]
    )


def stock_cost_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the cost of stock on hand with the value ledger total for each company."""
    tables = read_curated_tables(spark, source_dir)
    return audits.stock_cost_reconciliation(
        tables["item_ledger"], tables["value_entry"]
    )


def decode_ledger_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate ledger movements by normalized entry type and document type."""
    return audits.decode_ledger_labels(
        read_curated_tables(spark, source_dir)["item_ledger"]
    )
