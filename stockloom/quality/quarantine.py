"""Route raw records to a typed table or a quarantine table, without repairing or dropping any."""

from pyspark.sql import DataFrame

from stockloom.functions.dates import month_start, parse_date
from stockloom.functions.decimals import sum_or_zero
from stockloom.functions.sql import literal
from stockloom.operators.relational import aggregate, derive, project, union_by_name
from stockloom.quality.constraints import length_violation_exprs
from stockloom.sources.delimited import UNPARSED
from stockloom.sources.schemas import StagingTable
from stockloom.sources.scratch import materialize
from stockloom.sources.stored import StoredTable

REJECT_REASON = "reject_reason"

_POS_LINE_REJECT_RULES = {
    "bad_date": f"{parse_date('sale_date')} IS NULL",
    "no_item": "item_no IS NULL OR item_no = ''",
    "no_amount": "quantity IS NULL OR net_amount IS NULL",
}


def split_valid_and_rejected(
    df: DataFrame, reject_rules: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows, with the first matching rule as `reject_reason`.

    The validation result is materialized, so the two outputs reconcile even if the input changes.
    """
    cases = " ".join(
        f"WHEN {predicate} THEN {literal(reason)}"
        for reason, predicate in reject_rules.items()
    )
    flagged = materialize(derive(df, **{REJECT_REASON: f"CASE {cases} END"}))
    return flagged.filter(f"{REJECT_REASON} IS NULL").drop(
        REJECT_REASON
    ), flagged.filter(f"{REJECT_REASON} IS NOT NULL")


def ingest_records(
    records: DataFrame,
    table: StagingTable,
    staging: StoredTable,
    quarantine: StoredTable,
) -> None:
    """Overwrite a typed staging table with the valid records from `read_extracts`.

    Unparseable records are quarantined as 'malformed', with their raw text. Records that exceed a
    maximum length are quarantined untruncated, with the first violating column as the reason.
    """
    reject_rules = {
        "malformed": f"{UNPARSED} IS NOT NULL",
        **length_violation_exprs(table),
    }
    accepted, rejected = split_valid_and_rejected(records, reject_rules)
    quarantine.replace(rejected)
    staging.replace(accepted.drop(UNPARSED))


def company_folder(company: str) -> str:
    """Return SQL for a short ASCII folder name, as company names may be empty, long or any text."""
    slug = f"left(regexp_replace({company}, '[^A-Za-z0-9]+', '_'), 40)"
    return f"concat({slug}, '-', left(md5({company}), 8))"


def conform_pos_lines(
    pos_sale: DataFrame, typed: StoredTable, quarantine: StoredTable
) -> None:
    """Overwrite the typed POS table with the valid lines and quarantine the rest unchanged.

    The typed table is partitioned by `company_folder` and `sale_month`.
    """
    accepted, rejected = split_valid_and_rejected(pos_sale, _POS_LINE_REJECT_RULES)
    conformed = derive(
        derive(accepted, sale_date=parse_date("sale_date")),
        company_folder=company_folder("company"),
        sale_month=month_start("sale_date"),
    )
    quarantine.replace(rejected)
    typed.replace(conformed, partition_by=["company_folder", "sale_month"])


def conformance_totals(typed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return the line count and net amount per company, month and outcome across both tables."""
    common_columns = ("company", "net_amount")
    month = month_start(parse_date("sale_date"))
    outcomes = [
        project(typed, *common_columns, "sale_month", outcome="'accepted'"),
        project(quarantined, *common_columns, sale_month=month, outcome=REJECT_REASON),
    ]
    return aggregate(
        union_by_name(outcomes),
        ["company", "sale_month", "outcome"],
        line_count="count(*)",
        net_amount=sum_or_zero("net_amount"),
    )
