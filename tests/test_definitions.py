"""Every job expressible in SQL must return exactly the same result as its SQL definition.

The jobs run twice: on the sample data with default settings, and on synthetic messy data with the
query plans used for very large tables.
"""

import pytest

from stockloom import definitions
from stockloom.catalogue import JOBS
from stockloom.sources.schemas import ITEM_LEDGER
from stockloom.sources.staging import read_staged, staging_path
from tests.support.compare import CollectedResult, DuckDBReference


@pytest.mark.parametrize("name", ["load_item_ledger", "stream_stock_on_hand"])
def test_supports_staging_partitioned_by_batch(spark, data_dir, tmp_path, name):
    staging_dir = f"{data_dir}/sf0.001"
    writer = read_staged(spark, staging_dir, ITEM_LEDGER).write.partitionBy("batch_no")
    writer.parquet(staging_path(str(tmp_path), ITEM_LEDGER))
    CollectedResult(JOBS[name](spark, str(tmp_path))).assert_equals(
        DuckDBReference(staging_dir).of(name)
    )


def test_roll_forward_handles_date_with_only_a_cost_entry(spark, extracts):
    extracts.cost(extracts.movement("2024-04-01", 1), 5, posting_date="2024-05-17")
    staging_dir = extracts.deliver()
    name = "stock_roll_forward"
    CollectedResult(JOBS[name](spark, staging_dir)).assert_equals(
        DuckDBReference(staging_dir).of(name)
    )


def test_every_sql_definition_is_used_by_a_job():
    statements = definitions.statements()
    job_names = statements.keys() & JOBS.keys()
    dependencies = {
        dep
        for name in job_names
        for dep in definitions.resolve_dependencies(statements[name])
    }
    assert statements.keys() == job_names | dependencies
