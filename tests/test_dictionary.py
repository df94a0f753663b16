"""Tests that data dictionary counts are exact for every column type."""

import re

from stockloom.operators.relational import project
from stockloom.quality.dictionary import data_dictionary
from stockloom.sources.scratch import materialize
from tests.support.frames import get_final_plan, collect_sorted


def test_counts_distinct_numbers_and_timestamps_without_casting_to_string(spark):
    column_exprs = {
        "code": "repeat(' ', n)",
        "entry": "9223372036854775807 - n",
        "price": "CAST(n * 0.0001 AS decimal(18,4))",
        "total": "CAST(if(n < 2, 0, 1000000000000000000) + n * 0.0001 AS decimal(28,4))",
        "seen": "timestampadd(MICROSECOND, n, TIMESTAMP_NTZ '2024-06-12')",
        "day": "date_add(DATE '2024-06-12', n)",
    }
    numbers_df = project(spark.range(10), n="int(nullif(id % 5, 4))")
    sample_df = materialize(project(numbers_df, **column_exprs))

    result_df = data_dictionary({"sample": sample_df})

    counts = collect_sorted(
        result_df, "column_name", "row_count", "null_rows", "distinct_values"
    )
    assert counts == [(name, 10, 2, 4) for name in sorted(column_exprs)]
    assert not re.search(
        r"cast\((entry|price|seen)#\w+ as string", get_final_plan(result_df)
    )
