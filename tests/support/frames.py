"""Helpers for building small DataFrames and collecting their rows, plans and metrics."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockloom.functions.decimals import AMOUNT
from stockloom.functions.precise import PRECISE_DECIMAL
from tests.support.sessions import with_settings

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT: pa.decimal128(18, 4),
    PRECISE_DECIMAL: pa.decimal128(38, 20),
}


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    """Build a typed Arrow table. Missing values become null; decimal columns accept any number."""

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type in (AMOUNT, PRECISE_DECIMAL):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in columns.items()}
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = dict(column.split() for column in schema.split(", "))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(columns, records), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sort_rows(map(tuple, rows))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_executed_plans(
    spark: SparkSession, job: Callable[[SparkSession], DataFrame]
) -> str:
    """Run a job and return the final plans of its result and everything it materializes."""

    def get_recent_executions() -> dict[int, object]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        latest = store.executionsList(max(store.executionsCount() - 50, 0), 50)
        return {
            execution.executionId(): execution
            for execution in map(latest.apply, range(latest.size()))
        }

    last_seen_id = max(get_recent_executions(), default=-1)
    job(with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"})).collect()
    new_executions = (
        execution
        for execution_id, execution in get_recent_executions().items()
        if execution_id > last_seen_id
    )
    plans = (execution.physicalPlanDescription() for execution in new_executions)
    return "\n".join(plan.split("== Initial Plan ==")[0] for plan in plans)


def measure_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run `action` and return the shuffle records written per stage, omitting zero counts."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    attempts = map(spark._jsc.sc().statusStore().lastStageAttempt, stage_ids)
    return [
        row_count
        for attempt in attempts
        if (row_count := attempt.shuffleWriteRecords())
    ]


def collect_plan_metric(df: DataFrame, node_prefix: str, metric_name: str) -> list[int]:
    """Run a query and return a metric for each plan node whose name starts with `node_prefix`."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    values = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
            if node.nodeName().startswith(node_prefix):
                values.append(node.metrics().apply(metric_name).value())
    return values
