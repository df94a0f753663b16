"""Helpers for deriving Spark sessions with config overrides from the shared session."""

from pyspark.sql import SparkSession

from stockloom import limits

LARGE_DATA_SETTINGS = {
    limits.MAX_GROUP_ROWS.setting: "3",
    limits.MAX_GROUP_PERCENT_OF_TASK.setting: "0",
    limits.MAX_FULL_SCAN_ROWS.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    # Results must also be independent of the time zone. This one has had DST gaps at midnight.
    "spark.sql.session.timeZone": "America/Santiago",
}


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
