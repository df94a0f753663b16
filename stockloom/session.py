"""A Spark session tuned for the warehouse jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Adaptive query execution sizes partitions, selects broadcast joins and handles join skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Every sort, aggregation and broadcast table allocates at least one memory page, by default
    # up to 64 MB. A task can still address 32 GB with this page size.
    "spark.buffer.pageSize": "4m",
    # The stock mart alone generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The plan description is regenerated after every stage, which is slow in the default format.
    "spark.sql.ui.explainMode": "simple",
    # Recording the call site of every column operation takes several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, each session has its own class loader and recompiles the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The streaming tables keep a row per key indefinitely, so store state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("stockloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
