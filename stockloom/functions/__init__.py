"""Column expressions built as Spark SQL strings.

Every function takes and returns expression strings. A whole expression is sent to the JVM in a
single call, whereas a tree of `Column` objects needs several calls per node. On wide marts this
saves seconds of planning time. Use `pyspark.sql.functions.expr` to convert a result to a
`Column`.
"""
