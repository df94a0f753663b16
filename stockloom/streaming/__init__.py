"""Tables maintained incrementally from a stream of extract files.

A streaming aggregation keeps the latest record per key in Spark's checkpointed state store. There
is no watermark, because corrections can arrive at any time and late data must not be dropped.
In update mode, each micro-batch (increment) emits only its updated keys, so only those are written.
"""
