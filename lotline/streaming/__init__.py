"""Structured Streaming versions of the incremental jobs.

Every job reads a landing folder of Parquet files with a declared schema, keeps its progress
and operator state in a checkpoint folder, and writes through an exactly-once sink: the file
sink, or ``foreachBatch`` writing each micro-batch to a folder named after its batch id with
overwrite, so a replayed batch replaces its own output instead of adding to it. Each job runs
with ``trigger(availableNow=True)``: it processes everything that has landed, in as many
micro-batches as the source limits allow, and stops; the next run continues from the
checkpoint.
"""
