"""Structured Streaming jobs.

Each ``start_*`` function reads a folder of Parquet files as a stream with a
declared schema, keeps its progress in a checkpoint folder, and returns the
running ``StreamingQuery``. By default the query uses the ``availableNow``
trigger (process what has arrived, then stop), which suits scheduled runs;
pass ``trigger={"processingTime": "1 minute"}`` for a continuously running
query. Restarting with the same checkpoint resumes where the last committed
micro-batch ended. Results that are keyed tables are kept as committed
snapshot versions, one per micro-batch, so a replayed micro-batch rewrites
its own version from the same starting point and is harmless.
"""
