"""Structured Streaming versions of the incremental jobs.

Each job reads its input as a file stream, keeps the state it needs in
Spark's state store (de-duplication keys, join buffers, aggregates) and
writes through a checkpointed sink, so a stopped job resumes where it left
off without losing or repeating rows.  Nothing relies on a watermark to drop
late rows: the inputs may hold rows months late, and every row counts.

For large state, run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""
