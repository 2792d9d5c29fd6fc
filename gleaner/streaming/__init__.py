"""Structured Streaming jobs: incremental versions of the batch jobs.

Sources are folders of Parquet files read as file streams; every job keeps a
checkpoint, so a stopped job restarts where it left off. Sinks are either the
exactly-once Parquet file sink or ``foreachBatch`` writes keyed by batch id
(a replayed batch overwrites its own folder), so nothing is lost or doubled.
"""
