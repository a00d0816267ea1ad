"""Structured Streaming jobs that keep result tables current as rows arrive.

Every job reads its feed with ``readStream`` from a folder of Parquet files
and handles each micro-batch in ``foreachBatch``.  A micro-batch's result
is published under a key derived from its batch id: Spark's checkpoint
replays an unfinished batch with the same id and the same input files, and
the store skips a key it has already committed, so a restart neither loses
nor repeats a change.
"""
