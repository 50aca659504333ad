"""Structured Streaming jobs: the incremental forms of the batch jobs.

Every job reads its input with ``readStream`` and a checkpoint, so a stopped
job resumes where it left off. Results land in Parquet tables under the
shared work folder. Keyed tables are merged batch by batch with
``foreachBatch``: only the hash buckets (partitions) a batch touches are
rewritten, and every merge is idempotent, so a replayed batch changes nothing.
"""
