"""Incremental jobs over rows that arrive as files in a folder.

Each job keeps running aggregates in Spark's checkpointed state store and
appends every micro-batch's changed rows, tagged with the batch number, to
an upsert log; the current table is the latest row per key. A restart
resumes from the checkpoint, and a replayed batch rewrites identical rows,
so nothing is lost or counted twice. ``common.compact_upsert_log`` writes
the current table as a snapshot; later reads start from the newest
snapshot and read only the batches after it.
"""
