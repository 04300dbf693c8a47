"""Structured Streaming jobs over a message topic.

Micro-batches are defined by append time: "batch" ``k`` holds the records whose
timestamp falls in ``[2k, 2k + 2)`` seconds, so results do not depend on how a source
happens to slice its micro-batches.  Running results are kept in Spark's checkpointed
state store and written with keyed upserts of absolute values, so a replayed batch
overwrites its own output instead of adding to it.
"""
