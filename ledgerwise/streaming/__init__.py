"""Structured Streaming versions of the incremental jobs.

Each job reads tables as file streams, keeps its output table current with
``foreachBatch`` (or a stateful streaming aggregation feeding it) and records
progress in a checkpoint folder, so a stopped query resumes where it left off.
Output tables are snapshot tables (``sources.snapshots``); every micro-batch
writes one snapshot named after its batch id, and a replayed batch whose
snapshot is already complete is skipped, so no row is lost or doubled.
"""
