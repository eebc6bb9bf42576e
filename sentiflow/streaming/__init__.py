"""Structured Streaming jobs: feed ingestion, per-batch training and scoring, carried models.

All jobs read files as streams with declared schemas, keep their progress in
a checkpoint under the shared checkpoint root, and write every output
idempotently (dynamic partition overwrite keyed by batch or by trigger), so a
trigger replayed after a failure rewrites the same partitions instead of
adding rows.
"""
