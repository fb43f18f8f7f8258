"""Structured Streaming versions of the medallion layers, plus streaming-only tables.

Late rows are never dropped, so streaming state grows with the data. Small per-key state is kept in
Spark's on-disk RocksDB state store. Full rows are kept in Parquet tables instead, so executors do
not have to hold or reload them. Only ``deliveries`` has a watermark: it evicts state older than
the watermark and queries the stored table to handle late rows.

Every stream resumes from its checkpoint with exactly-once semantics.
"""
