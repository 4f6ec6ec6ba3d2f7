"""Streaming jobs that incrementally update tables as new Parquet files arrive in a shop's export folder.

Each job processes the files added since its last run, stops, and returns its stored output; with ``follow``
it runs continuously instead. Progress and state are checkpointed under ``output``, so a job can restart
without losing or duplicating rows.

Watermarks are deliberately not used: duplicates and late rows may arrive after any delay, and each row must be
counted exactly once. Deduplication state is kept in RocksDB rather than on the heap.
"""
