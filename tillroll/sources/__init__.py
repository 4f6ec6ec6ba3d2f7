"""Data sources and sinks: shop exports, CSV files, stored tables and scratch storage."""
