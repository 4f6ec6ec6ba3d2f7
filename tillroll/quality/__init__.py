"""Data quality checks on the shop's tables. Findings are rows, not exceptions: a failed check never fails a job."""
