"""CSV delivery ingestion: check file structure, validate every line and store the valid records.

All deliveries are processed in one pass. The delivery is part of every key, so deliveries stay isolated even
when their ids collide.
"""
