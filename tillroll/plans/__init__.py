"""Multi-step jobs that write reports, export data and maintain tables.

Each job writes under its ``output`` folder, or to scratch space if none is given, and returns a DataFrame
describing what it wrote. All jobs are safe to rerun after an interruption.
"""
