"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables (``<name>.parquet`` under the folder) and
returns a lazy DataFrame, or runs its writes and returns what it wrote.
Reference SQL for DuckDB sits beside each job as a module constant; the tests
compare both.
"""
