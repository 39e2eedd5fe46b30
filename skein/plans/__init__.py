"""Jobs over the raw line tables.

Each module holds DataFrame-level functions (taking the raw table as a DataFrame, so they can
run on any subset such as rows loaded before a cutoff) and ``run_*`` functions that take
``(spark, root)`` where ``root`` is the folder holding the Parquet tables.
"""
