"""Batch jobs.  Each module holds DataFrame transforms plus ``run_*`` functions that read the raw
tables from a data folder (``data_dir`` holds one ``<table>.parquet`` per table) and return the
result DataFrame.  ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables
and serve as independent test oracles."""
