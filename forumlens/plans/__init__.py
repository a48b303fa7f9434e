"""Named jobs over a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the stored tables of
``data_dir`` and runs the operators.  Where a job's result can be stated in plain SQL, a
DuckDB query computing the same result sits beside it as a ``*_SQL`` constant; the tests
compare the two.
"""
