"""Named jobs over the project's tables.

Each job is a function ``(spark, data_dir, **parameters) -> DataFrame`` that
reads the tables it needs from ``data_dir`` and composes operators from
:mod:`gleaner.operators`, :mod:`gleaner.sources` and :mod:`gleaner.functions`.
Where a job's result can be stated in plain SQL, the module also holds that
SQL as a constant named after what it computes; the tests run it in DuckDB
over the same tables and compare.
"""
