"""Reports and jobs, each a function of ``(spark, tables, **parameters)``.

``tables`` is a folder with one Parquet dataset per raw table, or a
mapping from table name to DataFrame.  Each report returns a lazy
DataFrame; the ``*_SQL`` constants next to them state the same result in
plain SQL and are used by the tests as an independent check.
"""
