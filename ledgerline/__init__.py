"""Customer and territory sales analytics on Spark.

The library turns raw retail sales tables (customers, contacts, addresses,
geography, tax rates, order headers and order revisions) into customer
profiles, activity segments, monthly territory sales with running totals and
ranks, tax statistics, data-quality checks and incrementally maintained
tables.  Every report is a lazy ``DataFrame`` built from Spark's built-in
operators, so Catalyst prunes columns, pushes filters into the Parquet scan
and picks join strategies at run time.
"""

from ledgerline.sources.tables import SalesTables, as_tables

__all__ = ["SalesTables", "as_tables"]
