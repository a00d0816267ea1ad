"""Reading the raw sales tables and writing result tables."""
from ledgerline.sources.tables import SalesTables, as_tables

__all__ = ["SalesTables", "as_tables"]
