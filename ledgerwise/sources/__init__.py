"""Table schemas, loading and snapshot output."""

from ledgerwise.sources.tables import SCHEMAS, TABLE_NAMES, SalesTables, read_table, schema_problems, tables_of

__all__ = ["SCHEMAS", "TABLE_NAMES", "SalesTables", "read_table", "schema_problems", "tables_of"]
