"""Reports and data jobs over the sales tables.

Every public report takes ``(spark, source, **parameters)``, where ``source`` is
a folder of Parquet tables or a :class:`ledgerwise.sources.SalesTables`, and
returns a lazy DataFrame with the report's columns.
"""
