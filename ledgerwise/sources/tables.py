"""Declared schemas of the twelve sales tables and how to read them.

Each table is stored as ``<base>/<name>.parquet`` (a file or a folder of
part files).  Readers always select columns by name, so the Parquet scan
reads only the columns a report touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_D, _B, _TS = T.DateType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Column names and types of the stored tables, in stored order.
SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": _schema(
        ("invoice_line_id", _L), ("invoice_id", _L), ("stock_item_id", _L), ("description", _S),
        ("quantity", _I), ("unit_price", MONEY), ("extended_price", MONEY), ("line_profit", MONEY),
        ("last_edited_when", _TS)),
    "order_lines": _schema(
        ("order_line_id", _L), ("order_id", _L), ("stock_item_id", _L), ("description", _S),
        ("quantity", _I), ("unit_price", MONEY), ("picked_quantity", _I), ("last_edited_when", _TS)),
    "customer_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("salesperson_person_id", _L), ("order_date", _D),
        ("expected_delivery_date", _D), ("customer_purchase_order_number", _S),
        ("is_undersupply_backordered", _B), ("last_edited_when", _TS)),
    "invoices": _schema(
        ("invoice_id", _L), ("customer_id", _L), ("order_id", _L), ("invoice_date", _D),
        ("total_dry_items", _I), ("total_chiller_items", _I), ("delivery_instructions", _S),
        ("is_credit_note", _B), ("last_edited_when", _TS)),
    "customer_transactions": _schema(
        ("customer_transaction_id", _L), ("customer_id", _L), ("transaction_type", _S),
        ("invoice_id", _L), ("transaction_date", _D), ("transaction_amount", MONEY),
        ("is_finalized", _B), ("last_edited_when", _TS)),
    "customer_accounts": _schema(
        ("customer_id", _L), ("customer_name", _S), ("bill_to_customer_id", _L),
        ("delivery_city_id", _L), ("credit_limit", MONEY), ("account_opened_date", _D),
        ("is_on_credit_hold", _B), ("phone_number", _S)),
    "stock_items": _schema(
        ("stock_item_id", _L), ("stock_item_name", _S), ("supplier_id", _L), ("color_id", _I),
        ("size", _S), ("brand", _S), ("unit_price", MONEY), ("recommended_retail_price", MONEY),
        ("is_chiller_stock", _B), ("stock_groups", T.ArrayType(_S, True))),
    "people": _schema(
        ("person_id", _L), ("full_name", _S), ("preferred_name", _S), ("is_employee", _B),
        ("is_salesperson", _B), ("email_address", _S)),
    "cities": _schema(
        ("city_id", _L), ("city_name", _S), ("state_province_id", _L), ("state_province_name", _S),
        ("latest_recorded_population", _L)),
    "countries": _schema(
        ("country_id", _L), ("country_name", _S), ("formal_name", _S), ("continent", _S),
        ("region", _S), ("subregion", _S), ("latest_recorded_population", _L)),
    "purchase_orders": _schema(
        ("purchase_order_id", _L), ("supplier_id", _L), ("order_date", _D), ("delivery_method_id", _I),
        ("expected_delivery_date", _D), ("supplier_reference", _S), ("is_order_finalized", _B),
        ("last_edited_when", _TS)),
    "supplier_transactions": _schema(
        ("supplier_transaction_id", _L), ("supplier_id", _L), ("transaction_type", _S),
        ("purchase_order_id", _L), ("transaction_date", _D), ("amount_excluding_tax", MONEY),
        ("tax_amount", MONEY), ("transaction_amount", MONEY), ("is_finalized", _B)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    return stored == declared


def schema_problems(stored: T.StructType, declared: T.StructType) -> list[str]:
    """Differences in column names or types between a stored and a declared schema."""
    problems = []
    stored_types = {f.name: f.dataType for f in stored.fields}
    declared_types = {f.name: f.dataType for f in declared.fields}
    for name, dtype in declared_types.items():
        if name not in stored_types:
            problems.append(f"missing column {name}")
        elif not _same_type(stored_types[name], dtype):
            problems.append(f"column {name} is {stored_types[name].simpleString()}, "
                            f"declared {dtype.simpleString()}")
    for name in stored_types:
        if name not in declared_types:
            problems.append(f"unexpected column {name}")
    return problems


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = False) -> DataFrame:
    """Read one table; with ``check`` fail unless its stored schema is the declared one."""
    df = spark.read.parquet(table_path(base_dir, name))
    if check:
        problems = schema_problems(df.schema, SCHEMAS[name])
        if problems:
            raise ValueError(f"table {name}: " + "; ".join(problems))
    return df.select(*SCHEMAS[name].fieldNames())


class SalesTables:
    """The sales tables of one source: a folder of Parquet tables, or given DataFrames.

    ``tables.invoices`` etc. read lazily and select the declared columns, so
    scans read only the columns a report uses.  Tables not supplied in
    ``frames`` are read from ``base_dir``; without a folder they are empty.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames = dict(frames or {})
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in self._frames:
                df = self._frames[name].select(*SCHEMAS[name].fieldNames())
            elif self.base_dir is not None:
                df = read_table(self.spark, self.base_dir, name)
            else:
                df = self.spark.createDataFrame([], SCHEMAS[name])
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def tables_of(spark: SparkSession, source) -> SalesTables:
    """Accept a folder path or a ready ``SalesTables``."""
    if isinstance(source, SalesTables):
        return source
    return SalesTables(spark, str(source))
