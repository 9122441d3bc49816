"""Stock item reports: prices, units, profit, attributes, brands and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.calendar import year_month_label
from ledgerwise.functions.numeric import exact_mean
from ledgerwise.functions.schema import conform
from ledgerwise.operators.ranking import rank_values
from ledgerwise.operators.reshape import unpivot
from ledgerwise.operators.subtotals import cube_sets, grouping_sets, rollup_sets
from ledgerwise.operators.topk import top_k
from ledgerwise.plans.measures import CURRENT_LINES_SQL, REVENUE_LINES_SQL, VERSION, current_lines
from ledgerwise.sources.tables import tables_of


def _item_line_totals(t) -> DataFrame:
    """Per stock item of current lines: units, revenue, profit, line count (invoices unchecked)."""
    cur = current_lines(t.invoice_lines, ["stock_item_id", "quantity", "extended_price", "line_profit", VERSION])
    return cur.groupBy("stock_item_id").agg(
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("extended_price").alias("total_revenue"),
        F.sum("line_profit").alias("total_profit"),
        F.count(F.lit(1)).alias("line_count"))


def top5_priced_items(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` highest-priced stock items, numbered 1..k; equal prices by ``stock_item_id``."""
    t = tables_of(spark, source)
    best = top_k(t.stock_items, [F.col("unit_price").desc(), F.col("stock_item_id")], k, number_as="price_rank")
    return conform(best, "stock_item_id bigint, stock_item_name string, unit_price decimal(18,2), "
                         "price_rank bigint")


def top3_priced_items(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """The ``k`` highest-priced stock items; equal prices by ``stock_item_id``."""
    t = tables_of(spark, source)
    best = top_k(t.stock_items, [F.col("unit_price").desc(), F.col("stock_item_id")], k)
    return conform(best, "stock_item_id bigint, stock_item_name string, unit_price decimal(18,2)")


def monthly_item_dense_rank(spark: SparkSession, source) -> DataFrame:
    """Units per ``yyyy-MM`` month and item name, dense-ranked within the month, highest first.

    Lines meet their invoice's date first; summing per (month, item) then
    combines map-side, so the item join and the name regrouping see one row
    per month and item.  Items sharing a name merge.
    """
    t = tables_of(spark, source)
    cur = current_lines(t.invoice_lines, ["invoice_id", "stock_item_id", "quantity", VERSION])
    dated = cur.join(t.invoices.select("invoice_id", "invoice_date"), "invoice_id")
    per_item = dated.groupBy(year_month_label("invoice_date").alias("month"), "stock_item_id").agg(
        F.sum("quantity").alias("q"))
    named = per_item.join(t.stock_items.select("stock_item_id", "stock_item_name"), "stock_item_id")
    sold = named.groupBy("month", "stock_item_name").agg(F.sum("q").cast("bigint").alias("sold"))
    # A month's window holds one row per item name, so its size is bounded by
    # the item catalogue however many lines the month has.
    ranked = sold.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("month").orderBy(F.col("sold").desc())))
    out = conform(ranked, "month string, stock_item_name string, sold bigint, rank bigint")
    return out.orderBy(F.col("month").desc(), "rank", "stock_item_name")


def stock_group_item_rollup(spark: SparkSession, source) -> DataFrame:
    """Units per (stock group, item name), per group and overall.

    A line counts once for every distinct group of its item, so the grand
    total counts lines of multi-group items several times.
    """
    t = tables_of(spark, source)
    per_item = current_lines(t.invoice_lines, ["stock_item_id", "quantity", VERSION]).groupBy(
        "stock_item_id").agg(F.sum("quantity").alias("q"))
    items = t.stock_items.select("stock_item_id", "stock_item_name",
                                 F.array_distinct(F.filter("stock_groups", lambda g: g.isNotNull())).alias("gs"))
    grouped = per_item.join(items, "stock_item_id").select(
        F.explode("gs").alias("stock_group_name"), "stock_item_name", "q")
    out = grouping_sets(grouped, ["stock_group_name", "stock_item_name"],
                        rollup_sets(["stock_group_name", "stock_item_name"]), sums={"total_quantity": F.col("q")})
    out = conform(out, "stock_group_name string, stock_item_name string, total_quantity bigint")
    return out.orderBy("total_quantity", "stock_item_name", "stock_group_name")


def invoice_top_profit_flag(spark: SparkSession, source) -> DataFrame:
    """Profitable current lines beside their invoice's highest profit, flagging every line that reaches it."""
    t = tables_of(spark, source)
    lines = current_lines(t.invoice_lines, ["invoice_id", "line_profit", VERSION]).where(F.col("line_profit") > 0)
    best = lines.groupBy("invoice_id").agg(F.max("line_profit").alias("max_profit"))
    out = lines.join(best, "invoice_id").withColumn(
        "rank", F.when(F.col("line_profit") == F.col("max_profit"), F.lit("Highest Profit"))
        .otherwise(F.lit("Nothing Special")))
    out = conform(out, "invoice_id bigint, invoice_line_id bigint, line_profit decimal(18,2), "
                       "max_profit decimal(18,2), rank string")
    return out.orderBy("invoice_id", F.col("line_profit").desc(), "invoice_line_id")


def item_attribute_unpivot(spark: SparkSession, source) -> DataFrame:
    """Two text rows per item: ``Color`` (the color id) and ``Size`` (first 50 characters)."""
    t = tables_of(spark, source)
    out = unpivot(t.stock_items, ["stock_item_id"],
                  {"Color": F.col("color_id").cast("string"), "Size": F.substring("size", 1, 50)},
                  "attr", "val")
    return conform(out, "stock_item_id bigint, attr string, val string")


def items_above_color_average(spark: SparkSession, source) -> DataFrame:
    """Items priced strictly above the mean price of their color (NULL colors form one group).

    The comparison ``price * count > sum`` is exact decimal arithmetic.
    """
    t = tables_of(spark, source)
    items = t.stock_items.select("stock_item_id", "stock_item_name", "color_id", "unit_price")
    groups = items.groupBy("color_id").agg(F.sum("unit_price").alias("s"), F.count("unit_price").alias("c"))
    joined = items.join(groups.withColumnRenamed("color_id", "g"), items["color_id"].eqNullSafe(F.col("g")))
    out = joined.where(F.col("unit_price") * F.col("c") > F.col("s")).withColumn(
        "avg_price_by_color", exact_mean(F.col("s"), F.col("c")))
    return conform(out, "stock_item_id bigint, stock_item_name string, unit_price decimal(18,2), "
                        "avg_price_by_color double")


def _item_units(t) -> DataFrame:
    cur = current_lines(t.invoice_lines, ["stock_item_id", "quantity", VERSION])
    return cur.groupBy("stock_item_id").agg(F.sum("quantity").cast("bigint").alias("total_units"))


def item_units_percent_rank(spark: SparkSession, source) -> DataFrame:
    """Units sold per item with its ascending percent rank times 100, highest first."""
    t = tables_of(spark, source)
    ranked = rank_values(_item_units(t), "total_units", descending=False, percent_rank="percentile_rank",
                         percent_scale=100.0)
    out = conform(ranked, "stock_item_id bigint, total_units bigint, percentile_rank double")
    return out.orderBy(F.col("percentile_rank").desc(), "stock_item_id")


def bottom_decile_items(spark: SparkSession, source) -> DataFrame:
    """Items whose units percent rank is at most 10, judged exactly as ``10 (r-1) <= n-1``."""
    t = tables_of(spark, source)
    ranked = rank_values(_item_units(t), "total_units", descending=False, rank="r", rows="n",
                         percent_rank="percentile_rank", percent_scale=100.0)
    kept = ranked.where(F.col("r") * 10 - 10 <= F.col("n") - 1)
    out = conform(kept, "stock_item_id bigint, total_units bigint, percentile_rank double")
    return out.orderBy("percentile_rank", "total_units", "stock_item_id")


def item_brand_grouping_sets(spark: SparkSession, source) -> DataFrame:
    """Revenue per (item name, brand) and per brand; the (NULL, NULL) row is unbranded revenue."""
    t = tables_of(spark, source)
    per_item = current_lines(t.invoice_lines, ["stock_item_id", "extended_price", VERSION]).groupBy(
        "stock_item_id").agg(F.sum("extended_price").alias("rev"))
    named = per_item.join(t.stock_items.select("stock_item_id", "stock_item_name", "brand"), "stock_item_id")
    out = grouping_sets(named, ["stock_item_name", "brand"], [("stock_item_name", "brand"), ("brand",)],
                        sums={"total_sales": F.col("rev")})
    return conform(out, "stock_item_name string, brand string, total_sales decimal(38,2)")


def item_order_line_rollup(spark: SparkSession, source) -> DataFrame:
    """Order line counts per (item, order), per item and overall.

    Item-by-order pairs are nearly unique, so rows go straight into the
    grouping-set aggregation; its map-side combine shrinks the subtotals.
    """
    t = tables_of(spark, source)
    out = grouping_sets(t.order_lines, ["stock_item_id", "order_id"], rollup_sets(["stock_item_id", "order_id"]),
                        counts={"num_of_stock_items": None}, pre_aggregate=False)
    return conform(out, "stock_item_id bigint, order_id bigint, num_of_stock_items bigint")


def item_order_quantity_cube(spark: SparkSession, source) -> DataFrame:
    """Units per (item, order), per item, per order and overall; absent pairs stay absent."""
    t = tables_of(spark, source)
    out = grouping_sets(t.order_lines, ["stock_item_id", "order_id"], cube_sets(["stock_item_id", "order_id"]),
                        sums={"total_quantity": F.col("quantity").cast("bigint")}, pre_aggregate=False)
    return conform(out, "stock_item_id bigint, order_id bigint, total_quantity bigint")


def first_lines_previous_quantity(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The first ``n`` order lines by (order_id, order_line_id), each with the previous line's quantity.

    A distributed top-n picks the lines; the window then runs over ``n`` rows.
    """
    t = tables_of(spark, source)
    order = [F.col("order_id"), F.col("order_line_id")]
    first = top_k(t.order_lines.select("order_id", "order_line_id", "quantity"), order, n)
    out = first.withColumn("quantity_of_previous_order_lines", F.lag("quantity").over(Window.orderBy(*order)))
    return conform(out, "order_line_id bigint, quantity_of_previous_order_lines int")


def first_lines_next_quantity(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The first ``n`` order lines by (order_id, order_line_id), each with the next line's quantity.

    ``n + 1`` lines are taken so that the last one reads its successor.
    """
    t = tables_of(spark, source)
    order = [F.col("order_id"), F.col("order_line_id")]
    first = top_k(t.order_lines.select("order_id", "order_line_id", "quantity"), order, n + 1)
    w = Window.orderBy(*order)
    out = (first.withColumn("quantity_of_next_order_line", F.lead("quantity").over(w))
           .withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") <= n))
    return conform(out, "order_line_id bigint, quantity_of_next_order_line int")


def item_sales_overview(spark: SparkSession, source) -> DataFrame:
    """Per sold item: name, brand, units, revenue, profit, lines, group count and units percent rank."""
    t = tables_of(spark, source)
    items = t.stock_items.select(
        "stock_item_id", "stock_item_name", "brand",
        F.size(F.array_distinct(F.filter("stock_groups", lambda g: g.isNotNull()))).alias("group_count"))
    totals = _item_line_totals(t).join(items, "stock_item_id", "left").withColumn(
        "group_count", F.coalesce(F.col("group_count"), F.lit(0)))
    ranked = rank_values(totals, "total_units", descending=False, percent_rank="units_percent_rank",
                         percent_scale=100.0)
    return conform(ranked, "stock_item_id bigint, stock_item_name string, brand string, total_units bigint, "
                           "total_revenue decimal(38,2), total_profit decimal(38,2), line_count bigint, "
                           "group_count int, units_percent_rank double")



def item_monthly_units_yoy(spark: SparkSession, source) -> DataFrame:
    """Units per item and (year, month) of invoice date beside the same month a year earlier.

    Current lines with an invoice only.  The earlier year is found with an
    equi-join on (item, year - 1, month), so each month meets exactly its
    counterpart; ``previous_year_units`` is NULL when the item had no lines then.
    """
    t = tables_of(spark, source)
    cur = current_lines(t.invoice_lines, ["invoice_id", "stock_item_id", "quantity", VERSION])
    dated = cur.join(t.invoices.select("invoice_id", "invoice_date"), "invoice_id")
    monthly = dated.groupBy("stock_item_id", F.year("invoice_date").alias("sales_year"),
                            F.month("invoice_date").alias("sales_month")).agg(
        F.sum("quantity").cast("bigint").alias("units"))
    earlier = monthly.select("stock_item_id", (F.col("sales_year") + 1).alias("sales_year"), "sales_month",
                             F.col("units").alias("previous_year_units"))
    out = monthly.join(earlier, ["stock_item_id", "sales_year", "sales_month"], "left").withColumn(
        "units_change", F.col("units") - F.col("previous_year_units"))
    return conform(out, "stock_item_id bigint, sales_year int, sales_month int, units bigint, "
                        "previous_year_units bigint, units_change bigint")

# DuckDB SQL stating each report's result; the tests compare the reports with it.
TOP5_PRICED_ITEMS_SQL = """
SELECT stock_item_id, stock_item_name, unit_price,
       CAST(row_number() OVER (ORDER BY unit_price DESC, stock_item_id) AS BIGINT) AS price_rank
FROM stock_items ORDER BY unit_price DESC, stock_item_id LIMIT 5"""

TOP3_PRICED_ITEMS_SQL = """
SELECT stock_item_id, stock_item_name, unit_price FROM stock_items ORDER BY unit_price DESC, stock_item_id LIMIT 3"""

MONTHLY_ITEM_DENSE_RANK_SQL = "WITH " + REVENUE_LINES_SQL + """,
sold AS (
  SELECT strftime(r.invoice_date, '%Y-%m') AS month, s.stock_item_name, sum(r.quantity) AS sold
  FROM rev r JOIN stock_items s ON r.stock_item_id = s.stock_item_id GROUP BY 1, 2
)
SELECT month, stock_item_name, CAST(sold AS BIGINT) AS sold,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY sold DESC) AS BIGINT) AS rank
FROM sold"""

STOCK_GROUP_ITEM_ROLLUP_SQL = "WITH " + CURRENT_LINES_SQL + """,
groups AS (
  SELECT DISTINCT stock_item_id, stock_item_name, g AS stock_group_name
  FROM (SELECT stock_item_id, stock_item_name, unnest(stock_groups) AS g FROM stock_items)
  WHERE g IS NOT NULL
)
SELECT g.stock_group_name, g.stock_item_name, CAST(sum(c.quantity) AS BIGINT) AS total_quantity
FROM cur c JOIN groups g ON c.stock_item_id = g.stock_item_id
GROUP BY ROLLUP (g.stock_group_name, g.stock_item_name)"""

INVOICE_TOP_PROFIT_FLAG_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT invoice_id, invoice_line_id, line_profit,
       max(line_profit) OVER (PARTITION BY invoice_id) AS max_profit,
       CASE WHEN line_profit = max(line_profit) OVER (PARTITION BY invoice_id)
            THEN 'Highest Profit' ELSE 'Nothing Special' END AS rank
FROM cur WHERE line_profit > 0"""

ITEM_ATTRIBUTE_UNPIVOT_SQL = """
SELECT stock_item_id, 'Color' AS attr, CAST(color_id AS VARCHAR) AS val FROM stock_items
UNION ALL
SELECT stock_item_id, 'Size' AS attr, substr(size, 1, 50) AS val FROM stock_items"""

ITEMS_ABOVE_COLOR_AVERAGE_SQL = """
WITH g AS (
  SELECT stock_item_id, stock_item_name, unit_price,
         sum(unit_price) OVER (PARTITION BY color_id) AS s, count(unit_price) OVER (PARTITION BY color_id) AS c
  FROM stock_items
)
SELECT stock_item_id, stock_item_name, unit_price,
       CAST(s * 100 AS DOUBLE) / CAST(c * 100 AS DOUBLE) AS avg_price_by_color
FROM g WHERE unit_price * c > s"""

_ITEM_UNITS_SQL = "WITH " + CURRENT_LINES_SQL + """,
units AS (SELECT stock_item_id, sum(quantity) AS u FROM cur GROUP BY stock_item_id),
ranked AS (
  SELECT stock_item_id, u, rank() OVER (ORDER BY u) AS r, count(*) OVER () AS n FROM units
)"""

ITEM_UNITS_PERCENT_RANK_SQL = _ITEM_UNITS_SQL + """
SELECT stock_item_id, CAST(u AS BIGINT) AS total_units,
       CASE WHEN n > 1 THEN CAST(100 * (r - 1) AS DOUBLE) / CAST(n - 1 AS DOUBLE) ELSE 0.0 END AS percentile_rank
FROM ranked"""

BOTTOM_DECILE_ITEMS_SQL = _ITEM_UNITS_SQL + """
SELECT stock_item_id, CAST(u AS BIGINT) AS total_units,
       CASE WHEN n > 1 THEN CAST(100 * (r - 1) AS DOUBLE) / CAST(n - 1 AS DOUBLE) ELSE 0.0 END AS percentile_rank
FROM ranked WHERE 10 * (r - 1) <= n - 1"""

ITEM_BRAND_GROUPING_SETS_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT s.stock_item_name, s.brand, CAST(sum(c.extended_price) AS DECIMAL(38,2)) AS total_sales
FROM cur c JOIN stock_items s ON c.stock_item_id = s.stock_item_id
GROUP BY GROUPING SETS ((s.stock_item_name, s.brand), (s.brand))"""

ITEM_ORDER_LINE_ROLLUP_SQL = """
SELECT stock_item_id, order_id, CAST(count(*) AS BIGINT) AS num_of_stock_items
FROM order_lines GROUP BY ROLLUP (stock_item_id, order_id)"""

ITEM_ORDER_QUANTITY_CUBE_SQL = """
SELECT stock_item_id, order_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY CUBE (stock_item_id, order_id)"""

FIRST_LINES_PREVIOUS_QUANTITY_SQL = """
SELECT order_line_id, prev AS quantity_of_previous_order_lines FROM (
  SELECT order_line_id, order_id, lag(quantity) OVER (ORDER BY order_id, order_line_id) AS prev
  FROM order_lines
) ORDER BY order_id, order_line_id LIMIT 10"""

FIRST_LINES_NEXT_QUANTITY_SQL = """
SELECT order_line_id, nxt AS quantity_of_next_order_line FROM (
  SELECT order_line_id, order_id, lead(quantity) OVER (ORDER BY order_id, order_line_id) AS nxt
  FROM order_lines
) ORDER BY order_id, order_line_id LIMIT 10"""

ITEM_SALES_OVERVIEW_SQL = "WITH " + CURRENT_LINES_SQL + """,
tot AS (
  SELECT stock_item_id, sum(quantity) AS u, sum(extended_price) AS r, sum(line_profit) AS p, count(*) AS n
  FROM cur GROUP BY stock_item_id
),
ranked AS (SELECT *, rank() OVER (ORDER BY u) AS rk, count(*) OVER () AS cnt FROM tot)
SELECT t.stock_item_id, s.stock_item_name, s.brand, CAST(t.u AS BIGINT) AS total_units,
       CAST(t.r AS DECIMAL(38,2)) AS total_revenue, CAST(t.p AS DECIMAL(38,2)) AS total_profit,
       CAST(t.n AS BIGINT) AS line_count,
       CAST(coalesce((SELECT count(DISTINCT g) FROM unnest(s.stock_groups) AS x(g) WHERE g IS NOT NULL), 0)
            AS INTEGER) AS group_count,
       CASE WHEN t.cnt > 1 THEN CAST(100 * (t.rk - 1) AS DOUBLE) / CAST(t.cnt - 1 AS DOUBLE) ELSE 0.0 END
         AS units_percent_rank
FROM ranked t LEFT JOIN stock_items s ON t.stock_item_id = s.stock_item_id"""

ITEM_MONTHLY_UNITS_YOY_SQL = "WITH " + REVENUE_LINES_SQL + """,
m AS (SELECT stock_item_id, year(invoice_date) AS y, month(invoice_date) AS mo, sum(quantity) AS u
      FROM rev GROUP BY 1, 2, 3)
SELECT a.stock_item_id, CAST(a.y AS INTEGER) AS sales_year, CAST(a.mo AS INTEGER) AS sales_month,
       CAST(a.u AS BIGINT) AS units, CAST(b.u AS BIGINT) AS previous_year_units,
       CAST(a.u - b.u AS BIGINT) AS units_change
FROM m a LEFT JOIN m b ON a.stock_item_id = b.stock_item_id AND b.y = a.y - 1 AND b.mo = a.mo"""
