"""What customers order together, at which price, what they will order next, and when to reorder it."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.schema import conform
from ledgerwise.operators.scan import checkpointed, ordered_scan
from ledgerwise.plans.measures import CURRENT_LINES_SQL, VERSION, current_lines
from ledgerwise.sources.tables import tables_of

BASKET_PART = 64
HORIZON = 3
#: Forecast inputs: means over the last quarter and the last year, and the same month a year before.
INPUTS = ("quarter", "year", "season")
#: Before any data speaks, the yearly mean is repeated; it weighs as much as so many item-months.
PRIOR, PRIOR_WEIGHT = (0.0, 1.0, 0.0), 10.0


def items_bought_together(spark: SparkSession, source) -> DataFrame:
    """Every pair of items that some order contains, with its lift over chance.

    Lines collapse to one basket per order, which holds each item once and so
    at most the whole range of items.  Baskets are cut into parts, and each
    pair of parts is a row of its own: an order of thousands of items is then
    counted by many tasks.
    """
    baskets = checkpointed(tables_of(spark, source).order_lines.groupBy("order_id").agg(
        F.sort_array(F.collect_set("stock_item_id")).alias("items")))
    orders = baskets.count()
    parts = F.ceil(F.size("items") / BASKET_PART).cast("int") - 1
    cut = baskets.where("size(items) > 1").select("order_id", "items", F.explode(F.sequence(F.lit(0), parts)).alias("i"), parts.alias("last"))
    cut = cut.select("order_id", "items", "i", F.explode(F.sequence("i", "last")).alias("j"))

    def part(number: str) -> Column:
        return F.slice("items", F.col(number) * BASKET_PART + 1, F.lit(BASKET_PART))

    spread = cut.select("order_id", "i", "j", part("i").alias("a"), part("j").alias("b")).repartition("order_id", "i", "j")
    pairs = spread.select(F.explode("a").alias("item_a"), "b").select("item_a", F.explode("b").alias("item_b")).where("item_a < item_b")
    together = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together"))
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    out = together.join(single.toDF("item_a", "orders_a"), "item_a").join(single.toDF("item_b", "orders_b"), "item_b").withColumn(
        "lift", F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return conform(out, "item_a bigint, item_b bigint, orders_together bigint, orders_a bigint, orders_b bigint, lift double")


def order_line_last_price(spark: SparkSession, source) -> DataFrame:
    """Each order line beside the price at which its item was last invoiced before the order's day.

    Order lines and invoiced prices of an item are put into one order of days,
    where the last price before a line is the greatest so far.  An item's rows are
    split over tasks, and the last price carries over from one to the next.
    """
    t = tables_of(spark, source)
    prices = current_lines(t.invoice_lines, ["invoice_id", "stock_item_id", "unit_price", VERSION]).where("unit_price is not null").join(
        t.invoices.select("invoice_id", F.col("invoice_date").alias("day")), "invoice_id")
    # An item's lines of one day give one price, that of the last line.
    prices = prices.groupBy("stock_item_id", "day").agg(F.max_by("unit_price", "invoice_line_id").alias("price"))
    lines = t.order_lines.select("order_line_id", "order_id", "stock_item_id", "unit_price").join(
        t.customer_orders.select("order_id", "order_date"), "order_id").withColumn("day", F.col("order_date"))
    both = lines.unionByName(prices, allowMissingColumns=True)
    known = F.when(F.col("price").isNotNull(), F.struct("day", "price"))
    # Of a day, the order lines come first: the day's own prices are not known yet.
    order = [F.col("day"), F.col("order_line_id").asc_nulls_last()]
    out = ordered_scan(both, order, ["stock_item_id"], running_max={"_last": known}).where("order_line_id is not null").withColumns(
        {"last_price": F.col("_last.price"), "last_price_date": F.col("_last.day")})
    return conform(out, "order_line_id bigint, order_id bigint, stock_item_id bigint, order_date date, unit_price decimal(18,2), "
                        "last_price decimal(18,2), last_price_date date")


def _inputs(last: Column, ahead: Column) -> list[Column]:
    """Forecast inputs of month ``last + ahead`` from the months up to ``last``; ``units`` has one value per month."""
    def mean(months: int) -> Column:
        first = F.greatest(last - months + 1, F.lit(0))
        known = F.slice("units", first + 1, F.greatest(last - first + 1, F.lit(0)))
        return F.coalesce(F.try_divide(F.aggregate(known, F.lit(0.0), lambda a, b: a + b), F.size(known)), F.lit(0.0))

    season = F.when(last + ahead >= 12, F.get("units", last + ahead - 12))
    return [mean(3), mean(12), F.coalesce(season, mean(12))]


def _fitted(history: DataFrame, last: int) -> dict[int, list[float]]:
    """Least-squares weights of the inputs for each month ahead, learnt from the months up to ``last``."""
    examples = history.select("units", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead")).where(
        last - F.col("ahead") >= 0).select("units", "ahead", F.explode(F.sequence(F.lit(0), last - F.col("ahead"))).alias("at"))
    examples = examples.select("ahead", F.get("units", F.col("at") + F.col("ahead")).alias("y"),
                               *(c.alias(name) for name, c in zip(INPUTS, _inputs(F.col("at"), F.col("ahead")))))
    sums = [F.sum(F.col(a) * F.col(b)) for a in INPUTS for b in (*INPUTS, "y")]
    weights = {ahead: list(PRIOR) for ahead in range(1, HORIZON + 1)}
    for ahead, scale, *found in examples.groupBy("ahead").agg(F.avg(F.when(F.col("year") != 0, F.col("year") ** 2)), *sums).collect():  # a row per month ahead
        table = np.array(found).reshape(len(INPUTS), -1)
        prior = PRIOR_WEIGHT * (scale or 1.0)
        weights[ahead] = np.linalg.solve(table[:, :-1] + prior * np.eye(len(INPUTS)), table[:, -1] + prior * np.array(PRIOR)).tolist()
    return weights


def item_demand_forecast(spark: SparkSession, source) -> DataFrame:
    """Units per item for the next three months, and the same forecast for the last three known ones.

    Each item has one list with its units of every month, 0 without lines.
    Three means of that list are weighted; the weights are fitted over all
    items, from nothing but the months that a forecast may know.
    """
    t = tables_of(spark, source)
    lines = current_lines(t.invoice_lines, ["invoice_id", "stock_item_id", "quantity", VERSION]).join(
        t.invoices.select("invoice_id", (F.year("invoice_date") * 12 + F.month("invoice_date") - 1).alias("month")), "invoice_id")
    monthly = checkpointed(lines.groupBy("stock_item_id", "month").agg(F.sum("quantity").alias("units")))
    schema = "stock_item_id bigint, month date, forecast_units double, actual_units bigint"
    first, end = monthly.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return spark.createDataFrame([], schema)
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "units")))  # at most one entry per calendar month
    grid = F.transform(F.sequence(F.lit(first), F.lit(end)), lambda m: F.coalesce(F.try_element_at("_by_month", m), F.lit(0)).cast("double"))
    history = checkpointed(monthly.groupBy("stock_item_id").agg(by_month.alias("_by_month")).select("stock_item_id", grid.alias("units")))

    def actual(at: int) -> Column:
        """Units of a month by its place in the lists: null after the last one, 0 before the first one."""
        return F.lit(None) if first + at > end else F.get("units", F.lit(at)) if at >= 0 else F.lit(0)

    parts = []
    for last in (end - first - HORIZON, end - first):
        for ahead, weights in _fitted(history, last).items():
            value = sum((w * c for w, c in zip(weights, _inputs(F.lit(last), F.lit(ahead)))), F.lit(0.0))
            month = first + last + ahead
            parts.append(F.struct(F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1)).alias("month"),
                                  F.greatest(F.round(value, 6), F.lit(0.0)).alias("forecast_units"),
                                  actual(last + ahead).cast("long").alias("actual_units")))
    return conform(history.select("stock_item_id", F.inline(F.array(*parts))), schema)


def item_reorder_points(spark: SparkSession, source, service_factor: float = 1.65) -> DataFrame:
    """The stock level at which to reorder each item, from its daily sales and its supplier's delivery time.

    Days without sales count as 0.  They are not stored: the sums of units and
    of their squares over the days with sales give the mean and the deviation.
    """
    t = tables_of(spark, source)
    lines = current_lines(t.invoice_lines, ["invoice_id", "stock_item_id", "quantity", VERSION]).join(
        t.invoices.select("invoice_id", "invoice_date"), "invoice_id")
    daily = checkpointed(lines.groupBy("stock_item_id", "invoice_date").agg(F.sum("quantity").cast("decimal(18,0)").alias("units")))
    first, last = daily.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    days = (last - first).days + 1 if first else 1
    sales = daily.groupBy("stock_item_id").agg(F.sum("units").alias("total"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    waited = F.date_diff("expected_delivery_date", "order_date")
    leads = t.purchase_orders.where(waited >= 0).groupBy("supplier_id").agg(F.avg(waited).alias("lead_days"))
    spread = F.sqrt((F.col("squares") * days - F.col("total") * F.col("total")).cast("double")) / days
    out = t.stock_items.select("stock_item_id", "supplier_id").join(sales, "stock_item_id", "left").join(leads, "supplier_id", "left").withColumns({
        "mean_daily_units": F.coalesce(F.col("total").cast("double") / days, F.lit(0.0)),
        "sd_daily_units": F.coalesce(spread, F.lit(0.0))}).withColumn(
        "reorder_point", F.col("mean_daily_units") * F.col("lead_days") + service_factor * F.col("sd_daily_units") * F.sqrt("lead_days"))
    return conform(out, "stock_item_id bigint, supplier_id bigint, mean_daily_units double, sd_daily_units double, "
                        "lead_days double, reorder_point double")


def customer_churn_scores(spark: SparkSession, source, days: int = 90) -> DataFrame:
    """Each customer's chance of buying nothing in the next ``days``, now and, as a test, ``days`` ago.

    A logistic regression on how recently, how often and how long a customer has
    bought.  Each date's model learns from the period that ended on it, so it
    knows nothing later.  Where that period has no customers, or all did the
    same, everyone gets its smoothed share.
    """
    schema = "customer_id bigint, as_of date, churn_probability double, churned boolean"
    visits = checkpointed(tables_of(spark, source).invoices.select("customer_id", F.col("invoice_date").alias("day")).distinct())
    last = visits.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    dates = [last - timedelta(days * back) for back in (2, 1, 0)]
    day = F.col("day")

    def habits(as_of) -> Column:
        known = F.when(day <= F.lit(as_of), day)
        return F.struct(
            F.lit(as_of).alias("as_of"), F.count(known).alias("visits"), F.count_if(known > F.lit(as_of - timedelta(days))).alias("recent"),
            F.date_diff(F.lit(as_of), F.max(known)).alias("idle"), F.date_diff(F.lit(as_of), F.min(known)).alias("age"),
            (F.count_if((day > F.lit(as_of)) & (day <= F.lit(as_of + timedelta(days)))) == 0).alias("churned"))

    rate = F.col("visits") / (F.col("age") + 1)
    inputs = {"often": F.log1p("visits"), "lately": F.log1p("recent"), "pause": F.log1p("idle"), "usual": F.log(rate), "missed": F.log1p(rate * F.col("idle"))}
    rows = visits.groupBy("customer_id").agg(F.array(*map(habits, dates)).alias("at")).select("customer_id", F.inline("at")).where("visits > 0")
    rows = checkpointed(VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
        rows.withColumns(inputs).withColumn("label", F.col("churned").cast("double"))).select("customer_id", "as_of", "churned", "label", "features"))
    parts = []
    for before, as_of in zip(dates, dates[1:]):
        past, scored = (rows.where(F.col("as_of") == F.lit(d)) for d in (before, as_of))
        count, gone = past.agg(F.count("*"), F.count_if("churned")).first()
        if 0 < gone < count:
            scored = LogisticRegression(regParam=0.001).fit(past).transform(scored).withColumn(
                "churn_probability", vector_to_array("probability")[1])
        else:
            scored = scored.withColumn("churn_probability", F.lit((gone + 1) / (count + 2)))
        parts.append(conform(scored.withColumn("churned", F.when(F.lit(as_of != last), F.col("churned"))), schema))
    return parts[0].unionByName(parts[1])


# DuckDB SQL stating each report's result; the tests compare the reports with it.
ITEM_REORDER_POINTS_SQL = "WITH " + CURRENT_LINES_SQL + """,
daily AS (SELECT stock_item_id, invoice_date, sum(quantity)::DOUBLE AS u FROM cur JOIN invoices USING (invoice_id) GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS invoice_date FROM daily),
sales AS (
  SELECT s.stock_item_id, avg(coalesce(u, 0)) AS m, stddev_pop(coalesce(u, 0)) AS sd
  FROM (SELECT DISTINCT stock_item_id FROM daily) s CROSS JOIN days LEFT JOIN daily USING (stock_item_id, invoice_date) GROUP BY ALL
),
leads AS (
  SELECT supplier_id, avg(expected_delivery_date - order_date) AS lead_days
  FROM purchase_orders WHERE expected_delivery_date >= order_date GROUP BY ALL
)
SELECT stock_item_id, supplier_id, coalesce(m, 0) AS mean_daily_units, coalesce(sd, 0) AS sd_daily_units, lead_days,
       coalesce(m, 0) * lead_days + 1.65 * coalesce(sd, 0) * sqrt(lead_days) AS reorder_point
FROM stock_items LEFT JOIN sales USING (stock_item_id) LEFT JOIN leads USING (supplier_id)"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH has AS (SELECT DISTINCT order_id, stock_item_id AS item FROM order_lines),
single AS (SELECT item, count(*) AS n FROM has GROUP BY 1),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
  FROM has a JOIN has b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL
)
SELECT item_a, item_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       p.n::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_lines) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN single a ON a.item = item_a JOIN single b ON b.item = item_b"""

ORDER_LINE_LAST_PRICE_SQL = "WITH " + CURRENT_LINES_SQL + """,
prices AS (
  SELECT l.stock_item_id, i.invoice_date, arg_max(l.unit_price, l.invoice_line_id) AS price
  FROM cur l JOIN invoices i USING (invoice_id) WHERE l.unit_price IS NOT NULL GROUP BY ALL
)
SELECT l.order_line_id, l.order_id, l.stock_item_id, o.order_date, l.unit_price, p.price AS last_price, p.invoice_date AS last_price_date
FROM order_lines l JOIN customer_orders o USING (order_id)
ASOF LEFT JOIN prices p ON p.stock_item_id = l.stock_item_id AND p.invoice_date < o.order_date"""
