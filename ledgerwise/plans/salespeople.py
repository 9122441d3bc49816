"""Salesperson reports: yearly order counts, best orders and a scorecard.

Only people flagged ``is_salesperson`` count; people sharing a name stay
separate because every report groups by ``salesperson_person_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.schema import conform
from ledgerwise.operators.reshape import pivot
from ledgerwise.operators.topk import top_k_per_group
from ledgerwise.plans.measures import ORDER_VALUES_SQL, orders_with_value
from ledgerwise.sources.tables import tables_of


def _salespeople(t) -> DataFrame:
    return (t.people.where(F.col("is_salesperson"))
            .select(F.col("person_id").alias("salesperson_person_id"), "full_name"))


def salesperson_year_orders_pivot(spark: SparkSession, source,
                                  years: Sequence[int] = (2013, 2014, 2015)) -> DataFrame:
    """Order counts per flagged salesperson with one ``<year>Orders`` column per listed year.

    A salesperson with orders only in unlisted years keeps a row of zeros.
    Sorted by name.
    """
    t = tables_of(spark, source)
    orders = t.customer_orders.where(F.col("salesperson_person_id").isNotNull()).select(
        "salesperson_person_id", "order_date")
    wide = pivot(orders, ["salesperson_person_id"], F.year("order_date"), {f"{y}Orders": y for y in years},
                 F.lit(1), how="count")
    out = wide.join(_salespeople(t), "salesperson_person_id").withColumnRenamed("full_name", "salesperson")
    out = conform(out, ", ".join(["salesperson_person_id bigint", "salesperson string"]
                                 + [f"{y}Orders bigint" for y in years]))
    return out.orderBy("salesperson", "salesperson_person_id")


def salesperson_top3_orders(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """The ``k`` highest-value orders of each flagged salesperson.

    Orders sort by value descending (unpriced last), then ``order_id``.
    Sorted by name, then rank.
    """
    t = tables_of(spark, source)
    orders = orders_with_value(t, ["salesperson_person_id"]).join(_salespeople(t), "salesperson_person_id")
    best = top_k_per_group(orders, ["salesperson_person_id"],
                           [F.col("order_value").desc_nulls_last(), F.col("order_id")], k, "sale_rank")
    out = conform(best.withColumnRenamed("order_value", "order_total"),
                  "full_name string, order_id bigint, order_total decimal(38,2), sale_rank bigint")
    return out.orderBy("full_name", "sale_rank", "order_id")


def salesperson_scorecard(spark: SparkSession, source,
                          years: Sequence[int] = (2013, 2014, 2015, 2016)) -> DataFrame:
    """Per flagged salesperson with priced or unpriced orders that have lines: orders per
    listed year, total order value and the single best order.

    The best order is the highest value (unpriced last), ties to the smaller
    ``order_id``; it is found with one ``max(struct)`` aggregate, which combines
    partially before the shuffle.
    """
    t = tables_of(spark, source)
    orders = orders_with_value(t, ["salesperson_person_id", "order_date"]).join(
        _salespeople(t).select("salesperson_person_id"), "salesperson_person_id", "left_semi")
    best = F.max(F.struct(F.col("order_value").isNotNull().alias("priced"), F.col("order_value").alias("v"),
                          (-F.col("order_id")).alias("neg_id")))
    year = F.year("order_date")
    per_person = orders.groupBy("salesperson_person_id").agg(
        *[F.count(F.when(year == y, F.lit(1))).alias(f"orders_{y}") for y in years],
        F.sum("order_value").alias("total_order_value"),
        best.alias("best"))
    out = (per_person.join(_salespeople(t), "salesperson_person_id")
           .withColumn("best_order_id", -F.col("best.neg_id"))
           .withColumn("best_order_value", F.col("best.v")))
    return conform(out, ", ".join(["salesperson_person_id bigint", "full_name string"]
                                  + [f"orders_{y} bigint" for y in years]
                                  + ["total_order_value decimal(38,2)", "best_order_id bigint",
                                     "best_order_value decimal(38,2)"]))


# DuckDB SQL stating each report's result; the tests compare the reports with it.
SALESPERSON_YEAR_ORDERS_PIVOT_SQL = """
SELECT o.salesperson_person_id, p.full_name AS salesperson,
       CAST(count(CASE WHEN year(o.order_date) = 2013 THEN 1 END) AS BIGINT) AS "2013Orders",
       CAST(count(CASE WHEN year(o.order_date) = 2014 THEN 1 END) AS BIGINT) AS "2014Orders",
       CAST(count(CASE WHEN year(o.order_date) = 2015 THEN 1 END) AS BIGINT) AS "2015Orders"
FROM customer_orders o JOIN people p ON o.salesperson_person_id = p.person_id AND p.is_salesperson
GROUP BY o.salesperson_person_id, p.full_name"""

SALESPERSON_TOP3_ORDERS_SQL = "WITH " + ORDER_VALUES_SQL + """,
ranked AS (
  SELECT p.full_name, o.order_id, o.v,
         row_number() OVER (PARTITION BY o.salesperson_person_id ORDER BY o.v DESC NULLS LAST, o.order_id) AS rk
  FROM ord o JOIN people p ON o.salesperson_person_id = p.person_id AND p.is_salesperson
)
SELECT full_name, order_id, CAST(v AS DECIMAL(38,2)) AS order_total, CAST(rk AS BIGINT) AS sale_rank
FROM ranked WHERE rk <= 3"""

SALESPERSON_SCORECARD_SQL = "WITH " + ORDER_VALUES_SQL + """,
mine AS (
  SELECT o.*, p.full_name,
         row_number() OVER (PARTITION BY o.salesperson_person_id ORDER BY o.v DESC NULLS LAST, o.order_id) AS rk
  FROM ord o JOIN people p ON o.salesperson_person_id = p.person_id AND p.is_salesperson
)
SELECT salesperson_person_id, full_name,
       CAST(count(CASE WHEN year(order_date) = 2013 THEN 1 END) AS BIGINT) AS orders_2013,
       CAST(count(CASE WHEN year(order_date) = 2014 THEN 1 END) AS BIGINT) AS orders_2014,
       CAST(count(CASE WHEN year(order_date) = 2015 THEN 1 END) AS BIGINT) AS orders_2015,
       CAST(count(CASE WHEN year(order_date) = 2016 THEN 1 END) AS BIGINT) AS orders_2016,
       CAST(sum(v) AS DECIMAL(38,2)) AS total_order_value,
       max(CASE WHEN rk = 1 THEN order_id END) AS best_order_id,
       CAST(max(CASE WHEN rk = 1 THEN v END) AS DECIMAL(38,2)) AS best_order_value
FROM mine GROUP BY salesperson_person_id, full_name"""
