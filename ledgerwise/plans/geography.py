"""Geography reports: countries by region and the latest order per delivery city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.schema import conform
from ledgerwise.operators.subtotals import cube_sets, grouping_sets, rollup_sets
from ledgerwise.operators.topk import latest_per_group
from ledgerwise.sources.tables import tables_of


def latest_order_per_city(spark: SparkSession, source) -> DataFrame:
    """The newest order per delivery (city name, state name) pair; ties go to the larger ``order_id``.

    Sorted by state, then city.
    """
    t = tables_of(spark, source)
    orders = (t.customer_orders.select("order_id", "customer_id", "order_date")
              .join(t.customer_accounts.select("customer_id", "customer_name", "delivery_city_id"), "customer_id")
              .join(t.cities.select(F.col("city_id").alias("delivery_city_id"), "city_name", "state_province_name"),
                    "delivery_city_id"))
    latest = latest_per_group(orders, ["city_name", "state_province_name"], ["order_date", "order_id"],
                              carry=["customer_name"])
    out = conform(latest, "order_id bigint, order_date date, customer_name string, city_name string, "
                          "state_province_name string")
    return out.orderBy("state_province_name", "city_name")


def region_population_rank(spark: SparkSession, source, region: str = "Americas") -> DataFrame:
    """Countries of ``region`` numbered and ranked by population, largest first (NULL last)."""
    t = tables_of(spark, source)
    countries = t.countries.where(F.col("region") == F.lit(region)).select(
        "country_id", "country_name", "latest_recorded_population")
    # One row per country of one region: a dimension bounded by the world's
    # countries, so a single ordered window is the cheapest plan.
    by_population = Window.orderBy(F.col("latest_recorded_population").desc_nulls_last())
    numbered = countries.select(
        "*",
        F.rank().over(by_population).alias("top_most_populated_countries_rank"),
        F.row_number().over(Window.orderBy(F.col("latest_recorded_population").desc_nulls_last(),
                                           F.col("country_name"), F.col("country_id"))).alias("row_number"))
    return conform(numbered, "country_id bigint, country_name string, row_number bigint, "
                             "top_most_populated_countries_rank bigint, latest_recorded_population bigint")


def region_country_rollup(spark: SparkSession, source) -> DataFrame:
    """Country row counts per (region, country), per region and overall."""
    t = tables_of(spark, source)
    out = grouping_sets(t.countries, ["region", "country_name"], rollup_sets(["region", "country_name"]),
                        counts={"num_of_countries": None})
    return conform(out, "region string, country_name string, num_of_countries bigint")


def region_country_cube(spark: SparkSession, source) -> DataFrame:
    """Country row counts per (region, country), per region, per country and overall."""
    t = tables_of(spark, source)
    out = grouping_sets(t.countries, ["region", "country_name"], cube_sets(["region", "country_name"]),
                        counts={"num_of_countries": None})
    return conform(out, "region string, country_name string, num_of_countries bigint")


# DuckDB SQL stating each report's result; the tests compare the reports with it.
LATEST_ORDER_PER_CITY_SQL = """
SELECT o.order_id, o.order_date, a.customer_name, c.city_name, c.state_province_name
FROM customer_orders o
JOIN customer_accounts a ON o.customer_id = a.customer_id
JOIN cities c ON a.delivery_city_id = c.city_id
QUALIFY row_number() OVER (PARTITION BY c.city_name, c.state_province_name
                           ORDER BY o.order_date DESC, o.order_id DESC) = 1"""

REGION_POPULATION_RANK_SQL = """
SELECT country_id, country_name,
       CAST(row_number() OVER (ORDER BY latest_recorded_population DESC NULLS LAST, country_name, country_id)
            AS BIGINT) AS row_number,
       CAST(rank() OVER (ORDER BY latest_recorded_population DESC NULLS LAST) AS BIGINT)
         AS top_most_populated_countries_rank,
       latest_recorded_population
FROM countries WHERE region = 'Americas'"""

REGION_COUNTRY_ROLLUP_SQL = """
SELECT region, country_name, CAST(count(*) AS BIGINT) AS num_of_countries
FROM countries GROUP BY ROLLUP (region, country_name)"""

REGION_COUNTRY_CUBE_SQL = """
SELECT region, country_name, CAST(count(*) AS BIGINT) AS num_of_countries
FROM countries GROUP BY CUBE (region, country_name)"""
