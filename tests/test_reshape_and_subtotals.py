"""Subtotal, pivot and unpivot operators against Spark's own cube, rollup, pivot and stack."""

import pytest
from pyspark.sql import functions as F

from ledgerwise.operators.reshape import pivot, unpivot
from ledgerwise.operators.subtotals import cube_sets, grouping_sets, rollup_sets
from tests.compare import assert_same_rows

ROWS = [("a", 1, 10), ("a", 1, None), ("a", None, 5), ("b", 2, 7), (None, 2, 1), (None, None, None), ("b", 2, 3)]


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, "k string, j int, v int")


@pytest.mark.parametrize("pre", [True, False])
@pytest.mark.parametrize("kind", ["rollup", "cube"])
def test_subtotals_equal_native(spark, df, pre, kind):
    sets = rollup_sets(["k", "j"]) if kind == "rollup" else cube_sets(["k", "j"])
    got = grouping_sets(df, ["k", "j"], sets, sums={"s": F.col("v")}, counts={"n": None, "c": F.col("v")},
                        pre_aggregate=pre, grouping_id_as="g")
    native = (df.rollup("k", "j") if kind == "rollup" else df.cube("k", "j")).agg(
        F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"), F.count("v").alias("c"),
        F.grouping_id().alias("g"))
    assert_same_rows(got.collect(), native.select("k", "j", "s", "n", "c", "g").collect())


def test_grouping_sets_without_grand_total(spark, df):
    got = grouping_sets(df, ["k", "j"], [("k", "j"), ("j",)], sums={"s": F.col("v")})
    native = df.groupingSets([["k", "j"], ["j"]], "k", "j").agg(F.sum("v").alias("s"))
    assert_same_rows(got.collect(), native.collect())


def test_empty_input_keeps_the_grand_total(spark, df):
    empty = df.where(F.lit(False))
    got = grouping_sets(empty, ["k", "j"], rollup_sets(["k", "j"]), sums={"s": F.col("v")}, counts={"n": None})
    assert [tuple(r) for r in got.collect()] == [(None, None, None, 0)]


def test_pivot_sum_and_count(spark, df):
    got = pivot(df, ["k"], F.col("j"), {"one": 1, "two": 2}, F.col("v"))
    native = df.groupBy("k").pivot("j", [1, 2]).agg(F.sum("v")).withColumnsRenamed({"1": "one", "2": "two"})
    assert_same_rows(got.collect(), native.collect())
    counted = pivot(df, ["k"], F.col("j"), {"one": 1, "two": 2}, F.col("v"), how="count")
    assert sorted(counted.collect(), key=str) == sorted(
        [(r.k, r.one or 0, r.two or 0) for r in df.groupBy("k").pivot("j", [1, 2]).agg(F.count("v"))
         .withColumnsRenamed({"1": "one", "2": "two"}).collect()], key=str)


def test_unpivot_keeps_nulls(spark, df):
    got = unpivot(df.withColumn("id", F.monotonically_increasing_id()), ["id"],
                  {"J": F.col("j").cast("string"), "V": F.col("v").cast("string")}, "attr", "val")
    assert got.count() == 2 * len(ROWS)
    assert got.where(F.col("val").isNull()).count() == sum(r[1] is None for r in ROWS) + sum(r[2] is None for r in ROWS)
