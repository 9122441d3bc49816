"""The distributed operators equal Spark's native windows on random input.

Inputs mix a hot segment, NULL segments, NULL values and heavy ties, and the
number of ranges varies, so carries cross empty and single-segment ranges.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwise.operators.ranking import ntile, rank_values
from ledgerwise.operators.scan import ordered_scan

ROWS = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 2, 2, 2, 2, 3]), st.integers(0, 6),
              st.one_of(st.none(), st.integers(-5, 5))),
    min_size=0, max_size=120)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    data = [(i, seg, k, v) for i, (seg, k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, seg int, k int, v int")


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


@SETTINGS
@given(rows=ROWS, ranges=st.integers(1, 9), descending=st.booleans())
def test_scan_equals_native_windows(spark, rows, ranges, descending):
    df = _df(spark, rows)
    order = [F.col("k").desc() if descending else F.col("k").asc(), F.col("id")]
    got = ordered_scan(df, order, ["seg"], running_sums={"rs": F.col("v")}, segment_sums={"ss": F.col("v")},
                       lags={"lg": F.col("v")}, leads={"ld": F.col("v")}, row_number="rn",
                       segment_rows="n", num_ranges=ranges)
    w = Window.partitionBy("seg").orderBy(*order)
    want = df.select("*", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
                     F.sum("v").over(Window.partitionBy("seg")).alias("ss"), F.lag("v").over(w).alias("lg"),
                     F.lead("v").over(w).alias("ld"), F.row_number().over(w).alias("rn"),
                     F.count(F.lit(1)).over(Window.partitionBy("seg")).alias("n"))
    assert _same(got.select(*want.columns), want)


@SETTINGS
@given(rows=ROWS, ranges=st.integers(1, 9))
def test_global_scan_equals_native_windows(spark, rows, ranges):
    df = _df(spark, rows)
    got = ordered_scan(df, [F.col("id")], running_sums={"rs": F.col("v")}, lags={"lg": F.col("v")},
                       leads={"ld": F.col("k")}, row_number="rn", num_ranges=ranges)
    w = Window.orderBy("id")
    want = df.select("*", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
                     F.lag("v").over(w).alias("lg"), F.lead("k").over(w).alias("ld"),
                     F.row_number().over(w).alias("rn"))
    assert _same(got.select(*want.columns), want)


@SETTINGS
@given(rows=ROWS, ranges=st.integers(1, 9), descending=st.booleans())
def test_ranks_equal_native_ranks(spark, rows, ranges, descending):
    df = _df(spark, rows)
    got = rank_values(df, "v", descending=descending, partition_by=["seg"], rank="r", dense_rank="d",
                      percent_rank="p", num_ranges=ranges)
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first()
    w = Window.partitionBy("seg").orderBy(order)
    want = df.select("*", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"),
                     F.percent_rank().over(w).alias("p"))
    assert _same(got.select(*want.columns), want)


@SETTINGS
@given(rows=ROWS, ranges=st.integers(1, 9), k=st.integers(1, 7))
def test_ntile_equals_native_ntile(spark, rows, ranges, k):
    df = _df(spark, rows)
    got = ntile(df, k, [F.col("k").desc(), F.col("id")], out="t", num_ranges=ranges)
    want = df.select("*", F.ntile(k).over(Window.orderBy(F.col("k").desc(), F.col("id"))).alias("t"))
    assert _same(got.select(*want.columns), want)


def test_hot_segment_is_split_over_ranges(spark):
    # 90% of the rows share one segment; ranging on (segment, order key) spreads it.
    df = spark.range(0, 20000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(99))
                                      .alias("seg"), F.col("id"), (F.col("id") % 13).alias("v"))
    ranged = df.repartitionByRange(8, F.col("seg").asc_nulls_first(), F.col("id"))
    hot_ranges = ranged.where(F.col("seg") == 99).select(F.spark_partition_id()).distinct().count()
    assert hot_ranges >= 6
    got = ordered_scan(df, [F.col("id")], ["seg"], running_sums={"rs": F.col("v")}, num_ranges=8)
    w = Window.partitionBy("seg").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("v").over(w).alias("rs"))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert got.count() == want.count()
