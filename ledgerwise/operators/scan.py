"""Distributed ordered scans.

``ordered_scan`` computes running sums and maxima, row numbers, segment totals, ``lag``
and ``lead`` over a total order, optionally restarting per segment (the
``PARTITION BY`` of a window).  A native Spark window needs every row of a
segment in one task, and an unpartitioned window needs the whole table in one
task.  Here the rows are range-partitioned on the full sort key instead, so a
hot segment is split over many tasks:

1. ``repartitionByRange`` on (segment keys, order keys) and record each row's
   range number; the result is checkpointed so that the sampled range bounds,
   and therefore the range numbers, are fixed for every later read.
2. A native window per (range, segment) computes the local values.
3. One summary row per range (first and last segment, their totals and edge
   values) gives, per range, what the earlier and later ranges carry in.  The
   summary has at most one row per range, whatever the data size, so it is
   combined on the driver and broadcast safely.
4. Local values plus carries give the exact global values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.session import checkpoint_root

PART = "__range"
_CONST_SEG = "__all"
_SEG = "__seg"
_RN = "__rn"
_CNT = "__cnt"
_MAX = "_m"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def default_ranges(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_scan(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    *,
    running_sums: Mapping[str, Column] | None = None,
    running_max: Mapping[str, Column] | None = None,
    segment_sums: Mapping[str, Column] | None = None,
    lags: Mapping[str, Column] | None = None,
    leads: Mapping[str, Column] | None = None,
    row_number: str | None = None,
    segment_rows: str | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ordered-window columns to ``df`` without a single-task window.

    ``order_by`` must totally order the rows of each segment (add a unique
    tie-break), because running values follow row order.  Running sums use a
    ROWS frame from the segment start to the current row and are NULL while
    every value so far is NULL, like SQL's ``SUM() OVER``.  A running maximum
    has the same frame; that of a struct which starts with the sort key is the
    last known value.  ``lag`` and ``lead`` read the neighbouring row of the
    same segment.
    """
    running_sums = dict(running_sums or {})
    running_max = dict(running_max or {})
    segment_sums = dict(segment_sums or {})
    lags = dict(lags or {})
    leads = dict(leads or {})
    n_ranges = num_ranges or default_ranges(df)
    out_cols = list(df.columns)

    segs = list(partition_by) if partition_by else [_CONST_SEG]
    hidden = {}
    for prefix, spec in (("rs", running_sums), ("rm", running_max), ("ss", segment_sums), ("lg", lags), ("ld", leads)):
        for i, (name, expr) in enumerate(spec.items()):
            hidden[(prefix, name)] = (f"__{prefix}{i}", expr)
    base = df.select("*", *[expr.alias(col) for col, expr in hidden.values()])
    if not partition_by:
        base = base.withColumn(_CONST_SEG, F.lit(0))

    def h(prefix, name):
        return hidden[(prefix, name)][0]

    sort_exprs = [F.col(c).asc_nulls_first() for c in segs] + list(order_by)
    ranged = base.repartitionByRange(n_ranges, *sort_exprs).withColumn(PART, F.spark_partition_id())

    w = Window.partitionBy(PART, *segs).orderBy(*order_by)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local_cols = [
        F.struct(*[F.col(c) for c in segs]).alias(_SEG),
        F.row_number().over(w).alias(_RN),
        F.count(F.lit(1)).over(w_all).alias(_CNT),
    ]
    for name in running_sums:
        v = F.col(h("rs", name))
        local_cols += [F.sum(v).over(w_run).alias(h("rs", name) + "_s"),
                       F.count(v).over(w_run).alias(h("rs", name) + "_c")]
    for name in running_max:
        local_cols.append(F.max(F.col(h("rm", name))).over(w_run).alias(h("rm", name) + _MAX))
    for name in segment_sums:
        v = F.col(h("ss", name))
        local_cols += [F.sum(v).over(w_all).alias(h("ss", name) + "_s"),
                       F.count(v).over(w_all).alias(h("ss", name) + "_c")]
    for name in lags:
        local_cols.append(F.lag(F.col(h("lg", name))).over(w).alias(h("lg", name) + "_l"))
    for name in leads:
        local_cols.append(F.lead(F.col(h("ld", name))).over(w).alias(h("ld", name) + "_l"))
    # The range numbers are fixed once this is written: later reads see the same rows in the same range.
    local = checkpointed(ranged.select("*", *local_cols))

    # Per range, in one pass: the first segment's head row and the last segment's tail row.
    head_fields = [_SEG, _CNT] + [h("ss", n) + sfx for n in segment_sums for sfx in ("_s", "_c")] \
        + [h("ld", n) for n in leads]
    maxima = [h("rm", n) + _MAX for n in running_max]
    tail_fields = [_SEG, _CNT] + maxima + [h("rs", n) + sfx for n in running_sums for sfx in ("_s", "_c")] \
        + [h("ss", n) + sfx for n in segment_sums for sfx in ("_s", "_c")] + [h("lg", n) for n in lags]
    is_head, is_tail = F.col(_RN) == 1, F.col(_RN) == F.col(_CNT)
    bounds = local.where(is_head | is_tail).groupBy(PART).agg(
        F.min_by(F.struct(*head_fields), F.when(is_head, F.col(_SEG))).alias("h"),
        F.max_by(F.struct(*tail_fields), F.when(is_tail, F.col(_SEG))).alias("t"))

    carry = _carries(bounds, head_fields, tail_fields,
                     before_fields=[_CNT] + maxima + [h("rs", n) + sfx for n in running_sums for sfx in ("_s", "_c")]
                     + [h("ss", n) + sfx for n in segment_sums for sfx in ("_s", "_c")],
                     after_fields=[_CNT] + [h("ss", n) + sfx for n in segment_sums for sfx in ("_s", "_c")],
                     lag_fields=[h("lg", n) for n in lags], lead_fields=[h("ld", n) for n in leads])
    joined = local.join(F.broadcast(carry), PART, "left")

    first = F.col(_SEG).eqNullSafe(F.col("h_seg"))
    last = F.col(_SEG).eqNullSafe(F.col("t_seg"))

    def before(col):
        return F.when(first, F.coalesce(F.col("cb_" + col), F.lit(0))).otherwise(F.lit(0))

    def after(col):
        return F.when(last, F.coalesce(F.col("ca_" + col), F.lit(0))).otherwise(F.lit(0))

    results = []
    if row_number:
        results.append((F.col(_RN) + before(_CNT)).cast("bigint").alias(row_number))
    if segment_rows:
        results.append((F.col(_CNT) + before(_CNT) + after(_CNT)).cast("bigint").alias(segment_rows))
    for name in running_sums:
        s, c = h("rs", name) + "_s", h("rs", name) + "_c"
        total = F.coalesce(F.col(s), F.lit(0)) + before(s)
        results.append(F.when(F.col(c) + before(c) > 0, total).cast(local.schema[s].dataType).alias(name))
    for name in running_max:
        m = h("rm", name) + _MAX
        results.append(F.greatest(F.col(m), F.when(first, F.col("cb_" + m))).alias(name))
    for name in segment_sums:
        s, c = h("ss", name) + "_s", h("ss", name) + "_c"
        total = F.coalesce(F.col(s), F.lit(0)) + before(s) + after(s)
        results.append(F.when(F.col(c) + before(c) + after(c) > 0, total)
                       .cast(local.schema[s].dataType).alias(name))
    for name in lags:
        lv = h("lg", name)
        results.append(F.when((F.col(_RN) == 1) & first, F.col("cl_" + lv))
                       .otherwise(F.col(lv + "_l")).alias(name))
    for name in leads:
        lv = h("ld", name)
        results.append(F.when((F.col(_RN) == F.col(_CNT)) & last, F.col("cn_" + lv))
                       .otherwise(F.col(lv + "_l")).alias(name))
    return joined.select(*[F.col(c) for c in out_cols], *results)


def _carries(bounds: DataFrame, head_fields, tail_fields, before_fields, after_fields, lag_fields,
             lead_fields) -> DataFrame:
    """Per range: what earlier and later ranges of the same segment carry in.

    ``bounds`` holds one summary row per non-empty range (at most the number of
    ranges, whatever the data size), so it is gathered on the driver, combined
    in range order and returned as a small table for a broadcast join.

    * ``cb_*``: sums (or maxima) of the earlier ranges whose last segment is this range's first;
    * ``ca_*``: sums of the later ranges whose first segment is this range's last;
    * ``cl_*``: the last row of the previous range, when it ends this range's first segment;
    * ``cn_*``: the first row of the next range, when it starts this range's last segment.
    """
    spark = bounds.sparkSession
    h_type = bounds.schema["h"].dataType
    t_type = bounds.schema["t"].dataType
    seg_type = h_type[_SEG].dataType
    fields = [T.StructField(PART, T.IntegerType()), T.StructField("h_seg", seg_type), T.StructField("t_seg", seg_type)]
    fields += [T.StructField("cb_" + f, t_type[f].dataType) for f in before_fields]
    fields += [T.StructField("ca_" + f, h_type[f].dataType) for f in after_fields]
    fields += [T.StructField("cl_" + f, t_type[f].dataType) for f in lag_fields]
    fields += [T.StructField("cn_" + f, h_type[f].dataType) for f in lead_fields]
    schema = T.StructType(fields)

    ranges = sorted(bounds.collect(), key=lambda r: r[PART])
    heads = [r["h"] for r in ranges]
    tails = [r["t"] for r in ranges]
    segs_h = [tuple(hd[_SEG]) for hd in heads]
    segs_t = [tuple(tl[_SEG]) for tl in tails]

    def add(acc, row, names):
        def both(f, a, b):
            return max(a, b) if f.endswith(_MAX) else a + b

        return [a if row[f] is None else (row[f] if a is None else both(f, a, row[f])) for a, f in zip(acc, names)]

    before = []
    open_sums: dict = {}
    for i in range(len(ranges)):
        before.append(open_sums.get(segs_h[i], [None] * len(before_fields)))
        acc = open_sums.get(segs_t[i], [None] * len(before_fields))
        open_sums = {segs_t[i]: add(acc, tails[i], before_fields)}
    after = [None] * len(ranges)
    open_sums = {}
    for i in range(len(ranges) - 1, -1, -1):
        after[i] = open_sums.get(segs_t[i], [None] * len(after_fields))
        acc = open_sums.get(segs_h[i], [None] * len(after_fields))
        open_sums = {segs_h[i]: add(acc, heads[i], after_fields)}

    out = []
    for i, r in enumerate(ranges):
        prev_ok = i > 0 and segs_t[i - 1] == segs_h[i]
        next_ok = i + 1 < len(ranges) and segs_h[i + 1] == segs_t[i]
        out.append((r[PART], heads[i][_SEG], tails[i][_SEG], *before[i], *after[i],
                    *[tails[i - 1][f] if prev_ok else None for f in lag_fields],
                    *[heads[i + 1][f] if next_ok else None for f in lead_fields]))
    return spark.createDataFrame(out, schema)
