"""Exact top-k search by integer inner product.

Queries and candidates are packed into tiles of a few thousand vectors.  Each
pair of tiles is one matrix product; only the best k of every query leave it.
These short lists are merged in a tree, a few tiles at a time, so no task ever
gathers a query's whole candidate list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import read, saved

TILE_ROWS = 4096
SCALE = 64
MERGE_WIDTH = 16
GROUP_TILES = 16
HITS = "query_id long, score long, vec_id long, tile long"


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of (id, components) into tiles of ids and one matrix, by width."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
        vectors = batch.column(1)
        widths = np.asarray(vectors.value_lengths())
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            matrix = np.asarray(vectors.take(pa.array(rows)).flatten(), dtype="<f8").reshape(len(rows), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(width)], pa.int32()), pa.array([ids[rows].tobytes()], pa.binary()),
                 pa.array([matrix.tobytes()], pa.binary())], ["width", "ids", "matrix"])


def _products(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            query_ids, ids = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            queries = np.frombuffer(row["query_matrix"], "<f8").reshape(len(query_ids), -1)
            vectors = np.frombuffer(row["matrix"], "<f8").reshape(len(ids), -1)[order]
            ids, first = np.unique(ids, return_index=True)
            limit = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, row["width"])
            exact = limit * (len(ids) + 1) < 2**53  # what doubles hold exactly
            if exact:
                scores = queries @ vectors.T
            elif limit < 2**62:
                scores = queries.astype(np.int64) @ vectors.astype(np.int64).T
            else:
                scores = queries.astype(object).astype(int).dot(vectors.astype(object).astype(int).T)
            if len(ids) < len(vectors):  # of a repeated id, the best row counts
                scores = np.maximum.reduceat(scores, first, axis=1)
            if not exact:
                best = [np.lexsort((ids, -s))[:k + 1] for s in scores]
            else:
                keys = scores * len(ids) - np.arange(len(ids))  # equal scores: the smaller id first
                take = min(k + 1, len(ids))
                best = np.argpartition(-keys, take - 1, axis=1)[:, :take]
                best = np.take_along_axis(best, np.argsort(-np.take_along_axis(keys, best, 1), axis=1), 1)
            out_q, out_s, out_v = [], [], []
            for q, own, s, top in zip(query_ids, query_ids, scores, best):
                top = top[ids[top] != own][:k]
                out_q += [q] * len(top)
                out_s += [int(x) for x in s[top]]
                out_v += ids[top].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (out_q, out_s, out_v, [row["tile"]] * len(out_q))],
                ["query_id", "score", "vec_id", "tile"])


def _best(hits: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    # A repeated id may come from several tiles; both steps use the same shuffle.
    single = hits.repartition(*keys).groupBy(*keys, "vec_id").agg(F.max("score").alias("score"))
    return single.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k_products(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
                   embedding: str = "embedding", scale: int = SCALE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """For every query vector, the k other rows with the highest inner product.

    Components are first turned into ``floor(scale * x)``.  Equal scores go to
    the smaller key, and a row whose key is the query's own is no candidate.
    Null keys, null vectors and vectors with a null, NaN or infinite component
    take no part; vectors of different widths are not compared.  A repeated key is
    one candidate and one query, with the best score that any of its rows gives.
    Fewer than k candidates give a shorter list, an empty table an empty result.

    The tiles of queries and candidates are dealt to numbered groups, and every
    pair of groups is one join key: the work spreads over many tasks, and a
    tile is copied once per group of the other side, not once per tile.
    Returns query_id, rank (from 1), vec_id, score.
    """
    x = F.col(embedding)
    sound = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    whole = vectors.filter(F.col(key).isNotNull() & x.isNotNull() & (F.size(x) > 0) & sound).select(
        F.col(key).cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("x"), is_query.alias("is_query"))

    def tiled(rows: DataFrame, name: str) -> DataFrame:
        schema = "width int, ids binary, matrix binary"
        packed = rows.select("vec_id", "x").mapInArrow(_tiles, schema)
        return saved(packed.withColumn("tile", F.monotonically_increasing_id()), name)

    with_size = whole.sparkSession.conf
    before = with_size.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with_size.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(tile_rows))
    try:
        shards = tiled(whole, "shards")
        queries = tiled(whole.filter("is_query"), "queries")
    finally:
        with_size.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    numbered, asked = shards.count(), queries.count()

    def dealt(tiles: DataFrame, own: str, count: int, other: str, other_count: int) -> DataFrame:
        """Each tile with the number of its own group, once per group of the other side."""
        groups, others = -(-count // GROUP_TILES) or 1, -(-other_count // GROUP_TILES) or 1
        return tiles.withColumn(own, F.pmod(F.xxhash64("tile"), F.lit(groups))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")))

    left = dealt(queries, "query_group", asked, "group", numbered).select(
        "query_group", "group", "width", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    pairs = left.join(dealt(shards, "group", numbered, "query_group", asked), ["query_group", "group", "width"]).select(
        "query_ids", "query_matrix", "ids", "matrix", "width", "tile")
    hits = pairs.mapInArrow(lambda batches: _products(batches, k), HITS)
    while numbered > MERGE_WIDTH:
        numbered = -(-numbered // MERGE_WIDTH)
        hits = _best(hits.withColumn("tile", F.pmod(F.xxhash64("tile"), F.lit(numbered))), ["query_id", "tile"], k).drop("rank")
    return _best(hits, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all embeddings."""
    return top_k_products(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
