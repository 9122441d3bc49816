"""File-stream sources and the snapshot sink used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwise.session import new_run_id
from ledgerwise.sources.snapshots import list_snapshots, read_table_snapshot, write_snapshot
from ledgerwise.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Stream a table stored as ``<base_dir>/<name>.parquet`` (a file or a folder of files).

    The given or declared schema is used, so files are not inferred one by one.
    """
    path = table_path(base_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.isDirectory(jpath):
        return reader.parquet(path)
    # A single file: stream its folder, keeping only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}-{new_run_id()}"


def batch_done(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    prefix = f"{batch_id:012d}-"
    return any(v.startswith(prefix) for v in list_snapshots(spark, table_dir))


def current_or_empty(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    if list_snapshots(spark, table_dir):
        return read_table_snapshot(spark, table_dir).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def upsert_by_key(old: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the rows of ``old`` whose keys appear in ``updates`` by those updates."""
    kept = old.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(updates.select(*old.columns))


def run_to_end(writer_fn: Callable, stream: DataFrame, checkpoint_dir: str, output_mode: str = "append") -> None:
    """Run a stream over everything available now, then stop (resumable from ``checkpoint_dir``)."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(writer_fn)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def commit_state(changed: DataFrame) -> None:
    """Evaluate a repeated batch whose rows are stored already, so that its state is committed too."""
    changed.write.format("noop").mode("overwrite").save()


def write_batch_snapshot(spark: SparkSession, table_dir: str, batch_id: int, df: DataFrame) -> None:
    if not batch_done(spark, table_dir, batch_id):
        write_snapshot(df, table_dir, batch_version(batch_id))
