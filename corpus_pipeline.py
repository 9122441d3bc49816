"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the
columns of the input; the last one returns the packed pieces.  ``run`` writes
every stage's result and reads it back as the next one's input, so a stage can
also be run alone on the files of the one before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import line_dedup, mixing, near_duplicates, packing, toxicity
from ledgerwise.llm.common import read, saved, unused


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Identify rows by their content, so that null or repeated ids do no harm; also the new column's name."""
    row = unused(docs, "row")
    return docs.withColumn(row, F.xxhash64(*docs.columns)), row


def _beside(docs: DataFrame, result: str, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that adds the column ``result``, and use it up; a column of that name in ``docs`` stays."""
    aside = unused(docs, result)
    return operator(docs.withColumnRenamed(result, aside)).drop(result).withColumnRenamed(aside, result).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the table ``labels``."""
    labels = read(spark, tables_dir, "labels")
    model = toxicity.fit(read(spark, tables_dir, "documents"), labels)
    return _beside(docs, "score", lambda d: toxicity.score_toxicity(d, model).filter(F.col("score") < toxicity.REJECT_FROM))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and documents with nothing else in them."""
    def clean(docs: DataFrame) -> DataFrame:
        cleaned = line_dedup.without_emptied(line_dedup.remove_repeated_passages(docs))
        if "n_chars" not in docs.columns:
            return cleaned
        size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))

    return _beside(docs, "removed_lines", clean)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    docs_by_row, row = _numbered(docs)
    groups = near_duplicates.near_duplicate_groups(docs_by_row, key=row, words=5, percent=80)
    first = groups.filter(F.col(row) == F.col("component_id")).select(row)
    return docs_by_row.join(first, row, "left_semi").dropDuplicates([row]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights.

    Rows that are equal in all columns share their copies.
    """
    docs_by_row, row = _numbered(docs)
    number = unused(docs, "copies")
    copies = mixing.mix_sources(docs_by_row, key=row).filter("copies > 0").groupBy(F.col("id").alias(row)).agg(
        F.sum("copies").cast("int").alias(number))
    chosen = docs_by_row.dropDuplicates([row]).join(copies, row)
    return chosen.withColumn(number, F.explode(F.sequence(F.lit(1), F.col(number)))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; every piece carries its token ids."""
    return packing.pack_documents(docs, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
