"""Stages that clean a table of documents: (spark, docs, tables_dir) -> DataFrame.

Each works on all documents it is given and, but for the last, returns those it
keeps in the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.llm import contamination, packing, quality_rules, secrets, simhash
from pitchspark.llm.queries import tokenizer_file
from pitchspark.session import materialize
from pitchspark.sources.tables import table_path


def _set_aside(docs: DataFrame) -> DataFrame:
    """(row, text): all columns but the text as one, so that operators can't overwrite them."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")


def _put_back(kept: DataFrame, columns: list[str]) -> DataFrame:
    return kept.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality_rules.fit(docs.select("doc_id", "text"), labels)
    return _put_back(quality_rules.judge(_set_aside(docs), model).where("kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id; rows without one come last.

    Rows that share a doc_id are copies only if their texts are.
    """
    # The keys are written with the rows, since another run could give others.
    keyed = materialize(_set_aside(docs).withColumn("copy_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(keyed.select(F.col("copy_key").alias("doc_id"), "text"), 3, 2)
    first = (
        groups.select(F.col("doc_id").alias("copy_key"), "component_id")
        .join(keyed.select("copy_key", "row.doc_id"), "copy_key")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "copy_key"))["copy_key"].alias("copy_key"))
    )
    return _put_back(keyed.join(first, "copy_key", "left_semi"), docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return contamination.cut_passages(docs, items, 10)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    ratios = secrets.fit_ratios(secrets.labelled_strings(docs.select("doc_id", "text")))
    return _put_back(secrets.mask_secrets(_set_aside(docs), ratios), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file(), 2048)
