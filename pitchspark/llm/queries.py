"""The operators over a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.llm import (
    contamination,
    embedding_links,
    hilbert_shards,
    packing,
    quality_network,
    quality_rules,
    repeated_spans,
    secrets,
    simhash,
)
from pitchspark.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of equal count, near each other in language, source and length."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(data) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return hilbert_shards.hilbert_shards(docs, ["lang", "source", "size"], "doc_id", 24).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the words of 35-word windows that occur more than once."""
    docs = _table(spark, tables_dir, "documents")
    return repeated_spans.remove_repeats(docs, 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in 10-word passages of benchmark items."""
    found = contamination.find_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 10
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the group of near copies they are in."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), 3, 2)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenised documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file(), 2048)


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules find in each document, and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_rules.fit(docs, _table(spark, tables_dir, "labels"))
    return quality_rules.judge(docs, model).drop("text")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, tables_dir, "documents")
    network = quality_network.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return quality_network.score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: known forms by kind, and all spans with those the models add."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_ratios(secrets.labelled_strings(docs)))

    def text_of(spans):
        one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(one, ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select(
        "doc_id",
        *[number(k) for k in secrets.PATTERNS],
        F.sha2(text_of(known), 256).alias("base_sha256"),
        text_of(F.col("spans")).alias("spans"),
    )


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with the number of near copies of the same label, and the group of these they are in."""
    return embedding_links.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), 0.98)
