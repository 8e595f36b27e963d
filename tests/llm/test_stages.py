"""Stages keep the columns of the documents they keep, whatever these are named."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchspark.llm import stages

# Named like columns that the operators behind the stages add or use.
TAKEN = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept",
    "copy_key", "component_id", "fingerprint", "first", "last", "spans", "random_strings", "items", "row", "value",
)


@pytest.fixture(scope="module")
def tables(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    good = F.when(F.length("text") > 60, 1).otherwise(0)
    docs.select("doc_id", good.alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    docs.where("doc_id = 5").select(F.lit("a").alias("item_id"), "text").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(
    "stage", [stages.keep_good_quality, stages.keep_one_of_each_group, stages.cut_benchmark_passages, stages.mask_secrets]
)
def test_stages_keep_all_columns(spark, docs, tables, stage):
    named = docs.select("doc_id", *[F.concat(F.lit(c), "doc_id").alias(c) for c in TAKEN], "text", "lang")
    kept = stage(spark, named, tables)
    assert kept.columns == named.columns
    rows = kept.collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in TAKEN)
    plain = stage(spark, docs.select("doc_id", "text"), tables).collect()
    assert {(r.doc_id, r.text) for r in rows} == {tuple(r) for r in plain}
