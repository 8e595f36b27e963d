"""Clean a folder's documents and pack them for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, in the same columns; the last returns the packed pieces.  ``run`` writes
each stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchspark.llm import stages
from pitchspark.session import materialize
from pitchspark.sources.tables import table_path

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("benchmark_passages", stages.cut_benchmark_passages),
    ("secrets", stages.mask_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
