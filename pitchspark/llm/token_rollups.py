"""Token totals by source, language and tokenizer version, kept current by signed changes.

A store is a folder of committed batches.  A batch holds signed rows: what its
documents counted before, taken away, and what they count now.  Totals are the
sum of all batches' own totals, so a batch costs as much as it has changes.

A batch is written to a new folder first and counts from the moment its commit
row is written.  Repeating a batch that is committed changes nothing, and what
a broken attempt has left is never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitchspark.llm.tokenizer import word_tokenizer

GROUP = ["source", "lang", "tokenizer"]
SIGNED = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch string, folder string"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with the number of ``tokens`` in place of ``text``; a null text has none."""
    where = docs.columns.index("text")
    rest = docs.drop("text", "tokens")
    kept = rest.columns

    def count(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            tokens = [len(tokenizer.encode((t.as_py() or "").encode())) // 4 for t in batch.column(where)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(tokens, pa.int64())], [*kept, "tokens"]
            )

    return docs.mapInArrow(count, StructType([*rest.schema.fields, StructField("tokens", LongType())]))


class TokenRollup:
    """The totals stored under ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _commits(self) -> dict[str, str]:
        try:
            rows = self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits/*").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["batch"]: r["folder"] for r in rows}

    def _read(self, part: str, schema: str) -> DataFrame:
        folders = [f"{self.path}/{f}/{part}" for f in self._commits().values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch of changes once; False if it was committed before.

        ``changes`` has change_no, doc_id, source, lang, tokenizer and tokens: the
        document's count from now on, or null if it is deleted.  Of several
        changes to a document under one tokenizer, the one with the highest
        change_no holds; a null change_no comes first.  Each row without a doc_id
        is a new document of its own, which no later change can reach.
        """
        if batch in self._commits():
            return False
        folder = f"batches/{uuid.uuid4().hex}"
        latest = F.max(F.struct("change_no", "source", "lang", "tokens"))
        own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
        now = changes.withColumn("own_key", own).groupBy("doc_id", "tokenizer", "own_key").agg(latest.alias("now"))
        now.write.parquet(f"{self.path}/{folder}/changes")
        now = self.spark.read.parquet(f"{self.path}/{folder}/changes")
        before = (
            self._read("signed", SIGNED)
            .join(now.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi")
            .groupBy("doc_id", *GROUP)
            .agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens"))
            .where("documents != 0")
        )
        after = now.where("now.tokens IS NOT NULL").select(
            "doc_id", "now.source", "now.lang", "tokenizer", F.lit(1).cast("long").alias("documents"), "now.tokens"
        )
        before.unionByName(after).write.parquet(f"{self.path}/{folder}/signed")
        signed = self.spark.read.schema(SIGNED).parquet(f"{self.path}/{folder}/signed")
        _sums(signed).write.parquet(f"{self.path}/{folder}/totals")
        # A commit folder that exists already makes this write fail.
        name = uuid.uuid5(uuid.NAMESPACE_URL, batch).hex
        commit = self.spark.createDataFrame([(batch, folder)], COMMITS)
        commit.coalesce(1).write.parquet(f"{self.path}/commits/{name}")
        return True

    def current(self) -> DataFrame:
        """doc_id, source, lang, tokenizer and tokens of every document that is there now."""
        signed = self._read("signed", SIGNED)
        # Rows without a doc_id are never taken away, so each is a document.
        own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
        rows = signed.withColumn("own_key", own).groupBy("doc_id", *GROUP, "own_key")
        sums = rows.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0").drop("documents", "own_key")

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens of what is there now; empty groups are left out."""
        return _sums(self._read("totals", TOTALS)).where("documents != 0")


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
