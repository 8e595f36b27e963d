"""Remove word passages that occur more than once in a corpus.

In the corpus's de Bruijn graph an edge is a window of ``length`` consecutive
words.  Edges that follow each other and share their smallest k-mer (the
anchor) are compacted into one path before anything is shuffled, which leaves
about one row per fifteen words.  Equal edges have equal anchors, so a join on
the anchor tells how a path repeats:

* its anchor occurs nowhere else: no edge of it repeats;
* all paths with its anchor are alike: all its edges repeat;
* paths branch: the edges of one path of each kind are read from the text at
  its coordinates and counted.

Repeated edges are taken back to every place their path occurs at, and the
words that they cover are removed there.

Anchors and the spans compared within an anchor are hashed in two independent
ways, so spans count as equal only if both hashes of their words agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.words import span_hashes, text_blocks, word_checks, word_hashes, word_spans
from pitchspark.session import materialize

# Words in an anchor.
ANCHOR_WORDS = 8

PATH = "row_key long, anchor long, path long, start int, edges int, loops boolean"


def _least_of_both(a, b):
    (low_a, twice_a), (low_b, twice_b) = a, b
    twice = np.where(low_a < low_b, twice_a, twice_b) | (low_a == low_b)
    return np.minimum(low_a, low_b), twice


def _sliding_min(x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of each ``width`` consecutive values, and whether it is there twice."""
    n = len(x) - width + 1
    spans, size = (x, np.zeros(len(x), bool)), 1
    out, done = None, 0
    while size <= width:
        if width & size:
            part = tuple(s[done : done + n] for s in spans)
            out = part if out is None else _least_of_both(out, part)
            done += size
        spans = _least_of_both([s[:-size] for s in spans], [s[size:] for s in spans])
        size *= 2
    return out


def _hash_words(block):
    starts, ends, bounds = word_spans(block)
    return word_hashes(block, starts, ends), word_checks(block, starts, ends), bounds


def _paths(length: int):
    anchor_words = min(ANCHOR_WORDS, length)

    def paths(batches):
        for batch in batches:
            row_keys = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                words, checks, bounds = _hash_words(block)
                n = len(words) - length + 1
                if n < 1:
                    continue
                at = np.arange(len(words) - anchor_words + 1)
                anchors, twice = _sliding_min(
                    span_hashes(words, at, at + anchor_words), length - anchor_words + 1
                )
                doc = np.repeat(np.arange(len(block)), np.diff(bounds))
                edges = np.flatnonzero(doc[:n] == doc[length - 1 :])
                if not len(edges):
                    continue
                new = np.ones(len(edges), bool)
                new[1:] = (np.diff(edges) > 1) | (np.diff(doc[edges]) > 0)
                new[1:] |= anchors[edges[1:]] != anchors[edges[:-1]]
                first = np.flatnonzero(new)
                count = np.diff(np.append(first, len(edges)))
                start = edges[first]
                end = start + count + length - 1
                # Sums over k-mers, since a long path of few different words may collide in one over words.
                kmers = span_hashes(checks, at, at + anchor_words)
                whole = span_hashes(kmers, start, end - anchor_words + 1)
                row = doc[start]
                # Only a path that holds its anchor twice can repeat within itself.
                loops = np.logical_or.reduceat(twice[edges], first)
                loops |= count > length - anchor_words + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row_keys[block.first_row + row], pa.int64()),
                        pa.array(anchors[start].view(np.int64)),
                        pa.array(whole.view(np.int64)),
                        pa.array((start - bounds[row]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(loops),
                    ],
                    ["row_key", "anchor", "path", "start", "edges", "loops"],
                )

    return paths


EDGES = "anchor long, path long, edge long, places array<int>, uses long"


def _edges(length: int):
    """The different edges of the paths listed with each text, each with its places in the path."""

    def edges(batches):
        for batch in batches:
            listed = batch.column(1)
            for block in text_blocks(batch.column(0)):
                _, checks, bounds = _hash_words(block)
                paths, starts, sizes = [], [], []
                for row in range(len(block)):
                    for p in listed[block.first_row + row].as_py():
                        paths.append(p)
                        starts.append(bounds[row] + p["start"])
                        sizes.append(p["edges"])
                if not paths:
                    continue
                path = np.repeat(np.arange(len(paths)), sizes)
                place = np.arange(len(path)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = np.array(starts)[path] + place
                edge = span_hashes(checks, at, at + length)
                order = np.lexsort((edge, path))
                path, edge = path[order], edge[order]
                new = np.ones(len(path), bool)
                new[1:] = (np.diff(path) > 0) | (edge[1:] != edge[:-1])
                first = np.flatnonzero(new)
                bounds_of_places = np.append(first, len(path))
                known = {
                    k: np.array([p[k] for p in paths], np.int64)[path[first]]
                    for k in ("anchor", "path", "uses")
                }
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(known["anchor"]),
                        pa.array(known["path"]),
                        pa.array(edge[first].view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(bounds_of_places.astype(np.int32)), pa.array(place[order].astype(np.int32))
                        ),
                        pa.array(known["uses"] * np.diff(bounds_of_places)),
                    ],
                    ["anchor", "path", "edge", "places", "uses"],
                )

    return edges


def _remover(length: int):
    def remove(batches):
        for batch in batches:
            n_words, n_removed, kept_texts = [], [], []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if runs.is_valid:
                    starts = runs.values.field("start").to_numpy()
                    ends = np.minimum(starts + runs.values.field("edges").to_numpy() + length - 1, len(words))
                    np.add.at(gone, np.minimum(starts, len(words)), 1)
                    np.add.at(gone, ends, -1)
                    keep = np.cumsum(gone[:-1]) == 0
                    kept = [words[i] for i in np.flatnonzero(keep)]
                else:
                    kept = words
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                kept_texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return remove


def _repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """(row_key, start, edges): runs of edges that also occur elsewhere."""
    paths = docs.mapInArrow(_paths(length), PATH)
    anchors = (
        paths.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            F.min("path").alias("low"),
            F.max("path").alias("high"),
            F.max("loops").alias("loops"),
        )
        .where((F.col("n") > 1) | F.col("loops"))
        .select("anchor", F.expr("low = high and not loops").alias("alike"))
    )
    shared = materialize(paths.drop("loops").join(anchors, "anchor"), "shared-paths")
    path, edge = ["anchor", "path"], ["anchor", "edge"]
    branching = shared.where(~F.col("alike"))
    samples = (
        branching.groupBy(*path)
        .agg(F.count("*").alias("uses"), F.min(F.struct("row_key", "start", "edges")).alias("at"))
        .groupBy("at.row_key")
        .agg(F.collect_list(F.struct(*path, "uses", "at.start", "at.edges")).alias("paths"))
    )
    edges = materialize(
        docs.join(samples, "row_key")
        .select("text", "paths")
        .mapInArrow(_edges(length), EDGES),
        "edges",
    )
    repeated = edges.groupBy(*edge).agg(F.sum("uses").alias("n")).where("n > 1").select(*edge)
    places = edges.join(repeated, edge).groupBy(*path).agg(F.flatten(F.collect_list("places")).alias("places"))
    return shared.where("alike").select("row_key", "start", "edges").unionByName(
        branching.join(places, path).select(
            "row_key", F.explode(F.transform("places", lambda p: F.col("start") + p)).alias("start"), F.lit(1).alias("edges")
        )
    )


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, and kept_text (its kept words, spaced).

    A word goes when a window of ``length`` words covers it whose words also
    start anywhere else, in the same document or another; windows are judged on
    the texts as given.  A null text has no words.  Rows that repeat whole are
    copies like any other, and rows without a doc_id, or with the same one, are
    documents of their own.
    """
    # The keys are written with the rows, since another run could give others.
    docs = materialize(
        docs.select(F.monotonically_increasing_id().alias("row_key"), F.col("doc_id").cast("long"), "text"),
        "keyed-documents",
    )
    runs = (
        _repeated_runs(docs.select("row_key", "text"), length)
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("start", "edges")).alias("runs"))
    )
    return docs.join(runs, "row_key", "left").mapInArrow(
        _remover(length), "doc_id long, n_words long, n_removed long, kept_text string"
    )
