"""Shards, packed sequences and token rollups: their laws, and exact round trips."""

from __future__ import annotations

import os
import random
import uuid
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from pitchspark.llm.hilbert_shards import hilbert_index, hilbert_shards
from pitchspark.llm.packing import pack_documents, plan_sequences
from pitchspark.llm.token_rollups import TokenRollup, count_tokens
from pitchspark.llm.tokenizer import WordTokenizer
from pitchspark.session import shared_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize(("columns", "bits"), [(2, 4), (3, 3), (1, 5)])
def test_curve_visits_every_cell_in_single_steps(columns, bits):
    cells = np.array([*product(range(1 << bits), repeat=columns)])
    index = hilbert_index(cells, bits)
    assert sorted(index) == [*range(len(cells))]
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


@pytest.mark.parametrize("shards", [4, 100])
def test_shards_are_even_and_gapless(docs, shards):
    slots = defaultdict(list)
    for r in hilbert_shards(docs, ["lang", "source", "doc_id"], "doc_id", shards).collect():
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())


def test_rows_with_one_text_value_share_few_shards(spark):
    # Values that differ only late, and one that shares no prefix with them.
    sources = ["another", None, *(f"https://example.org/archive/{i:03}" for i in range(40))]
    table = [(i, sources[i % len(sources)]) for i in range(4200)]
    shards = defaultdict(set)
    for r in hilbert_shards(spark.createDataFrame(table, "doc_id long, source string"), ["source"], "doc_id", 8).collect():
        shards[r.source].add(r.shard)
    assert max(map(len, shards.values())) <= 2


def test_plan_places_every_length():
    draw = np.random.default_rng(2)
    for _ in range(30):
        capacity = int(draw.integers(4, 300))
        counts = np.bincount(draw.integers(1, capacity + 1, draw.integers(1, 900)), minlength=capacity + 1)
        runs, sequences = plan_sequences(counts, capacity)
        placed, within = np.zeros_like(counts), defaultdict(list)
        for length, low, high, first, per, offset in runs.tolist():
            assert low == placed[length]
            placed[length] = high
            for k in range(high - low):
                within[first + k // per].append((offset + length * (k % per), length))
        assert (placed == counts).all() and sorted(within) == [*range(sequences)]
        for pieces in within.values():
            end = 0
            for at, length in sorted(pieces):
                assert at == end
                end += length
            assert end <= capacity


def test_words_get_the_ids_they_have_in_the_whole_text():
    from tokenizers import Tokenizer

    whole, by_word = Tokenizer.from_file(TOKENIZER), WordTokenizer(TOKENIZER)
    r = random.Random(5)
    texts = ["BELED\u0130YES\u0130. \u0130, ok", *("".join(r.choices("aZ\u0130\u00c9\u00e9\u1e9e\u00df\u0301.,!3 \n", k=30)) for _ in range(3000))]
    for text in texts:
        want = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")
        assert by_word.encode(text.encode()) == want.tobytes(), text


def test_packed_tokens_are_those_of_the_whole_texts(docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {}
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), 256):
            part = np.array(ids[k : k + 256], "<u4")
            want[i, k // 256] = (k, len(part), zlib.crc32(part.tobytes()))
    packed = pack_documents(docs, TOKENIZER, 256).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == want
    assert len(packed) == len(want)
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.05 * sum(ends.values()) / 256 + 1
    assert pack_documents(empty, TOKENIZER).count() == 0


def test_rollup_applies_each_batch_once(spark, docs):
    def changes(*rows):
        return spark.createDataFrame(
            rows, "change_no int, doc_id long, source string, lang string, tokenizer string, tokens long"
        )

    rollup = TokenRollup(spark, f"{shared_dir(spark)}/rollup-{uuid.uuid4().hex}")
    assert rollup.totals().count() == 0
    first = changes((0, 1, "a", "en", "v1", 10), (0, 2, "a", "en", "v1", 5), (0, 3, None, "de", "v1", 7), (0, 3, None, "de", "v1", 7))
    second = changes((1, 1, "b", "en", "v1", 12), (0, 1, "a", "en", "v1", 99), (1, 2, "a", "en", "v1", None), (0, 9, "a", "en", "v1", None))
    assert rollup.commit("1", first) and rollup.commit("2", second)
    assert not rollup.commit("2", second)
    totals = {tuple(r) for r in rollup.totals().collect()}
    assert totals == {("b", "en", "v1", 1, 12), (None, "de", "v1", 1, 7)}
    counted = count_tokens(docs, TOKENIZER)
    assert "text" not in counted.columns and counted.where("doc_id = 11").first().tokens == 0


def test_rows_without_an_id_are_documents_of_their_own(spark):
    schema = "change_no int, doc_id long, source string, lang string, tokenizer string, tokens long"
    rollup = TokenRollup(spark, f"{shared_dir(spark)}/rollup-{uuid.uuid4().hex}")
    rows = [(0, None, "a", "en", "v1", 10), (0, None, "a", "en", "v1", 10), (1, None, "b", "en", "v1", 4), (0, 1, "a", "en", "v1", 1)]
    rollup.commit("1", spark.createDataFrame(rows, schema))
    rollup.commit("2", spark.createDataFrame([(2, None, "a", "en", "v1", 3), (2, None, "a", "en", "v1", None)], schema))
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "v1", 4, 24), ("b", "en", "v1", 1, 4)}
    assert sorted(r.tokens for r in rollup.current().collect()) == [1, 3, 4, 10, 10]
