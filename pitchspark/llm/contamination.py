"""Find and cut passages of benchmark items in documents.

The items' words go into one generalised suffix automaton.  A document's words
are streamed through it once, which gives at each word the longest run of words
that ends there and also stands in some item.  Runs of at least ``window``
words are passages; an item with fewer words counts when it stands there whole.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pitchspark.session import materialize

# One automaton is built from at most about this many bytes of items, and sent to
# the tasks; more items are searched in several passes.
ITEM_BYTES = 32 << 20

# Words are runs of a-z, 0-9 and non-ASCII characters, after A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# The column that carries passages from one automaton to the next.
_PASSAGES = "passages_so_far"
HITS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def item_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class PassageAutomaton:
    """Generalised suffix automaton of word lists, with the items of each passage."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        # The state whose longest-suffix class holds the run's last ``window`` words.
        by_length = sorted(range(len(self.next)), key=self.length.__getitem__)
        self.window_state = [0] * len(self.next)
        for s in by_length[1:]:
            up = self.link[s]
            self.window_state[s] = self.window_state[up] if self.length[up] >= window else s
        self.items: dict[int, set[str]] = {}
        whole: dict[int, dict[int, set[str]]] = {}
        for item, words in items:
            state = 0
            for n, w in enumerate(words, 1):
                state = self.next[state][w]
                if n >= window:
                    self.items.setdefault(self.window_state[state], set()).add(item)
            if 0 < len(words) < window:
                whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        # Short items that end where a run ends: those of the state and of its suffixes.
        self.whole: dict[int, list[tuple[int, set[str]]]] = {}
        for s in by_length[1:]:
            own = sorted(whole.get(s, {}).items())
            if found := self.whole.get(self.link[s], []) + own:
                self.whole[s] = found

    def _extend(self, last: int, word: bytes) -> int:
        nxt, link, length = self.next, self.link, self.length
        known = nxt[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, known, word)
        new = self._state({}, 0, length[last] + 1)
        p = last
        while p != -1 and word not in nxt[p]:
            nxt[p][word] = new
            p = link[p]
        if p != -1:
            q = nxt[p][word]
            link[new] = q if length[q] == length[p] + 1 else self._split(p, q, word)
        return new

    def _state(self, edges: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, q: int, word: bytes) -> int:
        clone = self._state(dict(self.next[q]), self.link[q], self.length[p] + 1)
        self.link[q] = clone
        while p != -1 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans of the passages, merged and in order, and the items they are from."""
        nxt, link, length = self.next, self.link, self.length
        window, whole = self.window, self.whole
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = run = 0
        edges = root = nxt[0]
        for end, w in enumerate(words, 1):
            to = edges.get(w)
            if to is None:
                if edges is root:
                    continue
                while to is None and state:
                    state = link[state]
                    to = nxt[state].get(w)
                run = length[state]
                if to is None:
                    edges = root
                    continue
            state, run = to, run + 1
            edges = nxt[state]
            if run >= window:
                add_span(spans, end - run, end)
                items |= self.items[self.window_state[state]]
            if state in whole:
                for n, found in whole[state]:
                    if n <= run:
                        add_span(spans, end - n, end)
                        items |= found
        return spans, items


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span that ends last, joined with those that it meets."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _automata(items: DataFrame, window: int):
    """One automaton for each part of the items, as broadcast variables."""
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // ITEM_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for k in range(parts):
        rows = (items.where(part == k) if parts > 1 else items).collect()
        automaton = PassageAutomaton([(r.item_id or "", item_words(r.text)) for r in rows], window)
        yield items.sparkSession.sparkContext.broadcast(automaton)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, word spans of the passages, ids of their items.

    Spans are [start, end) in words, in order, apart from each other.  A null
    text has no words; an item without an id goes by the empty id.
    """
    found = docs.select("doc_id", "text", F.expr("array()").cast("array<struct<start:int,end:int>>").alias("spans"), F.expr("array()").cast("array<string>").alias("items"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, {HITS}"
    automata = list(_automata(items, window))
    for k, automaton in enumerate(automata):
        found = found.select("doc_id", "text", "spans", "items").mapInArrow(_searcher(automaton), schema)
        if k + 1 < len(automata):
            found = materialize(found, "passages")
    return found.drop("text")


def _searcher(automaton):
    def search(batches):
        a = automaton.value
        for b in batches:
            n_words, spans, items = [], [], []
            for text, old_spans, old_items in zip(b["text"], b["spans"].to_pylist(), b["items"].to_pylist(), strict=True):
                words = item_words(text.as_py())
                new_spans, new_items = a.search(words)
                if old_spans:
                    new_spans = merge_spans(new_spans + [(s["start"], s["end"]) for s in old_spans])
                n_words.append(len(words))
                spans.append([{"start": s, "end": e} for s, e in new_spans])
                items.append(sorted(new_items.union(old_items)))
            yield pa.RecordBatch.from_arrays(
                [
                    b["doc_id"],
                    b["text"],
                    pa.array(n_words, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(items, pa.list_(pa.string())),
                ],
                ["doc_id", "text", "n_words", "spans", "items"],
            )

    return search


def cut_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    A passage is cut from its first word to its last.  A document with more than
    ``max_coverage`` of its words in passages goes altogether.  Other texts stay
    as they are, null and empty ones too.
    """
    where = docs.columns.index("text")
    schema = docs.schema
    automata = list(_automata(items, window))
    # Passages of all parts are found in the whole texts before anything is cut.
    for automaton in automata[:-1]:
        marked = StructType([*schema.fields, StructField(_PASSAGES, ArrayType(ArrayType(LongType())))])
        docs = materialize(docs.mapInArrow(_marker(automaton, where, len(schema)), marked), "passages")
    last = automata[-1]

    def cut(batches):
        for b in batches:
            texts, keep = [], []
            for text, words, spans in _all_passages(b, last.value, where, len(schema)):
                keep.append(sum(e - s for s, e in spans) <= max_coverage * len(words))
                texts.append(_without(text, spans) if spans else text)
            columns = b.columns[: len(schema)]
            columns[where] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.names).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(cut, schema)


def _all_passages(batch: pa.RecordBatch, automaton: PassageAutomaton, where: int, marks: int):
    """(text, words, spans) of each row; the spans found before are in column ``marks``, if there is one."""
    texts = batch.column(where).to_pylist()
    earlier = batch.column(marks).to_pylist() if batch.num_columns > marks else [[]] * len(texts)
    for text, old in zip(texts, earlier, strict=True):
        words = item_words(text)
        spans, _ = automaton.search(words)
        yield text, words, merge_spans([*spans, *map(tuple, old)]) if old else spans


def _marker(automaton, where: int, marks: int):
    def mark(batches):
        for b in batches:
            spans = [s for _, _, s in _all_passages(b, automaton.value, where, marks)]
            column = pa.array([[list(s) for s in row] for row in spans], pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([*b.columns[:marks], column], [*b.schema.names[:marks], _PASSAGES])

    return mark


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    data = text.encode()
    at = [m.span() for m in _WORD.finditer(data)]
    kept, done = [], 0
    for start, end in spans:
        kept.append(data[done : at[start][0]])
        done = at[end - 1][1]
    return b"".join([*kept, data[done:]]).decode()
