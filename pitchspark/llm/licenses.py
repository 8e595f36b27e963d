"""Find the licence of every file of a tree.

A licence notice is a stretch of words whose sparse TF-IDF vector is close to
that of a template: a full licence text, a standard file header or a one-line
notice.  An SPDX tag states the licence itself.  A file has the licence of its
own notice, or else that of the nearest directory above it that holds a licence
file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchspark.session import materialize

# Short notices and file headers of common licences, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    ],
    "MIT": ["Released under the MIT License"],
    "MPL-2.0": [
        "This file is subject to the terms of the Mozilla Public License, version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
}
GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
GNU_NOTICES = (
    "This work is licensed under the GNU {0} Public License, version {1}",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public
    License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any
    later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License
    for more details. You should have received a copy of the GNU {0} Public License along with this program. If not,
    see <https://www.gnu.org/licenses/>.""",
)
FULL_TEXTS = "Apache-2.0 BSD-2-Clause BSD-3-Clause CC-BY-SA-4.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0".split()
LEAST_COSINE = 0.8
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.(txt|md))?$"

_WORD = re.compile(rb"[a-z0-9]+(?:[-.][a-z0-9]+)*")
_ID = r"\(*[\w.+-]*[\w+]\)*"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")
# A task hands on its word counts when it holds this many words.
_HELD_WORDS = 1 << 18


def standard_notices() -> dict[str, list[str]]:
    """Short notices, file headers and full texts of common licences, by SPDX identifier."""
    notices = {name: [*texts] for name, texts in NOTICES.items()}
    for name, (kind, version) in GNU.items():
        notices[name] = [n.format(kind, version) for n in GNU_NOTICES]
    folder = resources.files("pitchspark.llm") / "licence_texts"
    full = {name: (folder / f"{name}.txt").read_text("utf-8") for name in FULL_TEXTS}
    # These differ from the text at hand in their name and a few passages, so the
    # name put in is enough to make each the closest to its own licence.
    full["AGPL-3.0"] = re.sub("(?i)(GNU) (General)", r"\1 Affero \2", full["GPL-3.0"])
    for terms in ("", "-NonCommercial", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives"):
        code = terms.replace("-NonCommercial", "-NC").replace("-NoDerivatives", "-ND").replace("-ShareAlike", "-SA")
        full[f"CC-BY{code}-4.0"] = re.sub("(?i)(?<=Attribution)-ShareAlike", terms, full["CC-BY-SA-4.0"])
    for name, text in full.items():
        notices.setdefault(name, []).append(text)
    return notices


def _words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").lower().encode())


def stated_licence(text: str | None) -> str | None:
    """The licence expression of a text's first SPDX tag, with the GNU licences' names without -only or -or-later."""
    tag = _TAG.search(text or "")
    if not tag:
        return None
    stated = re.sub(r"-(only|or-later)\b", "", tag[1])
    return stated if stated.count("(") == stated.count(")") else stated.strip("()")


def word_counts(files: DataFrame) -> DataFrame:
    """(word, n): in how many files each word stands; the empty word counts the files."""

    def rows(seen):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"]
        )

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update({b"", *_words(text.as_py())})
                if len(seen) > _HELD_WORDS:
                    yield rows(seen)
                    seen = Counter()
        yield rows(seen)

    return files.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _inverse_frequency(total: int, n: int) -> float:
    return math.log((total + 1) / (n + 1)) + 1


class NoticeMatcher:
    """Compares stretches of a text with templates by the cosine of their TF-IDF vectors.

    ``weights`` has the words of all templates; any other word that it lacks
    weighs ``other``.
    """

    def __init__(self, notices: dict[str, list[str]], weights: dict[bytes, float], other: float, least: float):
        self.least, self.other, self.weights = least, other, weights
        templates = [(name, Counter(_words(text))) for name, texts in notices.items() for text in texts]
        self.names = [name for name, _ in templates]
        self.sizes = [words.total() for _, words in templates]
        self.number = {w: i for i, w in enumerate(sorted({w for _, words in templates for w in words}))}
        # Templates as unit vectors, one in each column.
        self.vectors = np.zeros((len(self.number), len(templates)))
        for k, (_, words) in enumerate(templates):
            for w, n in words.items():
                self.vectors[self.number[w], k] = n * weights[w]
        self.vectors /= np.sqrt((self.vectors**2).sum(axis=0))
        self.squares = self.vectors**2

    def near(self, words: list[bytes]):
        """(template, cosines) of the templates that a text may hold; a cosine for the stretch from each word on."""
        number = self.number
        known = [number[w] for w in number.keys() & set(words)]
        # No stretch is closer than the template's own part in the text's words.
        possible = np.flatnonzero(self.squares[known].sum(axis=0) >= self.least**2 - 1e-9)
        if not len(possible):
            return
        ids: dict[bytes, int] = {}
        at = np.array([ids.setdefault(w, len(ids)) for w in words])
        weight = np.array([self.weights.get(w, self.other) for w in ids])
        row = np.array([number.get(w, -1) for w in ids])
        for k in possible:
            shared = np.where(row >= 0, self.vectors[row, k], 0.0) * weight
            yield k, _stretch_cosines(at, weight[at], shared[at], self.sizes[k])

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence that the text states, or that of the closest template, and the cosine; the first of equals."""
        if stated := stated_licence(text):
            return stated, 1.0
        found: tuple[str | None, float] = (None, 0.0)
        for k, cosines in self.near(_words(text)):
            cosine = float(cosines.max())
            if cosine >= self.least and cosine > found[1]:
                found = (self.names[k], cosine)
        return found

    def strange_words(self, text: str | None) -> set[bytes]:
        """The words of no template that stand in stretches close to one."""
        words = _words(text)
        strange: set[bytes] = set()
        for k, cosines in self.near(words):
            starts = np.flatnonzero(cosines >= self.least)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, np.minimum(starts + self.sizes[k], len(words)), -1)
            strange.update(words[i] for i in np.flatnonzero(np.cumsum(change[:-1])))
        return strange - self.number.keys()


def _stretch_cosines(ids: np.ndarray, weight: np.ndarray, shared: np.ndarray, size: int) -> np.ndarray:
    """Cosine with a unit vector of the ``size`` words from each word on, or as many as are left.

    ``weight`` and ``shared`` are each word's weight, and its share of the product.
    """
    n = len(ids)
    place = np.arange(n)
    ends = np.minimum(place + size, n)
    product = np.append(0.0, np.cumsum(shared))
    order = np.argsort(ids, kind="stable")
    keys = ids[order] * n + order

    def earlier(places):
        """How many of the same word, in a fixed order of words, stand before ``places``."""
        return np.searchsorted(keys, ids * n + places)

    # A word that is there c times adds c * c squares: 2c + 1 more with the next one.
    own = earlier(place)
    gain = (2 * (own - earlier(np.maximum(place - size + 1, 0))) + 1) * weight**2
    loss = (2 * (earlier(ends) - own) - 1) * weight**2
    squares = np.append(0.0, np.cumsum(gain))[ends] - np.append(0.0, np.cumsum(loss))[:n]
    cosines = (product[ends] - product[:n]) / np.sqrt(np.maximum(squares, 1.0))
    return np.minimum(np.round(cosines, 9), 1.0)


def fit_matcher(files: DataFrame, notices: dict[str, list[str]], least: float) -> NoticeMatcher:
    """A matcher with the inverse document frequencies, over all files, of the words that it meets."""
    counts = materialize(word_counts(files), "word-counts")
    total = next((r["n"] for r in counts.where(F.length("word") == 0).collect()), 0)

    def weigh(words: DataFrame) -> dict[bytes, float]:
        return {bytes(r["word"]): _inverse_frequency(total, r["n"]) for r in counts.join(words, "word").collect()}

    known = {w for texts in notices.values() for text in texts for w in _words(text)}
    weights = dict.fromkeys(known, _inverse_frequency(total, 0))
    weights |= weigh(files.sparkSession.createDataFrame([(bytearray(w),) for w in known], "word binary"))
    # No word weighs less than 1, so with that weight no close stretch is missed.
    widest = NoticeMatcher(notices, weights, 1.0, least)

    def strange(batches):
        for batch in batches:
            words = set().union(*(widest.strange_words(t.as_py()) for t in batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary())], ["word"])

    # Words of a single file all weigh the same and needn't be listed.
    met = files.select("text").mapInArrow(strange, "word binary").distinct()
    counts = counts.where("n > 1")
    return NoticeMatcher(notices, weights | weigh(met), _inverse_frequency(total, 1), least)


def own_licences(files: DataFrame, notices: dict[str, list[str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """``files`` with notice and cosine in place of text; notice is null where no template is close."""
    matcher = fit_matcher(files, notices or standard_notices(), least)
    where = files.columns.index("text")
    rest = files.drop("text", "notice", "cosine")
    kept = rest.columns
    schema = StructType([*rest.schema.fields, *StructType.fromDDL("notice string, cosine double").fields])

    def match(batches):
        for batch in batches:
            best = [matcher.best(t) for t in batch.column(where).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())],
                [*kept, "notice", "cosine"],
            )

    return files.mapInArrow(match, schema)


def file_licences(files: DataFrame, notices: dict[str, list[str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """``files`` (path, text, ...) with licence, cosine and licence_from in place of text.

    licence_from is the file itself, or the licence file in the nearest
    directory at or above it; both are null where there is none.  Of several
    licence files in a directory, the first by path holds.  A null path has no
    directory, a null text no notice.  Columns of ``files`` named like an added or
    inner one are dropped.
    """
    files = files.drop("licence", "licence_from", "folder", "root")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    # Read three times below, so it is written once.
    own = materialize(own_licences(files, notices, least).withColumn("folder", folder), "notices")
    name = F.element_at(F.split("path", "/"), -1)
    roots = (
        own.where(F.col("notice").isNotNull() & name.rlike(LICENCE_FILE))
        .groupBy("folder")
        .agg(F.min(F.struct("path", "notice")).alias("root"))
    )
    steps = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above"))
    )
    nearest = (
        own.select("folder")
        .distinct()
        .select("folder", F.inline(above))
        .join(roots.withColumnRenamed("folder", "above"), "above")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "root")).alias("nearest"))
        .select("folder", "nearest.root")
    )
    return own.join(nearest, "folder", "left").select(
        *[c for c in files.columns if c not in ("text", "notice", "cosine")],
        F.coalesce("notice", "root.notice").alias("licence"),
        "cosine",
        F.when(F.col("notice").isNotNull(), F.col("path")).otherwise(F.col("root.path")).alias("licence_from"),
    )
