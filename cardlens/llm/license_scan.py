"""Licence notices in documents, found by a trained paragraph classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import hashing
from cardlens.session import ship_package

#: Licence families and usual wordings of their notices.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0", "This project is distributed under the terms of the Apache License 2.0",
               "you may not use this file except in compliance with the Apache License"],
    "MIT": ["Released under the MIT License", "This software is available under the terms of the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GPL v2 or later",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1", "Distributed under the LGPL v3"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the MPL 2.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["Dedicated to the public domain under CC0 1.0", "To the extent possible under law, the author has waived all copyright"],
    "ISC": ["Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose"],
    "EPL": ["Licensed under the Eclipse Public License, version 2.0",
            "made available under the terms of the Eclipse Public License v. 2.0"],
    "Unlicense": ["Released under the Unlicense", "This is free and unencumbered software released into the public domain"],
}
#: Usual headings and SPDX identifiers of the same families.
HEADINGS = {
    "Apache": "Apache License", "MIT": "MIT License", "BSD": "BSD 3-Clause License", "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License", "MPL": "Mozilla Public License", "ISC": "ISC License", "EPL": "Eclipse Public License",
}
IDENTIFIERS = {
    "Apache": "Apache-2.0", "MIT": "MIT", "BSD": "BSD-3-Clause", "GPL": "GPL-3.0-or-later", "LGPL": "LGPL-2.1-or-later",
    "MPL": "MPL-2.0", "CC-BY": "CC-BY-4.0", "CC-BY-SA": "CC-BY-SA-4.0", "CC-BY-NC": "CC-BY-NC-4.0", "CC0": "CC0-1.0", "ISC": "ISC",
    "EPL": "EPL-2.0", "Unlicense": "Unlicense",
}
#: Notices of licences outside these families; ``*`` stands for the licence's name.
UNKNOWN = "unknown"
UNNAMED = ["Licensed under the * License", "Released under the terms of the * License", "Distributed under the * License",
           "SPDX-License-Identifier: *"]
WORDINGS = {name: [*notices, *([HEADINGS[name]] if name in HEADINGS else []), f"SPDX-License-Identifier: {IDENTIFIERS[name]}"]
            for name, notices in NOTICES.items()} | {UNKNOWN: UNNAMED}
FAMILIES = list(WORDINGS)
_ROWS = 1 << 16


def _ngrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Word 1- to 3-grams of every paragraph (a line) of runs of whole texts.

    Yields the number of texts, the text of each paragraph that has words, where its n-grams begin, and their
    embedding rows and hashes.
    """
    for low, high, data, offsets in hashing.text_blocks(column):
        breaks = np.flatnonzero(data == 10) + 1
        cuts = hashing.distinct(np.concatenate([offsets, breaks]))
        words, line = hashing.word_hashes(data, cuts, hashing.ALPHANUMERIC)
        if not len(words):
            yield high - low, line, line, line, words
            continue
        grams, lines = [words], [line]
        for n in (2, 3):
            if len(words) >= n:
                same = line[n - 1:] == line[:1 - n]
                joined = hashing.join_hashes([words[i:len(words) - n + 1 + i] for i in range(n)])
                grams.append(joined[same])
                lines.append(line[n - 1:][same])
        grams, lines = np.concatenate(grams), np.concatenate(lines)
        order = np.argsort(lines, kind="stable")
        grams, lines = grams[order], lines[order]
        firsts = np.flatnonzero(np.diff(lines, prepend=-1))
        owner = np.searchsorted(offsets, cuts[lines[firsts]], "right") - 1
        yield high - low, owner, firsts, (grams % np.uint64(_ROWS)).astype(np.int64), grams


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class LicenseClassifier:
    """Multinomial logistic regression over word n-grams; the last class is text without a licence."""

    def __init__(self, weights: np.ndarray, bias: np.ndarray, heat: float):
        self.weights, self.bias, self.heat = weights.astype(np.float32), bias, heat
        self.templates = [np.unique(np.concatenate([g for *_, g in _ngrams(pa.array([n.replace("*", "\n")]))])) for ns in WORDINGS.values() for n in ns]
        self.family = np.array([i for i, ns in enumerate(WORDINGS.values()) for _ in ns])

    def probabilities(self, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        counts = np.diff(np.append(firsts, len(rows)))[:, None]
        return _softmax((np.add.reduceat(self.weights[rows], firsts, axis=0) / np.sqrt(counts) + self.bias) / self.heat)

    def confirmed(self, family: int, grams: np.ndarray, share: float) -> bool:
        """Whether the paragraph has most of the n-grams of one of the family's notices, and more than of any other's.

        Notices of unknown licences say little besides the name, so all of their n-grams must be there.
        """
        found = np.array([np.isin(t, grams).mean() for t in self.templates])
        known = self.family != len(FAMILIES) - 1
        return bool(found[self.family == family].max() >= (max(share, found[known].max()) if family < len(FAMILIES) - 1 else 1))

    def scan(self, column: pa.Array, share: float = 0.6) -> Iterator[list[tuple[str, float]]]:
        """The confirmed notices of each text: family and probability."""
        for n, owner, firsts, rows, grams in _ngrams(column):
            found: list[list[tuple[str, float]]] = [[] for _ in range(n)]
            if len(firsts):
                chance = self.probabilities(rows, firsts)
                ends = np.append(firsts[1:], len(rows))
                best = chance[:, :-1].argmax(axis=1)
                for i in np.flatnonzero(chance.max(axis=1) == chance[np.arange(len(best)), best]):
                    own = grams[firsts[i]:ends[i]]
                    if chance[i, best[i]] >= 0.5 and self.confirmed(best[i], own, share):
                        found[owner[i]].append((FAMILIES[best[i]], float(chance[i, best[i]])))
                    elif self.confirmed(len(FAMILIES) - 1, own, share):
                        found[owner[i]].append((UNKNOWN, float(1 - chance[i, -1])))
            yield from found


def train_license_classifier(plain: list[str], variants: int = 60, steps: int = 300, seed: int = 2) -> LicenseClassifier:
    """Fit on altered copies of the notices and, as text without a licence, on ``plain`` paragraphs and shuffled notices.

    A quarter of the examples is held back to calibrate the probabilities, on which the choice of "no licence" rests.
    """
    rng = np.random.default_rng(seed)
    other = [w for p in plain for w in p.split()[:50]] or ["text"]
    texts, labels = [], []
    for k, notices in enumerate(WORDINGS.values()):
        for notice in notices:
            whole = k == len(FAMILIES) - 1 or notice in NOTICES[FAMILIES[k]]
            for _ in range(variants if whole else variants // 4):  # headings and identifiers vary little
                words = notice.replace("*", " ".join(rng.choice(other, rng.integers(1, 4)))).split()
                kept = [w for w in words if rng.random() > 0.06]
                around = [str(w) for w in rng.choice(other, rng.integers(0, 8))]
                texts.append(" ".join(around[:4] + kept + around[4:]))
                labels.append(k)
                if notice in NOTICES.get(FAMILIES[k], ()):  # shorter wordings stay much the same when shuffled
                    texts.append(" ".join(rng.permutation(words)))
                    labels.append(len(FAMILIES))
    texts += plain
    labels += [len(FAMILIES)] * len(plain)
    blocks = [(f, r) for _, _, f, r, _ in _ngrams(pa.array([t.replace("\n", " ") + " ." if t.strip() else "x" for t in texts]))]
    before = np.cumsum([0] + [len(r) for _, r in blocks])
    firsts = np.concatenate([f + b for (f, _), b in zip(blocks, before)])
    rows = np.concatenate([r for _, r in blocks])
    counts = np.diff(np.append(firsts, len(rows)))
    label = np.array(labels)[:len(firsts)]
    used, place = np.unique(rows, return_inverse=True)
    example, value = np.repeat(np.arange(len(firsts)), counts), np.repeat(1 / np.sqrt(counts), counts).astype(np.float32)[:, None]
    order = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[order], np.arange(len(used)))
    held = rng.random(len(firsts)) < 0.25
    weights, bias = np.zeros((len(used), len(FAMILIES) + 1), np.float32), np.zeros(len(FAMILIES) + 1, np.float32)
    target = np.eye(len(FAMILIES) + 1, dtype=np.float32)[label]
    logits = lambda: np.add.reduceat(weights[place] * value, firsts, axis=0) + bias
    for _ in range(steps):
        error = (_softmax(logits()) - target) * ~held[:, None] / np.float32((~held).sum())
        weights -= 40 * (np.add.reduceat((error[example] * value)[order], edges, axis=0) + 1e-6 * weights)
        bias -= 5 * error.sum(axis=0)
    found = logits()[held]
    loss = lambda heat: -np.log(_softmax(found / heat)[np.arange(held.sum()), label[held]] + 1e-12).mean()
    full = np.zeros((_ROWS, len(FAMILIES) + 1))
    full[used] = weights
    return LicenseClassifier(full, bias, min(np.geomspace(0.2, 5, 40), key=loss))


def plain_paragraphs(docs: DataFrame, most: int = 2000, longest: int = 1000) -> list[str]:
    """A bounded sample of paragraphs that don't speak of licences, for training only; chosen by hash, so always the same."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where(
        F.char_length("line").between(20, longest) & ~F.col("line").rlike("(?i)licen[cs]e|copyright|creative commons|public domain"))
    return [r["line"] for r in lines.orderBy(F.xxhash64("line"), "line").limit(most).collect()]


def scan_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Licence notices in every row's whole text: ``doc_id``, ``n_notices``, ``licenses`` (families, sorted), ``confidence``.

    Each line is a paragraph.  The classifier names its family or none, and a
    notice counts only if the paragraph also has most of the word n-grams of
    one of that family's usual wordings.  Notices of licences outside the
    families count as 'unknown'.  ``confidence`` is the lowest
    probability among the notices, null without any.  Null and empty texts
    have none, very long ones are read whole, and an empty table gives an empty
    result.  Repeated rows give the same result.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(classifier.scan(batch.column("text")))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(f) for f in found], pa.int64()),
                pa.array([sorted({name for name, _ in f}) for f in found], pa.list_(pa.string())),
                pa.array([min((p for _, p in f), default=None) for f in found], pa.float64()),
            ], ["doc_id", "n_notices", "licenses", "confidence"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_notices long, licenses array<string>, confidence double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence families that each document names."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return scan_licenses(docs, train_license_classifier(plain_paragraphs(docs)))
