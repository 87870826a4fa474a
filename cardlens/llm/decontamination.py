"""Finding and cutting benchmark passages in training documents."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import hashing
from cardlens.llm.storage import stage
from cardlens.session import ship_package

#: Bytes of benchmark text in one automaton; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 4_000_000


class SuffixAutomaton:
    """All word sequences that occur in a set of items, and for each window the items that have it.

    ``window`` is the number of words in a window; an item with fewer words
    is one window as a whole.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.window = window
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.owners: dict[tuple[int, int], set[str]] = {}
        for name, words in items:
            size = min(window, len(words))
            for state, matched in self.follow(words):
                if matched >= size > 0:
                    self.owners.setdefault((self._holding(state, size), size), set()).add(name)
        self.sizes = sorted({size for _, size in self.owners})

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ends right after ``word`` from ``state``, on its own."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` matched words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and the length of the longest match that ends there."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            yield state, matched

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of every window that occurs in ``words``."""
        for at, (state, matched) in enumerate(self.follow(words), 1):
            for size in self.sizes:
                if size > matched:
                    break
                owners = self.owners.get((self._holding(state, size), size))
                if owners:
                    yield at - size, at, owners


def _words(column: pa.Array) -> Iterator[np.ndarray]:
    for low, high, data, offsets in hashing.text_blocks(column):
        words, text = hashing.word_hashes(data, offsets, hashing.ALPHANUMERIC)
        yield from np.split(words, np.cumsum(np.bincount(text, minlength=high - low))[:-1])


@functools.lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> tuple[np.ndarray, SuffixAutomaton]:
    """The sorted word hashes of the items and the automaton over their positions; built once in each process."""
    hashed = list(_words(pa.array([text for _, text in items], pa.string())))
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
    numbered = [(name, np.searchsorted(known, words).tolist()) for (name, _), words in zip(items, hashed)]
    return known, SuffixAutomaton(numbered, window)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


MARKED = "doc_id long, text string, n_words long, spans array<struct<first:long,end:long>>, item_ids array<string>"


def _mark(items: tuple[tuple[str, str], ...], window: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, automaton = _automaton(items, window)
        shortest = automaton.sizes[0] if automaton.sizes else math.inf
        for batch in batches:
            counts, spans, owners = [], [], []
            earlier = zip(batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist())
            for words, (old, names) in zip(_words(batch.column("text")), earlier):
                found, names = [(s["first"], s["end"]) for s in old], set(names)
                if len(known) and len(words) >= shortest:
                    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], known[place] == words, [0]])))
                    # No match spans a word that no item has.
                    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                        if b - a >= shortest:
                            for first, end, items_here in automaton.hits(place[a:b].tolist()):
                                found.append((a + first, a + end))
                                names |= items_here
                counts.append(len(words))
                spans.append([{"first": a, "end": b} for a, b in _merge(found)])
                owners.append(sorted(names))
            kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()), pa.array(spans, kind),
                pa.array(owners, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "spans", "item_ids"])
    return mark


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    A passage is any ``window`` consecutive words of an item, or a whole
    shorter item.  Words are runs of letters, digits and non-ASCII
    characters, with A-Z lower-cased.  Returns for each row of ``docs``:
    ``doc_id``, ``text``, ``n_words``, ``spans`` (marked word ranges, end
    exclusive), ``item_ids`` (items with a passage here, sorted), ``n_hit``
    (marked words) and ``contaminated`` (some are marked, and they are
    ``percent`` of all words or more).

    The items form a suffix automaton through which each document's words
    are streamed once, without any shuffle.  The automaton's size is
    bounded: a benchmark over ``BLOCK_BYTES`` is cut into blocks of items,
    each with a pass of its own.

    Null and empty texts and items have no words and no passages.  Without
    items nothing is marked.  Repeated rows are marked alike.
    """
    ship_package(docs.sparkSession)
    items = (benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    marked = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
                         F.expr("cast(array() as array<struct<first:long,end:long>>)").alias("spans"),
                         F.expr("cast(array() as array<string>)").alias("item_ids"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).sort("item_id", "text").collect()
        if block:
            marked = stage(marked, "marked")
        marked = marked.mapInArrow(_mark(tuple((r["item_id"] or "", r["text"]) for r in part), window), MARKED)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return (marked.withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean = []
        for text, spans, cut in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "contaminated"))):
            if cut:
                data = np.frombuffer(text.encode(), np.uint8)
                starts, ends, _ = hashing.word_spans(data, np.array([0, len(data)]), hashing.ALPHANUMERIC)
                keep = np.ones(len(data), bool)
                for span in spans:
                    keep[starts[span["first"]]:ends[span["end"] - 1]] = False
                text = data[keep].tobytes().decode()
            clean.append(text)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(clean, pa.string()))


def cut_passages(marked: DataFrame) -> DataFrame:
    """The result of ``find_contamination`` with the marked passages cut out of contaminated texts."""
    return marked.mapInArrow(_cut, marked.schema)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their words in benchmark passages, the items concerned and the text without them."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    marked = cut_passages(find_contamination(read("documents"), read("benchmark")))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated",
                         F.when(F.col("contaminated"), F.col("text")).alias("clean_text"))
