"""Exact similarity join of documents on their word shingles, by rare-first prefixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.components import connected_components
from cardlens.llm.storage import stage
from cardlens.llm.word_links import confirmed_links, merged_groups, possible_links, set_marks, with_group, word_sets
from cardlens.session import ship_package

#: Counters for how common shingles are, and how many of them share a row.  Shingles may share a counter, since the counts
#: only decide the order.
COUNTERS, ROW = 1 << 20, 1 << 10
_U = np.uint64


def _count(shingle_words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for sets in word_sets(batch.column("text"), shingle_words):
                total += np.bincount((np.concatenate(sets) % _U(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield from _counter_rows(total)
    return count


def _counter_rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = total.reshape(-1, ROW)
    used = np.flatnonzero(rows.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([rows[i].tobytes() for i in used], pa.binary())], ["row", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((COUNTERS // ROW, ROW), np.int64)
    for batch in batches:
        for row, counts in zip(batch.column("row").to_pylist(), batch.column("counts")):
            total[row] += np.frombuffer(counts.as_buffer(), np.int64)
    yield from _counter_rows(total.ravel())


def shingle_counts(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """How often the shingles of each counter occur in all documents; 8 MB at any size of the corpus."""
    rows = docs.select("text").mapInArrow(_count(shingle_words), "row int, counts binary")
    rows = rows.repartition("row").mapInArrow(_add_counts, "row int, counts binary").toArrow()
    total = np.zeros((COUNTERS // ROW, ROW), np.int64)
    for row, counts in zip(rows.column("row").to_pylist(), rows.column("counts").to_pylist()):
        total[row] = np.frombuffer(counts, np.int64)
    return total.ravel()


def _prefixes(shingle_words: int, percent: int, counts: np.ndarray):
    """Each document's size, digest and marks, and its rarest shingles, as many as two similar sets need to share one."""
    level = np.minimum(counts, (1 << 24) - 1).astype(np.uint64) << _U(39)

    def describe(shingles: np.ndarray) -> tuple:
        # A shingle's count comes first in its key, so that one sort puts rare ones first.
        keys = np.sort(level[(shingles % _U(COUNTERS)).astype(np.int64)] | (shingles >> _U(25)))
        n = len(shingles)
        return (n, hashlib.md5(shingles.tobytes()).digest(), set_marks(shingles),
                keys[:n - (percent * n + 99) // 100 + 1].view(np.int64))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for sets in word_sets(batch.column("text"), shingle_words):
                rows = [describe(s) if len(s) else (0, None, None, None) for s in sets]
                n, same, marks, keys = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(low, len(sets)), pa.array(n, pa.int32()), pa.array(same, pa.binary()),
                    pa.array(marks, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "same", "marks", "prefix"])
                low += len(sets)
    return prefixes


def _meet(percent: int):
    """From rows sorted by shingle and size: those that share their shingle, each with the one before it if they may be alike.

    Rows at the edge of a task are kept too, since their neighbours are elsewhere.
    """
    names = ["shingle", "size", "node", "at"]

    def batch_of(rows: list[np.ndarray], earlier: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(earlier, mask=~near)], names + ["earlier"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(n).to_numpy() for n in names]
            if waiting is None:
                waiting = [x[:0] for x in rows], np.array([True]), rows[2][:1], np.array([False])
            else:
                rows = [np.append(x, y) for x, y in zip(waiting[0], rows)]
            shingle, size, node, at = rows
            same = shingle[1:] == shingle[:-1]
            smaller, larger = size[:-1].astype(np.int64), size[1:].astype(np.int64)
            rest = np.minimum(smaller - at[:-1], larger - at[1:])
            near = same & (100 * smaller >= percent * larger) & ((100 + percent) * rest >= percent * (smaller + larger))
            meets, earlier, near = (np.append(x, y) for x, y in zip(waiting[1:], (same, node[:-1], near)))
            keep = np.flatnonzero(meets[:-1] | same)
            yield batch_of([x[keep] for x in rows], earlier[keep], near[keep])
            # The last row waits for the one behind it.
            waiting = [x[-1:] for x in rows], meets[-1:], earlier[-1:], near[-1:]
        if waiting is not None:
            yield batch_of(waiting[0], *waiting[2:])
    return meet


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of ``percent`` or more; every link counts.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``
    (distinct shingles of ``shingle_words`` words) and ``component_id``
    (smallest doc_id that links lead to).  Words are split at white space
    and lower-cased (A-Z).

    - Equal sets are one set from the start.
    - Shingles are put in one order, rare ones first.  Two similar sets then
      share one of their first shingles (the prefix), so only sets that meet
      at such a shingle are compared.
    - A pair must also have similar sizes, enough shingles left behind the
      one where it meets, and in 1,024 bits that sum up each set no more
      differences than its sizes allow (length, positional, suffix filter).
    - First each set is compared with one that it meets often.  All other
      pairs are compared, once each, only if their groups still differ, so
      a group of many near copies doesn't yield all its pairs.

    Null and empty texts have no shingles and are linked with nothing; a
    text shorter than a shingle is one shingle.  Of rows that repeat a
    doc_id, equal texts count once.  Rows without doc_id take part in no
    link and have a null component.  Whole texts are compared, however long.
    An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = shingle_counts(docs, shingle_words)
    signed = stage(docs.mapInArrow(_prefixes(shingle_words, percent, counts),
                                   "doc_id long, n_shingles int, same binary, marks array<long>, prefix array<long>"), "prefixes")
    sets = stage(signed.where("same is not null and doc_id is not null").groupBy("same")
                 .agg(F.min("doc_id").alias("node"), F.any_value(F.struct(F.col("n_shingles").alias("size"), "marks", "prefix")).alias("set"))
                 .select("node", "set.*"), "sets")
    rows = sets.select("size", "node", F.posexplode("prefix").alias("at", "shingle")).select("shingle", "size", "node", "at")
    met = stage(rows.repartitionByRange("shingle", "size", "node").sortWithinPartitions("shingle", "size", "node")
                .mapInArrow(_meet(percent), "shingle long, size int, node long, at int, earlier long"), "shared-shingles")

    often = (met.where("earlier is not null").groupBy("node", "earlier").agg(F.count("*").alias("n"))
             .groupBy("node").agg(F.max(F.struct("n", "earlier"))["earlier"].alias("earlier")))
    tried = possible_links(often.select(F.col("earlier").alias("a"), F.col("node").alias("b")), sets, percent)
    groups = connected_components(confirmed_links(stage(tried, "first-pairs"), docs, shingle_words, percent))

    placed = stage(met.drop("earlier").join(groups, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")), "met-groups")
    largest = (placed.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
               .agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("groups")))
    placed = placed.join(largest.where("groups > 1").select("shingle", "largest"), "shingle")
    # Of two groups one is not the largest at this shingle, so that the largest is never compared with itself.
    x, y = placed.where("component <> largest").alias("x"), placed.alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    rest = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    alike = ((F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
             & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
             & ((100 + percent) * rest >= percent * sizes))
    others = x.join(y, alike).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    links = confirmed_links(stage(possible_links(others, sets, percent), "other-pairs"), docs, shingle_words, percent)
    return with_group(signed, merged_groups(groups, links))


def documents_alike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of those that share 90% of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=3, percent=90)
