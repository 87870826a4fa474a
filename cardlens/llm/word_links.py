"""Documents as sets of word shingles: confirming that two are alike, and naming the group of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm import hashing
from cardlens.llm.bit_filter import bit_filter, may_hold
from cardlens.llm.components import connected_components
from cardlens.llm.storage import stage

#: A value in more than one of this many rows is looked up without a shuffle; there are fewer such values than this.
HOT_SHARE = 1000


def word_sets(column: pa.Array, shingle_words: int) -> Iterator[list[np.ndarray]]:
    """Blocks of texts, each text as its sorted distinct shingle hashes."""
    for low, high, data, offsets in hashing.text_blocks(column):
        words, text = hashing.word_hashes(data, offsets)
        yield hashing.shingle_sets(words, text, high - low, shingle_words)


def _pick(wanted: np.ndarray):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted, batch.column("doc_id").to_numpy())))
    return pick


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose id is in ``ids``, and of a few others.

    A bit filter drops most other texts before anything is shuffled.
    """
    wanted = bit_filter(ids)
    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_pick(wanted), "doc_id long, text string")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"))


def _confirm(shingle_words: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip((s for block in word_sets(batch.column("text_a"), shingle_words) for s in block),
                        (s for block in word_sets(batch.column("text_b"), shingle_words) for s in block))
            keep = pa.array([hashing.jaccard_at_least(a, b, percent) for a, b in pairs], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)
    return confirm


def set_marks(shingles: np.ndarray) -> np.ndarray:
    """1,024 bits that sum up a set; each shingle flips one of them."""
    return np.packbits((np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=1024) & 1).astype(np.uint8)).view(np.int64)


def possible_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose marks differ in no more bits than the sets of similar documents can differ in shingles.

    ``sets`` has ``node``, ``size`` and ``marks``.  No similar pair is dropped, and most others are, without their texts.
    """
    side = lambda x: sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("marks").alias(f"marks_{x}"))
    bits = F.aggregate(F.zip_with("marks_a", "marks_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, more: n + more)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 + percent) * bits <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b"))


def confirmed_links(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose whole texts are alike."""
    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b"))))
    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    found = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirm(shingle_words, percent), "a long, b long")
    return stage(found, "links")


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after more links between them."""
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(links.select("a", "b")))


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for each ``key`` and in ``n`` how often ``rows`` has it.

    Keys of very many rows, of which there can only be a few, are sent to the rows; only the others are shuffled.
    Rows without a key get nulls.
    """
    table = stage(table, "looked-up")
    limit = (table.agg(F.sum("n")).first()[0] or 0) // HOT_SHARE
    hot = F.broadcast(table.where(F.col("n") > limit).drop("n"))
    rare = table.where(F.col("n") <= limit).drop("n")
    known = rows.where(F.col(key).isNotNull())
    return (known.join(hot, key).unionByName(known.join(hot, key, "left_anti").join(rare, key))
            .unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True))


def with_group(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``signed``.

    ``signed`` has ``same``, a digest of each document's set (null without
    words); ``groups`` has the smallest doc_id of equal sets as ``node``.
    """
    sets = signed.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n"))
    names = sets.join(groups, "node", "left").select("same", F.coalesce("component", "node").alias("component_id"), "n")
    rows = signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("same")).alias("same"))
    return looked_up(rows, names, "same").select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
