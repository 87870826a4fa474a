"""Near-duplicate documents by an LSH forest of MinHash signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import hashing
from cardlens.llm.components import connected_components
from cardlens.llm.neighbours import neighbour_pairs
from cardlens.llm.prefix_join import pairs_between_groups
from cardlens.llm.storage import stage
from cardlens.llm.word_links import confirmed_links, merged_groups, possible_links, set_marks, texts_of, with_group, word_sets
from cardlens.session import ship_package

#: Sorted orders of the forest, and hashes in the key of each order.
TREES, DEPTH = 20, 6
#: Hashes that neighbours share at least, and neighbours taken before each document; more crowded ones are also searched exactly.
SHALLOWEST, WIDTH = 2, 4
#: Hashes that more than these neighbours share in a crowded place; of 100,000 pairs at 80% three share fewer in every order.
CROWDED = 4


def _signatures(shingle_words: int):
    family = hashing.hash_family(TREES * DEPTH)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for sets in word_sets(batch.column("text"), shingle_words):
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, hashing.min_hashes([sets[i] for i in full], family)):
                        keys[i] = [bytes([t]) + row[t * DEPTH:(t + 1) * DEPTH].tobytes() for t in range(TREES)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(low, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.binary())),
                    pa.array([set_marks(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "same", "keys", "marks"])
                low += len(sets)
    return sign


def _members(shingle_words: int):
    def members(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the shingles of all texts, and the text of each."""
        sets = [s for block in word_sets(column, shingle_words) for s in block]
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return members


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word-shingle sets overlap by ``percent`` or more, directly or through others.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``
    (distinct shingles), ``component_id`` (smallest doc_id of the group)
    and ``kept`` (true for that document).  Words are split at white space
    and lower-cased (A-Z).

    - Documents with equal shingle sets are collapsed into one first.
    - Each remaining set is written into several sorted orders of MinHash
      keys.  In every order its nearest neighbours, those with the longest
      common key prefix, become candidates.  How deep that prefix is follows
      from how crowded the region is; there is no fixed depth and no bucket.
    - Candidates are confirmed on the full sets of the whole texts: first one
      for each document, then those between groups that are still apart.
    - Where more documents stand close together than are compared, as those
      made from one template do, an exact search adds what is missing.

    Null and empty texts have no shingles and are linked with nothing; a
    text shorter than a shingle is one shingle.  Rows that repeat a doc_id
    count as one document.  Rows without doc_id take part in no link, have a
    null component and are kept.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stage(docs.mapInArrow(_signatures(shingle_words),
                                   "doc_id long, n_shingles long, same binary, keys array<binary>, marks array<long>"), "signatures")
    linked = signed.where("same is not null and doc_id is not null")
    sets = stage(linked.groupBy("same").agg(F.min("doc_id").alias("node"), F.min("n_shingles").cast("int").alias("size"),
                                            F.any_value(F.struct("keys", "marks")).alias("set")).select("node", "size", "set.*"), "sets")
    pairs = stage(neighbour_pairs(sets.select(F.explode("keys").alias("key"), "node", "size"), 1 + 4 * SHALLOWEST, WIDTH, percent, 1 + 4 * CROWDED), "candidates")

    near = stage(possible_links(pairs.where("a < b"), sets, percent), "near-pairs")
    nearest = near.groupBy("b").agg(F.min_by("a", F.xxhash64("a", "b")).alias("a"))
    groups = connected_components(confirmed_links(stage(nearest, "first-pairs"), docs, shingle_words, percent))
    group = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}"))
    apart = (near.join(group("a"), "a", "left").join(group("b"), "b", "left")
             .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))
    groups = merged_groups(groups, confirmed_links(stage(apart, "other-pairs"), docs, shingle_words, percent))

    crowded = stage(pairs.where("a = b").select(F.col("a").alias("node")), "crowded")
    if not crowded.isEmpty():
        texts = (texts_of(docs, crowded).withColumnRenamed("doc_id", "node").join(crowded, "node").join(groups, "node", "left")
                 .withColumn("component", F.coalesce("component", "node")))
        missing = pairs_between_groups(stage(texts, "crowded-texts"), _members(shingle_words), percent)
        groups = merged_groups(groups, confirmed_links(stage(possible_links(missing, sets, percent), "missing-pairs"), docs, shingle_words, percent))
    return (with_group(signed, groups)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def word_pair_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
