"""Exact search for similar sets among rows whose neighbourhood is too crowded for sampled comparisons."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.storage import stage

#: Counters for how common a set's members are; they only decide the order, so members may share one.
COUNTERS = 1 << 20


def _count(members: Callable):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount((members(batch.column("text"))[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])
    return count


def _rarest(members: Callable, counts: np.ndarray, percent: int):
    """The rarest members of each set, as many as two similar sets need to have one in common."""
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, owner = members(batch.column("text"))
            order = np.lexsort((values, counts[(values % np.uint64(COUNTERS)).astype(np.int64)], owner))
            values, owner = values[order], owner[order]
            new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[:len(values)]
            values, owner = values[new], owner[new]
            size = np.bincount(owner, minlength=batch.num_rows)
            at = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
            keep = 100 * (size[owner] - at) >= percent * size[owner]
            row = pa.array(owner[keep])
            yield pa.RecordBatch.from_arrays([
                pa.array(values[keep].view(np.int64)), batch.column("node").take(row), batch.column("component").take(row),
                pa.array(size[owner][keep].astype(np.int32)), pa.array((size[owner] - at)[keep].astype(np.int32))],
                ["member", "node", "component", "size", "rest"])
    return rarest


def pairs_between_groups(texts: DataFrame, members: Callable, percent: int) -> DataFrame:
    """All pairs (``a`` < ``b``) of different groups that may overlap by ``percent``; no similar pair is missing.

    ``texts`` has ``node``, ``text`` and ``component``, the group found so
    far.  ``members`` turns a text column into hashes and the row of each.

    Members are put in one order, rare ones first.  Two similar sets share
    one of their first members, and behind the first that they share both
    have enough left for the overlap (prefix and position filter).  Text that
    many rows have in common comes last and yields no pairs.  Inside a group
    nothing is compared, so a large group of copies costs no more than its rows.
    """
    found = texts.select("text").mapInArrow(_count(members), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("at").to_numpy()] = found.column("n").to_numpy()
    rows = stage(texts.select("node", "text", "component").mapInArrow(
        _rarest(members, counts, percent), "member long, node long, component long, size int, rest int"), "rare-members")
    # The smaller set of a similar pair has this much left behind the first common member.
    leads = (100 + percent) * F.col("rest") >= 2 * percent * F.col("size")
    shared = (rows.groupBy("member", "component").agg(F.count("*").alias("n"), F.max(leads).alias("leads"))
              .groupBy("member").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("groups"),
                                     F.max("leads").alias("leads")).where("groups > 1 and leads").select("member", "largest"))
    rows = stage(rows.join(shared, "member"), "shared-members")
    # Of two groups one is not the largest, so that the largest is never paired with itself.
    x, y = rows.where("component <> largest").alias("x"), rows.alias("y")
    near = (F.col("x.member") == F.col("y.member")) & (F.col("x.component") != F.col("y.component")) & (
        (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size")))
    return x.join(y, near).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
