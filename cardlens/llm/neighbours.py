"""Candidate pairs from neighbours in sorted signature orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(column: pa.Array, shared: int) -> np.ndarray:
    """The first bytes of each key, one row for each."""
    if pa.types.is_integer(column.type):
        return column.to_numpy().view(np.uint8).reshape(len(column), 8)
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(len(column), -1)[:, :shared]


def _scan(shared: int, width: int, percent: int, crowd: int):
    """Pair each row with the ``width`` rows before it that start with the same ``shared`` bytes, and with itself if more
    rows than that, before it or after it, start with the same ``crowd`` bytes, or if it lies at the edge of a task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, head = None, width + 1
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _keys(batch.column("key"), max(shared, crowd)), batch.column("node").to_numpy(), batch.column("size").to_numpy()
            old = 0 if last is None else len(last[1])
            keys, node, size = rows if last is None else (np.concatenate(x) for x in zip(last, rows))
            # A node that several tasks delivered with the same key stands there once.
            new = np.ones(len(node), bool)
            new[1:] = (node[1:] != node[:-1]) | (keys[1:] != keys[:-1]).any(axis=1)
            keys, node, size = keys[new], node[new], size[new]
            left, right = [node[old:old + head]], [node[old:old + head]]
            head = max(0, head - len(node) + old)
            for step in range(1, min(width, len(node) - 1) + 1):
                low = max(0, old - step)
                a, b = size[low:-step].astype(np.int64), size[low + step:].astype(np.int64)
                near = (keys[low:-step, :shared] == keys[low + step:, :shared]).all(axis=1)
                near &= 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
                found = np.flatnonzero(near) + low
                left.append(node[found])
                right.append(node[found + step])
            if len(node) > width + 1:
                low = max(0, old - width - 1)
                found = np.flatnonzero((keys[low:-width - 1, :crowd] == keys[low + width + 1:, :crowd]).all(axis=1)) + low
                left += [node[found], node[found + width + 1]]
                right += left[-2:]
            last = keys[-width - 1:].copy(), node[-width - 1:].copy(), size[-width - 1:].copy()
            x, y = np.concatenate(left), np.concatenate(right)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array(last[1])] * 2, ["a", "b"])
    return scan


def neighbour_pairs(rows: DataFrame, shared: int, width: int, percent: int = 0, crowd: int = 0) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of nodes that stand close together when all rows are sorted by key.

    A pair of a node with itself says that more rows than ``width`` have its
    first ``crowd`` key bytes (``shared`` if 0), so that some of them were
    not paired with it.

    ``rows`` has ``key`` (a long, or binary of one fixed length), ``node``
    (long) and, if ``percent`` is given, ``size`` (int).  Each row is paired
    with at most ``width`` rows before it that have the first ``shared`` key
    bytes in common and whose sizes allow a similarity of ``percent``.
    Because the order is global and ties are split between tasks by node, a
    key that very many rows share neither gathers in one task nor yields all
    its pairs.
    """
    ordered = (rows.select("key", "node", *(["size"] if percent else [])).repartitionByRange("key", "node")
               .sortWithinPartitions("key", "node"))
    if not percent:
        ordered = ordered.withColumn("size", F.lit(1))
    return ordered.mapInArrow(_scan(shared, width, percent, crowd or shared), "a long, b long").distinct()
