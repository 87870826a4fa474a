"""Removal of long byte strings that repeat anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import hashing
from cardlens.llm.bit_filter import bit_filter, may_hold
from cardlens.llm.storage import stage
from cardlens.session import ship_package

#: Bytes of the short strings that stand for the long ones that hold them.
GRAM = 32
#: Bits of the filter that picks the contexts to compare byte by byte.
FILTER_BITS = 1 << 26
_LOW = np.uint64((1 << 32) - 1)


def _contexts(column: pa.Array, length: int) -> Iterator[tuple]:
    """Cut texts into contexts: runs of windows of ``length`` bytes that share an anchor.

    A window's anchor is its gram with the smallest hash, so equal windows
    have equal anchors wherever they occur, and all places of one string
    meet under one key.  Yields first row, bytes, text and start of each
    context, its number of windows, its key and a hash of its content.
    """
    span = length - GRAM + 1
    for low, _, data, offsets in hashing.text_blocks(column, 1 << 20):
        if len(data) < length:
            continue
        at = np.arange(len(data) - GRAM + 1)
        grams = hashing.span_hashes(data, at, at + GRAM)
        least, reach = (grams & ~_LOW) | at.astype(np.uint64), 1
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if span > reach:
            least = np.minimum(least[:reach - span], least[span - reach:])
        ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
        starts = np.flatnonzero(np.arange(len(least)) + length <= ends)
        if not len(starts):
            continue
        anchor = (least[starts] & _LOW).astype(np.int64)
        new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)))
        first, counts = starts[new], np.diff(np.append(new, len(starts)))
        content = hashing.join_hashes([hashing.span_hashes(data, first, first + counts - 1 + length),
                                       (anchor[new] - first).astype(np.uint64)])
        text = np.searchsorted(offsets, first, "right") - 1
        yield low, data, offsets, text, first, counts, grams[anchor[new]].view(np.int64), content.view(np.int64)


def _copies(new: np.ndarray, *place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by place inside runs that begin where ``new`` is true: whether each lies elsewhere than its run's
    first row, and the number of that first row.  A row of the same place belongs to a document that is stored twice."""
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return np.logical_or.reduce([p != p[head] for p in place]), head


def _list_contexts(length: int):
    """All contexts; those whose content was seen in the same block get no windows and a key that spreads them evenly."""
    def list_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            for low, _, offsets, text, first, counts, key, content in _contexts(batch.column("body"), length):
                doc, version, start = docs[text + low], versions[text + low], first - offsets[text]
                order = np.lexsort((start, version, doc, content))
                columns = key, content, doc, version, start, start + counts - 1 + length
                key, content, doc, version, start, end = (c[order] for c in columns)
                copy, _ = _copies(np.append(True, content[1:] != content[:-1]), doc, version, start)
                spread = hashing.mix((doc ^ start).view(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (np.where(copy, spread, key), content, doc, version, start, end, copy)],
                    ["key", "content", "doc", "version", "start", "end", "is_copy"])
    return list_contexts


def _compare_neighbours():
    """From rows sorted by key, content and place: contexts that occur earlier as a whole, and contents that share a key."""
    names = ["key", "content", "doc", "version", "start"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [np.zeros(0, np.int64)] * 5
        for batch in batches:
            if not batch.num_rows:
                continue
            old = len(last[0])
            rows = [np.append(x, batch.column(n).to_numpy()) for x, n in zip(last, names)]
            key, content, *place = rows
            same_key = np.append(False, key[1:] == key[:-1])
            new = np.append(True, (content[1:] != content[:-1]) | ~same_key[1:])
            copy, head = _copies(new, *place)
            last = [c[head[-1]:head[-1] + 1] for c in rows]
            again = batch.filter(pc.or_(pa.array(copy[old:]), batch.column("is_copy")))
            yield again.select(["doc", "version", "start", "end"]).append_column("content", pa.nulls(len(again), pa.int64()))
            meet = np.flatnonzero(new & same_key)
            shared = hashing.distinct(np.concatenate([content[meet], content[meet - 1]]))
            nothing = pa.nulls(len(shared), pa.int64())
            yield pa.RecordBatch.from_arrays([nothing] * 4 + [pa.array(shared)], ["doc", "version", "start", "end", "content"])
    return compare


def _pick_contexts(wanted: np.ndarray, length: int):
    """The bytes of contexts whose content is in a bit filter; of equal ones in a block only the first in place."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            for low, data, offsets, text, first, counts, key, content in _contexts(batch.column("body"), length):
                hit = np.flatnonzero(may_hold(wanted, content))
                row = text[hit] + low
                hit = hit[np.lexsort(((first - offsets[text])[hit], versions[row], docs[row], content[hit]))]
                hit = hit[np.append(True, np.diff(content[hit]) != 0)[:len(hit)]]
                row, whole = pa.array(text[hit] + low), data.tobytes()
                parts = [whole[a:a + n - 1 + length] for a, n in zip(first[hit].tolist(), counts[hit].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(key[hit]), pa.array(content[hit]), batch.column("doc").take(row), batch.column("version").take(row),
                    pa.array((first - offsets[text])[hit]), pa.array(parts, pa.binary())],
                    ["key", "content", "doc", "version", "start", "part"])
    return pick


def _common(a: bytes, b: bytes, least: int) -> int:
    """Length of the common prefix, or 0 if it is under ``least``."""
    if a[:least] != b[:least]:
        return 0
    n = least
    while n < len(a) and n < len(b) and a[n] == b[n]:
        n += 1
    return n


def maximal_repeats(parts: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Groups of equal strings of ``length`` bytes or more that can't be extended: string length, and all (part, start).

    The suffixes of all parts are sorted, with the lengths of the prefixes
    that neighbours have in common.  One scan with a stack then visits the
    tree of intervals in which a prefix is shared.  An interval is given out
    if its occurrences are preceded by different bytes (or a part's start);
    otherwise the string one byte longer to the left says the same.
    """
    suffixes = sorted((part[i:], k, i) for k, part in enumerate(parts) for i in range(len(part) - length + 1))
    stack: list[tuple[int, int]] = []
    for at in range(1, len(suffixes) + 1):
        shared = _common(suffixes[at - 1][0], suffixes[at][0], length) if at < len(suffixes) else 0
        first = at - 1
        while stack and stack[-1][0] > shared:
            depth, first = stack.pop()
            places = [s[1:] for s in suffixes[first:at]]
            left = {parts[k][i - 1] if i else -1 for k, i in places}
            if len(left) > 1 or -1 in left:
                yield depth, places
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    """Ranges that touch or overlap, joined."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _compare_parts(length: int, names: list[str]):
    def spans(parts: dict[bytes, tuple]) -> Iterator[tuple]:
        places, texts = list(parts.values()), list(parts)
        cut: dict[int, list[tuple[int, int]]] = {}
        for size, group in maximal_repeats(texts, length):
            found = sorted((*places[k][:2], places[k][2] + i, k) for k, i in group)
            for *_, start, k in found[1:]:
                cut.setdefault(k, []).append((start, start + size))
        for k, ranges in cut.items():
            yield from ((*places[k][:2], *r) for r in merge_ranges(ranges))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts, out = None, {}, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*set(rows))], names)

        for batch in batches:
            for key, part, *place in zip(*(batch.column(c).to_pylist() for c in ("key", "part", "doc", "version", "start"))):
                if key != last:
                    if len(parts) > 1:
                        out += spans(parts)
                    last, parts = key, {}
                # Rows come in the order of their places, so the first occurrence of a content stays.
                parts.setdefault(part, place)
            if len(out) > 100_000:
                yield batch_of(out)
                out = []
        if len(parts) > 1:
            out += spans(parts)
        if out:
            yield batch_of(out)
    return compare


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("body").to_pylist(), batch.column("spans").to_pylist()):
            data = (text or "").encode()
            merged = merge_ranges([(s["start"], s["end"]) for s in spans or ()])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(merged), kept))
        n_bytes, n_removed, n_spans, kept = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts earlier in the corpus.

    Earlier is in a document with a smaller doc_id, or before in the same
    one; overlaps count, and all strings are judged before anything is cut.
    Returns for each row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (cut runs) and ``kept`` (the UTF-8 bytes that
    stay; a cut may fall inside a character).

    Texts are split into short overlapping contexts that meet under a key
    taken from their content.  Contexts that equal an earlier one go
    without being compared byte by byte.  Of the others, those with a common
    key are the parts of a suffix array, whose maximal repeats are cut
    everywhere but in their first place.

    Null and empty texts have no bytes, and nothing is cut from texts under
    ``length``.  Rows that repeat doc_id and text are one document; a null
    doc_id comes first.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    first = F.lit(-(1 << 63))
    base = docs.select(F.coalesce(F.col("doc_id").cast("long"), first).alias("doc"), F.xxhash64("text").alias("version"),
                       F.col("text").cast("string").alias("body"))
    place = ["doc", "version", "start"]
    listed = base.mapInArrow(_list_contexts(length), "key long, content long, doc long, version long, start long, end long, is_copy boolean")
    found = stage(listed.repartition("key").sortWithinPartitions("key", "content", *place)
                  .mapInArrow(_compare_neighbours(), "doc long, version long, start long, end long, content long"), "contexts")
    wanted = bit_filter(found.where("content is not null").select("content"), FILTER_BITS)
    parts = base.mapInArrow(_pick_contexts(wanted, length),
                            "key long, content long, doc long, version long, start long, part binary")
    repeats = (parts.repartition("key").sortWithinPartitions("key", *place)
               .mapInArrow(_compare_parts(length, [*place, "end"]), "doc long, version long, start long, end long"))
    spans = (found.where("content is null").select(*place, "end").union(repeats)
             .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    cut = base.join(spans, ["doc", "version"], "left").select("doc", "body", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != first, F.col("doc_id")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without byte strings that an earlier one has, with a digest of the kept bytes."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
