"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.storage import stage
from cardlens.llm.tokenizing import encoded_texts, read_tokenizer
from cardlens.session import ship_package

PIECES = ("sequence_id long, offset long, doc_id long, start long, doc_tokens long, token_ids array<int>, "
          "is_leftover boolean")
#: Sequence ids: a task's own lie below, those made of leftovers above.
_MERGED = 1 << 62
_PER_TASK = 1 << 33
#: Tasks whose leftovers are merged together.
_TASKS_PER_MERGE = 256


class _Window(list):
    """An open sequence: pieces (doc_id, start, doc_tokens, ids) and the tokens that still fit."""

    def __init__(self, space: int):
        super().__init__()
        self.space = space

    def put(self, piece: tuple) -> None:
        self.append(piece)
        self.space -= len(piece[3])


def _cut(piece: tuple, n: int) -> tuple[tuple, tuple]:
    doc, start, total, ids = piece
    return (doc, start, total, ids[:n]), (doc, start + n, total, ids[n:])


def _fill(pieces: Iterator[tuple], length: int) -> Iterator[_Window]:
    """Lay pieces end to end and cut wherever a window is full."""
    window = _Window(length)
    for piece in pieces:
        while len(piece[3]) >= window.space:
            head, piece = _cut(piece, window.space)
            window.put(head)
            yield window
            window = _Window(length)
        if len(piece[3]):
            window.put(piece)
    if window:
        yield window


def pack_online(pieces: Iterator[tuple], length: int, open_windows: int, shortest: int) -> Iterator[_Window]:
    """Best-fit packing that never holds more than ``open_windows`` unfinished windows.

    A piece goes where it leaves the least space.  If it fits nowhere, the
    fullest window is topped up with the piece's head (unless that would be
    under ``shortest`` tokens) and given out.  What is open at the end is
    laid end to end, so only the last window can be unfilled.
    """
    held: list[_Window] = []
    for piece in pieces:
        while len(piece[3]) >= length:
            head, piece = _cut(piece, length)
            window = _Window(length)
            window.put(head)
            yield window
        while len(piece[3]):
            fits = [w for w in held if w.space >= len(piece[3])]
            if fits:
                target = min(fits, key=lambda w: w.space)
            elif len(held) < open_windows:
                target = _Window(length)
                held.append(target)
            else:
                target = min(held, key=lambda w: w.space)
                held.remove(target)
                if target.space >= shortest:
                    head, piece = _cut(piece, target.space)
                    target.put(head)
                yield target
                continue
            target.put(piece)
            if not target.space:
                held.remove(target)
                yield target
            break
    yield from _fill((p for w in held for p in w), length)


def _rows(windows: Iterator[tuple[int, _Window, bool]], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow rows of the windows' pieces, in batches of about ``most`` tokens."""
    names = [field.split()[0] for field in PIECES.split(", ")]

    def batch() -> pa.RecordBatch:
        ids = [r[5] for r in rows]
        lists = pa.ListArray.from_arrays(np.cumsum([0] + [len(i) for i in ids]).astype(np.int32), np.concatenate(ids))
        columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)]
        return pa.RecordBatch.from_arrays([*columns, lists, pa.array([r[6] for r in rows])], names)

    rows, size = [], 0
    for number, window, leftover in windows:
        offset = 0
        for doc, start, total, ids in window:
            rows.append((number, offset, doc, start, total, ids, leftover))
            offset += len(ids)
        size += offset
        if size >= most:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, open_windows: int = 32,
                   shortest: int = 16) -> DataFrame:
    """Encode documents and pack them into sequences of ``length`` tokens.

    Returns one row for each piece of a document, with its tokens:
    ``sequence_id``, ``offset`` in the sequence, ``doc_id``, ``start`` in
    the document, ``doc_tokens``, ``token_ids`` and ``is_leftover`` (true in
    sequences that were merged from the tasks' last ones).  Every token of
    every document, its end id included, is in exactly one piece.

    Each task packs its own documents with a fixed number of open windows
    and leaves at most one window unfilled; those are merged at the end, a
    bounded number of tasks at a time.

    A null or empty text is just its end id.  Repeated rows and null
    doc_ids are packed like any others.  An empty table gives no pieces.
    """
    ship_package(docs.sparkSession)
    tokenizer = read_tokenizer(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() * _PER_TASK
        whole = ((doc, 0, len(ids), ids) for batch in batches
                 for doc, ids in zip(batch.column("doc_id").to_pylist(),
                                     encoded_texts(batch.column("text"), tokenizer, end_id)))
        windows = pack_online(whole, length, open_windows, shortest)
        yield from _rows((first + i, w, w.space >= shortest) for i, w in enumerate(windows))

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        group = table.column("sequence_id")[0].as_py() // _PER_TASK // _TASKS_PER_MERGE
        columns = [table.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens")]
        pieces = zip(*columns, (np.array(ids, np.int32) for ids in table.column("token_ids").to_pylist()))
        numbers = enumerate(_fill(pieces, length), _MERGED + group * _PER_TASK)
        return pa.Table.from_batches(_rows((i, w, True) for i, w in numbers))

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = stage(docs.mapInArrow(pack, PIECES), "packed")
    task = F.floor(F.col("sequence_id") / _PER_TASK / _TASKS_PER_MERGE)
    merged = packed.where("is_leftover").groupBy(task).applyInArrow(merge, PIECES)
    return packed.where("not is_leftover").union(merged)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("token_ids")
        offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4")
        parts = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
        names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), pa.array([len(p) for p in parts], pa.int64()),
             pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())], [*names, "length", "ids_crc32"])


def piece_index(pieces: DataFrame) -> DataFrame:
    """Where every piece of a document lies, with a checksum of its tokens (as little-endian unsigned 32-bit) for the ids."""
    found = pieces.mapInArrow(_checksums, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, "
                                          "length long, ids_crc32 long")
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row for each piece."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return piece_index(pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, end_id=1))
