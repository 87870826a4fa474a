"""Tokenized corpora in Parquet files that allow reading single documents, spans or only the index."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.storage import scratch_path
from cardlens.llm.tokenizing import encoded_texts, read_tokenizer
from cardlens.session import ship_package

ROWS = "shard int, doc_id long, shard_start long, n_tokens long, tokens array<int>"

#: How the files are written.  Token ids repeat, so they get a dictionary; the other columns rise or are small, so they
#: are stored as differences (the second format version's encoding for whole numbers).  Small pages with an index of
#: their value ranges let a reader skip to a document.
WRITER = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#shard_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.page.size": str(256 * 1024),
    "parquet.page.row.count.limit": "1000",
    "parquet.columnindex.truncate.length": "16",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, row_group_mb: int = 32) -> None:
    """Encode documents and write their ids to Parquet files under ``path``, in the order of doc_id.

    Each row is a document: ``shard`` (the file's number), ``doc_id``,
    ``shard_start`` (ids before it in the file), ``n_tokens`` and ``tokens``,
    which end with ``end_id``.  Row groups hold about ``row_group_mb``.

    Null and empty texts are just the end id.  A null doc_id comes first;
    rows with the same doc_id are ordered by text.  An empty table gives
    files without rows.
    """
    ship_package(docs.sparkSession)
    tokenizer = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for low in range(0, whole.num_rows, 1024):
                batch = whole.slice(low, 1024)
                ids = list(encoded_texts(batch.column("text"), tokenizer, end_id))
                ends = np.cumsum([len(i) for i in ids])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ids), shard, np.int32)), batch.column("doc_id"),
                    pa.array(start + ends - np.diff(ends, prepend=0)), pa.array(np.diff(ends, prepend=0)),
                    pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), np.concatenate(ids)),
                ], ["shard", "doc_id", "shard_start", "n_tokens", "tokens"])
                start += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("version", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "version").sortWithinPartitions("doc_id", "version").select("doc_id", "text")
    options = WRITER | {"parquet.block.size": str(row_group_mb * 1024 * 1024)}
    ordered.mapInArrow(encode, ROWS).write.options(**options).parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``n_tokens``, without reading any token."""
    return _with_start(spark, path).select("doc_id", "start", "n_tokens")


def read_documents(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``tokens`` of the documents in a range of ids (both ends included).

    The range is compared with the statistics of files, row groups and pages, so only matching pages are decoded.
    """
    docs = _with_start(spark, path)
    if first_id is not None:
        docs = docs.where(F.col("doc_id") >= first_id)
    if last_id is not None:
        docs = docs.where(F.col("doc_id") <= last_id)
    return docs.select("doc_id", "start", "n_tokens", "tokens")


def _with_start(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(ROWS).parquet(path)
    # One row for each file: few enough to order in one task and to send to all.
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("shard_start"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("tokens")
        offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4")
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
        yield batch.select(["doc_id", "start", "n_tokens"]).append_column("ids_crc32", pa.array(sums, pa.int64()))


def token_checksums(documents: DataFrame) -> DataFrame:
    """A checksum of each document's ids (as little-endian unsigned 32-bit) in place of the ids."""
    return documents.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return where each lies in them, with a checksum read from the files."""
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return token_checksums(read_documents(spark, path))
