"""Token files hold every id in order and can be read in parts."""

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq

from cardlens.llm.token_files import read_documents, read_index, token_checksums, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_order_and_partial_reads(spark, odd_docs, odd_rows, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    path = str(tmp_path / "tokens")
    write_token_files(odd_docs, path, TOKENIZER, end_id=2)
    rows = sorted(read_documents(spark, path).collect(), key=lambda r: r["start"])
    ids = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in odd_rows}
    assert [r["doc_id"] for r in rows] == sorted((r[0] for r in odd_rows), key=lambda i: (i is not None, i or 0))
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    assert all(r["tokens"] == ids[r["doc_id"]] and r["n_tokens"] == len(r["tokens"]) for r in rows)
    assert sorted(r["start"] for r in read_index(spark, path).collect()) == [r["start"] for r in rows]
    some = read_documents(spark, path, 5, 9).collect()
    assert sorted({r["doc_id"] for r in some}) == [5, 6, 7, 8, 9]
    assert {(r["doc_id"], r["start"]) for r in some} <= {(r["doc_id"], r["start"]) for r in rows}
    sums = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in token_checksums(read_documents(spark, path)).collect()}
    assert all(sums[r["doc_id"], r["start"]] == zlib.crc32(np.array(r["tokens"], "<u4").tobytes()) for r in rows)


def test_files_have_the_declared_encodings_and_page_indexes(odd_docs, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(odd_docs, path, TOKENIZER, end_id=2)
    group = next(m for f in glob.glob(f"{path}/*.parquet") for m in [pq.ParquetFile(f).metadata] if m.num_rows > 3).row_group(0)
    columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["tokens"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())


def test_empty_table(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path / "tokens"), TOKENIZER, end_id=2)
    assert read_index(spark, str(tmp_path / "tokens")).count() == 0
