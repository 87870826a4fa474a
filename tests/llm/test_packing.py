"""Packing and token files: every id comes back exactly once."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cardlens.llm.packing import pack_documents, piece_index
from cardlens.llm.tokenizing import TextEncoder, read_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(odd_rows, name):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(FOLDER, name))
    plain.encode_special_tokens = True
    texts = [r[1] or "" for r in odd_rows] + ["a  b", " lead", "tail ", "a \n b", "it's  they're 12 345,x", "x<|endoftext|> y", "\x1c a \x85 b",
        "a.\n\nb", "a\nb\n\n\nc", "x½ y²z", "İ, İ.", "e\u0301a.b", "don't. I'll", "ΣΑΣ.", "中文。中文.", "a_b-c$$$"]
    encoder = TextEncoder(read_tokenizer(os.path.join(FOLDER, name)))
    for _ in range(2):
        ids, counts = encoder.encode(texts)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        assert [p.tolist() for p in parts] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_single_runs_are_looked_up(monkeypatch):
    apart = []
    whole = TextEncoder._ids
    monkeypatch.setattr(TextEncoder, "_ids", lambda self, chunk: apart.append(chunk) or whole(self, chunk))
    TextEncoder(read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))).encode(["plain words, then 12 more"])
    assert apart == [" words,", " 12"]


def test_every_token_is_in_one_piece(odd_docs, odd_rows):
    from tokenizers import Tokenizer
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(odd_docs, path, end_id=1).cache()
    rows = pieces.collect()
    expected = sorted(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in odd_rows)
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], len(r["token_ids"])))
        by_doc[r["doc_id"]].append(r)
    single = {r[0] for r in odd_rows if sum(q[0] == r[0] for q in odd_rows) == 1}
    for doc in single:
        parts = sorted(by_doc[doc], key=lambda r: r["start"])
        ids = [t for r in parts for t in r["token_ids"]]
        assert ids in expected and {r["doc_tokens"] for r in parts} == {len(ids)}
    assert sum(len(r["token_ids"]) for r in rows) == sum(map(len, expected))
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    index = {(r["sequence_id"], r["offset"]): r["ids_crc32"] for r in piece_index(pieces).collect()}
    assert all(index[r["sequence_id"], r["offset"]] == zlib.crc32(np.array(r["token_ids"], "<u4").tobytes()) for r in rows)


def test_little_padding(spark, odd_rows):
    docs = spark.createDataFrame([(i, odd_rows[i % 20][1]) for i in range(3000)], "doc_id long, text string").repartition(5)
    pieces = pack_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), end_id=1)
    used = pieces.selectExpr("sum(size(token_ids)) / (2048 * count(distinct sequence_id))").first()[0]
    assert used > 0.99


def test_empty_table(no_docs):
    assert pack_documents(no_docs, os.path.join(FOLDER, "byte_bpe_50k.json"), end_id=1).count() == 0
