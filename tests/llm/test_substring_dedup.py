"""Repeated byte strings against a comparison of all windows."""

from cardlens.llm.substring_dedup import maximal_repeats, remove_repeats


def expected(rows, length=100):
    """Kept bytes and number of cut runs, from the first place of every window."""
    first, out = {}, {}
    for doc, text in rows:
        data = text.encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], (doc, i))
    for doc, text in rows:
        data = text.encode()
        cut = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] != (doc, i):
                cut[i:i + length] = b"\x01" * length
        runs = sum(c and (i == 0 or not cut[i - 1]) for i, c in enumerate(cut))
        out[doc] = bytes(b for b, c in zip(data, cut) if not c), runs
    return out


def test_kept_bytes_equal_window_comparison(spark, odd_docs, odd_rows):
    texts = {r[0]: r[1] or "" for r in odd_rows if r[0] is not None}
    passage = texts[15][200:420]
    texts |= {70: "a" * 500, 71: "ab" * 300, 72: "b" * 99, 73: "x" + passage + "y", 74: passage[50:] + "z" * 130 + passage,
              75: passage[:100], 76: passage[:99] + "!", 77: "é" * 80 + passage[3:] + "é" * 80}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = remove_repeats(docs).collect()
    truth = expected(sorted(texts.items()))
    assert len(rows) == len(texts)
    for r in rows:
        assert (bytes(r["kept"]), r["n_spans"]) == truth[r["doc_id"]], r["doc_id"]
        assert r["n_removed"] == r["n_bytes"] - len(r["kept"])


def test_null_keys_repeated_rows_and_empty_table(odd_docs, odd_rows, no_docs):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    assert {r["n_removed"] for r in rows if r["doc_id"] is None} == {0}
    assert remove_repeats(no_docs).count() == 0


def test_maximal_repeats_have_all_occurrences():
    found = {tuple(sorted(places)): size for size, places in maximal_repeats([b"xabcdey", b"zabcdew", b"qabcq"], 3)}
    assert found == {((0, 1), (1, 1)): 5, ((0, 1), (1, 1), (2, 1)): 3}
