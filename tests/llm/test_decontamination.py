"""Benchmark passages against a window-by-window comparison."""

import re

from cardlens.llm import decontamination
from cardlens.llm.decontamination import cut_passages, find_contamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        size = min(13, len(words_of(item)))
        windows = {tuple(words_of(item)[i:i + size]) for i in range(len(words_of(item)) - size + 1)} if size else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words)


def items_for(odd_rows):
    text = {r[0]: r[1] for r in odd_rows}
    return [(1, " ".join(text[12].split()[5:40])), (2, " ".join(text[12].split()[20:60])), (10, "one two"), (3, None), (4, ""),
            (5, " ".join(text[47].split()[100:113])), (6, text[2]), (6, text[2]), (7, "THREE"), (8, "never seen words " * 9),
            (9, text[3].split("\n")[0] + " " + text[3].split("\n")[0])]


def check(docs, odd_rows, spark):
    items = items_for(odd_rows)
    rows = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) == expected(r["text"], items)


def test_marks_equal_window_comparison(spark, odd_docs, odd_rows):
    check(odd_docs, odd_rows, spark)


def test_several_blocks_give_the_same(spark, odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 600)
    check(odd_docs, odd_rows, spark)


def test_cut_texts_have_no_passage_left(spark, odd_docs, odd_rows):
    items = spark.createDataFrame([(1, odd_rows[11][1][:400])], "item_id long, text string")
    cut = cut_passages(find_contamination(odd_docs, items)).where("contaminated").select("doc_id", "text")
    assert cut.count() == 1 and find_contamination(cut, items).first()["n_hit"] == 0


def test_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(no_docs, items).count() == 0
    assert find_contamination(odd_docs, items).where("n_hit > 0 or contaminated").count() == 0
