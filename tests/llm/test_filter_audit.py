"""Filter interactions against counting document by document."""

import re
from itertools import permutations

from cardlens.llm.filter_audit import failure_cells, filter_interactions


def fails(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": is_copy}


def expected_rows(docs, labels):
    failed = {}
    for i, text, lang in docs:
        is_copy = any((j < i) and (other or "") == (text or "") for j, other, _ in docs)
        failed[i] = (lang or "", fails(text or "", is_copy))
    out, removals = {}, {}
    for part in {p for p, _ in failed.values()}:
        for order in map("".join, permutations("ABCDE")):
            left = {i for i, (p, _) in failed.items() if p == part}
            for step, letter in enumerate(order, 1):
                hit = {i for i, (p, f) in failed.items() if p == part and f[letter]}
                gone = hit & left
                only = [i for i in hit if sum(failed[i][1].values()) == 1]
                redundant, left = hit - left, left - gone
                out[part, order, step] = [len(left), len(gone), len(redundant), len(only), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                                          sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
                removals[part, letter] = removals.get((part, letter), 0) + len(gone)
    return {(p, o, s): (*v, removals[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_every_order_equals_counting(spark):
    varied = " ".join(f"word{i}" for i in range(120))
    repeated = " ".join(f"word{i % 40}" for i in range(130))
    texts = [varied, varied, repeated, varied + " #", varied.upper(), "SHORT | TEXT", None, "", "  \t\n", "same same", varied,
             repeated + "\x85&", "é" * 50 + " Ü", repeated]
    docs = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)]
    labels = {0: (1, 0), 1: (1, 1), 4: (0, 1), 5: (1, None), 10: (1, 0), 13: (None, 1)}
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, lang string, mask int").repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_interactions(failure_cells(table, marks)).collect()
    got = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(rows) == len(got) and got == expected_rows(docs, labels)


def test_repeated_rows_are_copies_and_missing_ids_come_last(spark):
    table = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, None)], "doc_id long, text string").selectExpr("*", "'x' AS lang")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = failure_cells(table, labels)
    assert {r["mask"]: r["docs"] for r in cells.collect()} == {1: 2, 17: 2}
    assert filter_interactions(failure_cells(table.where("false"), labels)).count() == 0
