"""Quality counts against plain Python, and the cutoffs' guarantee."""

import math
import re

from pyspark.sql import functions as F

from cardlens.llm.quality_rules import RULES, binomial_at_most, certify_cutoffs, good_documents, judge_documents

LABELS = "doc_id long, quality long, toxic long"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_counts_equal_plain_python(spark, odd_docs, odd_rows):
    extra = [(70 + i, t, "en", "s", 1, "", "") for i, t in enumerate([
        "a b c d e f a b c d e g h i j k l m n o p q r s t u v w x y z 1 2 3 4 5 6", "x " * 40, "# $ a|b <c>\n\nsame line\nsame line\n \n" * 3,
        "a b c d e a b c d e a b c d", "a b c d"])]
    docs = odd_docs.union(spark.createDataFrame(extra, odd_docs.schema))
    rows = judge_documents(docs, spark.createDataFrame([], LABELS)).collect()
    texts = {r[0]: r[1] for r in odd_rows + extra if r[0] is not None}
    assert len(rows) == len(odd_rows) + len(extra)
    for r in rows:
        if r["doc_id"] is not None:
            assert tuple(r)[1:7] == expected(texts[r["doc_id"]]), r["doc_id"]
            assert r["kept"] == (not r["base_failed"])


def test_binomial_probability(spark):
    cases = [(0, 50, 0.02), (3, 400, 0.02), (7, 9000, 0.001), (0, 0, 0.01)]
    for k, n, p in cases:
        exact = math.fsum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        found = spark.range(1).select(binomial_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert abs(found - exact) < 1e-9


def test_cutoffs_are_strict_where_proven_and_absent_elsewhere(spark):
    clean = {name: 0.0 for name in RULES}
    rows = [("en", *({**clean, "symbol_share": 0.3 if i % 10 == 0 else 0.01}.values())) for i in range(20_000)]
    rows += [("small", *clean.values())] * 300 + [("rare", *clean.values())] * 150
    found = certify_cutoffs(spark.createDataFrame(rows, ["stratum", *RULES])).collect()
    cutoffs = {(r["stratum"], r["rule"]): r["cutoff"] for r in found}
    assert cutoffs["en", "symbol_share"] == 0.35 and cutoffs["en", "exclamation_share"] == 0.05
    assert {r: c for (s, r), c in cutoffs.items() if s == "small"} == {r: c[-1] for r, c in RULES.items()}
    assert not any(s == "rare" for s, _ in cutoffs)


def test_rules_together_reject_no_more_than_allowed(spark):
    clean = {name: 0.0 for name in RULES}
    names = list(RULES)
    # Each rule alone would reject 1% of these documents at its strictest cutoff, all together 6%.
    rows = [("en", *({**clean, names[i % 100]: RULES[names[i % 100]][-1]} if i % 100 < len(names) else clean).values()) for i in range(3000)]
    cutoffs = {r["rule"]: r["cutoff"] for r in certify_cutoffs(spark.createDataFrame(rows, ["stratum", *RULES])).collect()}
    assert cutoffs and sum(any(row[1 + names.index(r)] >= c for r, c in cutoffs.items()) for row in rows) <= 0.02 * len(rows)


def test_junk_goes_and_good_documents_stay(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, f"{good} own{i}", "en", i) for i in range(6000)]
    rows += [(10_000 + i, good.replace(" ", "### ") + f" own{i}", "en", i) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, signals int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(6000)] + [(1, None, None), (None, 1, 0)], LABELS)
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(6000))


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], LABELS)
    assert judge_documents(no_docs, labels).count() == 0 and good_documents(no_docs, labels).count() == 0
