"""Similar documents against a comparison of all pairs."""

import random

import pytest

from cardlens.llm.near_dedup import near_duplicates
from cardlens.llm.ngram_join import similar_documents
from test_near_dedup import shingles, smallest_reachable


def groups_of(rows, k, percent):
    sets = {(r[0], r[1]): shingles(r[1], k) for r in rows if r[0] is not None}
    linked = [(a[0], b[0]) for a in sets for b in sets
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: len(s) for (i, _), s in sets.items()}, smallest_reachable({a[0] for a in sets}, linked)


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_all_pairs_comparison(odd_docs, odd_rows, k, percent):
    sizes, groups = groups_of(odd_rows, k, percent)
    rows = similar_documents(odd_docs, k, percent).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (sizes[r["doc_id"]], groups[r["doc_id"]])
        else:
            assert r["component_id"] is None


@pytest.fixture(scope="module")
def template_rows():
    """Made-up texts from one template: most pairs are just too different, and some have one partner that is close enough."""
    rng = random.Random(3)
    template = [f"t{i}" for i in range(60)]

    def changed(words, n, tag):
        words = list(words)
        for at in rng.sample(range(len(words)), n):
            words[at] = f"{tag}x{at}"
        return words

    rows = []
    for i in range(0, 300, 2):
        one = changed(template, 4, i)
        rows += [(i, " ".join(one)), (i + 1, " ".join(changed(one, 1 + i % 3, i + 1)))]
    return rows


def test_crowded_template_loses_no_link(spark, template_rows):
    docs = spark.createDataFrame(template_rows, "doc_id long, text string").repartition(4)
    for find, k, percent in ((similar_documents, 1, 92), (near_duplicates, 1, 92)):
        _, groups = groups_of(template_rows, k, percent)
        assert len(set(groups.values())) > 100 and len(set(groups.values())) < 290
        assert {r["doc_id"]: r["component_id"] for r in find(docs, k, percent).collect()} == groups


def test_empty_table(no_docs):
    assert similar_documents(no_docs).count() == 0
