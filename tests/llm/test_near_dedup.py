"""Near-duplicate groups against a comparison of all pairs."""

import re
from collections import defaultdict

import pytest

from cardlens.llm.components import connected_components
from cardlens.llm.near_dedup import near_duplicates


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


@pytest.mark.parametrize("k", [2, 5])
def test_groups_equal_all_pairs_comparison(odd_docs, odd_rows, k):
    sets = {(r[0], r[1]): shingles(r[1], k) for r in odd_rows if r[0] is not None}
    linked = [(a[0], b[0]) for a in sets for b in sets
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable({a[0] for a in sets}, linked)
    rows = near_duplicates(odd_docs, k).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        if r["doc_id"] is None:
            assert r["kept"]
        else:
            assert (r["component_id"], r["kept"]) == (expected[r["doc_id"]], expected[r["doc_id"]] == r["doc_id"])
    sizes = {r["doc_id"]: r["n_shingles"] for r in rows}
    assert all(sizes[i] == len(s) for (i, _), s in sets.items())


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain_a_hub_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1300)]
    edges = spark.createDataFrame(chain + hub + hub[:5] + [(5, 5), (None, 3), (3, None)], "a long, b long")
    groups = defaultdict(set)
    for r in connected_components(edges).collect():
        groups[r["component"]].add(r["node"])
    assert groups == {100: set(range(100, 161)), 7: {7, *range(1000, 1300)}}
