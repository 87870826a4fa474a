"""Distributed running totals and exact quantiles against pandas and numpy, under any partitioning."""

import numpy as np
import pandas as pd

from cardlens.operators.ordering import exact_quantiles, running_totals


def _data(spark, parts):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 600), "v": rng.integers(0, 120, 600).astype(float) / 4})
    counts = pdf.groupby(["g", "v"]).size().reset_index(name="c")
    return counts, spark.createDataFrame(counts).repartition(parts)


def test_running_totals_match_pandas(spark):
    for parts in (1, 7):
        counts, df = _data(spark, parts)
        for desc in (False, True):
            got = running_totals(df, ["g"], "v", ["c"], descending=desc, buckets=5, with_next=True).toPandas()
            exp = counts.sort_values(["g", "v"], ascending=[True, not desc]).copy()
            exp["cum_c"] = exp.groupby("g")["c"].cumsum()
            exp["next_v"] = exp.groupby("g")["v"].shift(-1)
            m = exp.merge(got, on=["g", "v"], suffixes=("", "_got"))
            assert len(m) == len(exp)
            assert (m["cum_c"] == m["cum_c_got"]).all()
            assert np.allclose(m["next_v"].fillna(-1), m["next_v_got"].fillna(-1))


def test_exact_quantiles_match_numpy(spark):
    counts, df = _data(spark, 3)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, ["g"], "v", "c", probs).toPandas()
    for g, grp in counts.groupby("g"):
        values = np.repeat(grp["v"].to_numpy(), grp["c"].to_numpy())
        for i, p in enumerate(probs):
            q = got[(got.g == g) & (got.q_index == i)]["quantile"].iloc[0]
            assert abs(q - np.quantile(values, p)) < 1e-9


def test_positions_split_ties_by_second_key(spark):
    from cardlens.operators.ordering import positions
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 2, 300), "s": rng.integers(0, 5, 300).astype(float),
                        "k": rng.permutation(300)})
    got = positions(spark.createDataFrame(pdf).repartition(5), ["g"], "s", "k", descending=True,
                    secondary_descending=False).toPandas()
    exp = pdf.sort_values(["g", "s", "k"], ascending=[True, False, True]).copy()
    exp["position"] = exp.groupby("g").cumcount() + 1
    m = exp.merge(got, on=["g", "s", "k"], suffixes=("", "_got"))
    assert len(m) == 300 and (m["position"] == m["position_got"]).all()
