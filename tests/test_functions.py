"""Column functions against Python's math library and hand-made odd inputs."""

import math

from pyspark.sql import functions as F

from cardlens.functions import chi2_sf, gender_label, ks_pvalue, normal_sf2, positive, safe_ratio


def _chi2_exact(x, k):
    if k == 0:
        return 1.0
    if k % 2 == 0:
        return math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))
    total, term = math.erfc(math.sqrt(x / 2)), math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
    for i in range(1, (k - 1) // 2 + 1):
        total += term
        term *= x / (2 * i + 1)
    return total


def test_statistical_tails(spark):
    rows = [(x, k) for x in (0.1, 1.0, 3.84, 9.0, 20.0) for k in range(0, 8)]
    df = spark.createDataFrame(rows, "x double, k int").select(
        "x", "k", chi2_sf("x", "k").alias("chi"), normal_sf2("x").alias("z"), ks_pvalue(F.col("x") / 8).alias("ks"))
    for r in df.collect():
        assert abs(r.chi - _chi2_exact(r.x, r.k)) < 1e-6
        assert abs(r.z - math.erfc(r.x / math.sqrt(2))) < 1e-7
        lam = r.x / 8
        expected = 1.0 if lam < 0.2 else min(1.0, max(0.0, 2 * sum(
            (-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam) for j in range(1, 101))))
        assert abs(r.ks - expected) < 1e-12


def test_gender_labels_ignore_case_and_spaces(spark):
    values = ["0", "1", "Male", " male", "F", "FEMALE ", "m\t", "", "U", "2", "x", "männlich", None, " Male"]
    df = spark.createDataFrame([(v,) for v in values], "g string").select("g", gender_label("g").alias("label"))
    got = {r.g: r.label for r in df.collect()}
    assert got["0"] == got["F"] == got["FEMALE "] == "Female"
    assert got["1"] == got["Male"] == got[" male"] == got["m\t"] == got[" Male"] == "Male"
    for junk in ["", "U", "2", "x", "männlich", None]:
        assert got[junk] is None


def test_safe_ratio_and_positive(spark):
    rows = [(1.0, 2.0), (1.0, 0.0), (None, 2.0), (float("nan"), 2.0), (3.0, float("nan")), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double").select(
        safe_ratio("a", "b").alias("r"), positive("a").alias("p"))
    out = df.collect()
    assert [r.r for r in out][:3] == [0.5, 0.0, None]
    assert out[3].r is None and out[4].r is None and out[5].r == 0.0
    assert [r.p for r in out] == [True, True, False, False, True, False]
