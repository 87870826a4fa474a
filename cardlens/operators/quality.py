"""Data-quality rules over a feature table, reported as (check, column, observed, violations, passed).

A rule is a pair of aggregate expressions.  ``report`` evaluates any number
of rules in one aggregation (one scan of the table) and stacks the results
into report rows, so a whole suite costs a single pass plus the few checks
that need their own grouping (duplicates and distinct counts).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cardlens.functions.columns import finite, missing, pearson
from cardlens.operators.features import clean
from cardlens.schema import BINARY_FEATURES, FEATURES, FLAG_FEATURES, INTERACTION_FEATURES, LABEL, NON_BINARY_FEATURES

REPORT_COLUMNS = ["check", "column", "observed", "violations", "passed"]


@dataclass
class Rule:
    check: str
    column: str
    observed: Column
    violations: Column
    passed: Column | None = None


def report(df: DataFrame, rules: Sequence[Rule], chunk: int = 48) -> DataFrame:
    """Evaluates the rules and returns one report row per rule.

    Rules are evaluated ``chunk`` at a time, one aggregation each, which keeps
    the generated code of every aggregation small.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "check string, column string, observed double, "
                                                   "violations bigint, passed boolean")
    parts = [_report_chunk(df, rules[i:i + chunk]) for i in range(0, len(rules), chunk)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _report_chunk(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    aggs = []
    for i, r in enumerate(rules):
        aggs += [r.observed.cast("double").alias(f"o{i}"), r.violations.cast("long").alias(f"v{i}")]
        if r.passed is not None:
            aggs.append(r.passed.alias(f"p{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, r in enumerate(rules):
        passed = F.col(f"p{i}") if r.passed is not None else (F.col(f"v{i}") == 0)
        rows.append(F.struct(F.lit(r.check).alias("check"), F.lit(r.column).alias("column"),
                             F.col(f"o{i}").alias("observed"), F.col(f"v{i}").alias("violations"),
                             F.coalesce(passed, F.lit(False)).alias("passed")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def _rows() -> Column:
    return F.count(F.lit(1))


def missing_rules(columns: Sequence[str], max_rate: float = 0.10) -> list[Rule]:
    rules = []
    for c in columns:
        n_missing = _count_if(missing(c))
        rate = F.when(_rows() > 0, n_missing / _rows())
        rules.append(Rule("no_missing", c, rate, n_missing, (n_missing == 0) & (_rows() > 0)))
        rules.append(Rule("missing_rate", c, rate, n_missing, rate <= max_rate))
    return rules


def distinct_counts(df: DataFrame, columns: Sequence[str], clean_nan: bool = True) -> DataFrame:
    """Number of distinct non-null values per column, from one unpivot and one distinct.

    With ``clean_nan`` NaN is not counted as a value.
    """
    value = (lambda c: clean(c)) if clean_nan else (lambda c: F.col(c).cast("double"))
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), value(c).alias("value"))
                                         for c in columns])).alias("x")).select("x.*")
    counts = long.where(F.col("value").isNotNull()).distinct().groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(counts, "column", "left").select(
        "column", F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"))


def missing_report(df: DataFrame, columns: Sequence[str], max_rate: float = 0.10) -> DataFrame:
    """'no_missing' and 'missing_rate' rows per column (null or NaN), from one unpivot and a grouped count.

    An empty table gives a null observed value and a failed check.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), missing(c).alias("m"))
                                         for c in columns])).alias("_x")).select("_x.*")
    stats = long.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("m").cast("long")).alias("k"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(stats, "column", "left")
    k = F.coalesce(F.col("k"), F.lit(0)).cast("long")
    rate = F.when(F.col("n") > 0, F.col("k") / F.col("n"))
    rows = F.array(
        F.struct(F.lit("no_missing").alias("check"), rate.alias("observed"), k.alias("violations"),
                 F.coalesce((k == 0) & (F.col("n") > 0), F.lit(False)).alias("passed")),
        F.struct(F.lit("missing_rate").alias("check"), rate.alias("observed"), k.alias("violations"),
                 F.coalesce(rate <= max_rate, F.lit(False)).alias("passed")))
    return out.select("column", F.explode(rows).alias("_r")).select(
        "_r.check", "column", F.col("_r.observed").cast("double").alias("observed"), "_r.violations", "_r.passed")


def domain_report(df: DataFrame, columns: Sequence[str], nulls_violate: Sequence[str]) -> DataFrame:
    """Values outside {0, 1}; for columns in ``nulls_violate`` nulls (and NaN) count too.

    observed = number of distinct non-null values.
    """
    rules = []
    for c in columns:
        value = clean(c)
        outside = value.isNotNull() & ~value.isin(0.0, 1.0)
        if c in nulls_violate:
            outside = outside | value.isNull()
        rules.append(Rule("binary_domain", c, F.lit(0), _count_if(outside)))
    viol = report(df, rules).select("column", "violations", "passed")
    dist = distinct_counts(df, columns, clean_nan=False)
    return viol.join(dist, "column").select(F.lit("binary_domain").alias("check"), "column",
                                            F.col("distinct").cast("double").alias("observed"),
                                            "violations", "passed")


# Feature bounds (lower, upper, lower_inclusive), None for an open side.
RANGE_BOUNDS = {
    "age": (18, 100, True),
    "avg_loan_lmt": (0, None, True),
    "debit_credit_ratio": (0, None, True),
    "utilization_ratio": (0, None, True),
    "loan_gap": (0, None, True),
    "tenure_to_bank": (0, None, False),
    "spend_velocity": (0, 10, True),
    "momentum_score": (0, 5, True),
}


def range_rules(bounds: dict = RANGE_BOUNDS) -> list[Rule]:
    rules = []
    for c, (lo, hi, lo_inclusive) in bounds.items():
        v = clean(c)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | ((v < lo) if lo_inclusive else (v <= lo))
        if hi is not None:
            bad = bad | (v > hi)
        rules.append(Rule("range", c, F.min(v), _count_if(v.isNotNull() & bad)))
    return rules


# Row-wise rules across columns.
PREDICATES = {"max_loan_ge_avg": ("max_loan_lmt", ">=", "avg_loan_lmt")}


def predicate_rules(predicates: dict = PREDICATES) -> list[Rule]:
    ops = {">=": lambda a, b: a >= b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b}
    rules = []
    for name, (a, op, b) in predicates.items():
        holds = F.coalesce(ops[op](clean(a), clean(b)), F.lit(False))
        bad = _count_if(~holds)
        rules.append(Rule("predicate", name, F.when(_rows() > 0, bad / _rows()), bad))
    return rules


def class_balance_rule(label: str = LABEL, lo: float = 0.01, hi: float = 0.99) -> list[Rule]:
    rate = F.avg(clean(label))
    bad = F.when(rate.isNull() | (rate < lo) | (rate > hi), 1).otherwise(0)
    return [Rule("class_balance", label, rate, bad)]


def skew_rules(columns: Sequence[str], limit: float = 1000.0) -> list[Rule]:
    """Bias-adjusted skewness G1 = g1 * sqrt(n(n-1)) / (n-2) over finite values."""
    rules = []
    for c in columns:
        v = F.when(finite(c), F.col(c).cast("double"))
        n = F.count(v).cast("double")
        g1 = F.skewness(v)
        g = (F.when(n < 3, F.lit(None).cast("double"))
             .when(F.var_pop(v) == 0, F.lit(0.0))
             .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))
        rules.append(Rule("skew", c, g, F.when(F.abs(g) >= limit, 1).otherwise(0)))
    return rules


def _long(df: DataFrame, columns: Sequence[str], extra: dict | None = None) -> DataFrame:
    """(column, value[, extras]) with NaN as null: one row per input row and column."""
    extra = extra or {}
    items = [F.struct(F.lit(c).alias("column"), clean(c).alias("value"), *[v.alias(k) for k, v in extra.items()])
             for c in columns]
    return df.select(F.explode(F.array(*items)).alias("_x")).select("_x.*")


def _stack_report(stats: DataFrame, check: str, columns: Sequence[str], observed, violations) -> DataFrame:
    names = stats.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(stats, "column", "left")
    v = violations.cast("long")
    return out.select(F.lit(check).alias("check"), "column", observed.cast("double").alias("observed"),
                      v.alias("violations"), F.coalesce(v == 0, F.lit(False)).alias("passed"))


def skew_report(df: DataFrame, columns: Sequence[str], limit: float = 1000.0) -> DataFrame:
    """Bias-adjusted skewness per column from one unpivot and a small grouped aggregate.

    The same statistics as ``skew_rules``; grouping by column keeps the
    generated code small however many columns are checked.
    """
    long = _long(df, columns).where(finite("value"))
    stats = long.groupBy("column").agg(F.count("value").cast("double").alias("n"), F.skewness("value").alias("g1"),
                                       F.var_pop("value").alias("m2"))
    n = F.col("n")
    g = (F.when(n.isNull() | (n < 3), F.lit(None).cast("double")).when(F.col("m2") == 0, F.lit(0.0))
         .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    stats = stats.withColumn("g", g)
    return _stack_report(stats, "skew", columns, F.col("g"), F.when(F.abs(F.col("g")) >= limit, 1).otherwise(0))


def label_correlation_report(df: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Pearson correlation of each column with the label from one unpivot and a grouped aggregate."""
    long = _long(df, columns, {"y": clean(label)})
    stats = long.groupBy("column").agg(pearson(F.col("value"), F.col("y")).alias("r"))
    return _stack_report(stats, "label_correlation", columns, F.col("r"),
                         F.when(F.col("r") > -1, 0).otherwise(1))


def label_correlation_rules(columns: Sequence[str], label: str = LABEL) -> list[Rule]:
    rules = []
    for c in columns:
        r = pearson(clean(c), clean(label))
        rules.append(Rule("label_correlation", c, r, F.when(r > -1, 0).otherwise(1)))
    return rules


def all_zero_rules(interactions: Sequence[str]) -> list[Rule]:
    rules = []
    for c in interactions:
        nonzero = _count_if(clean(c).isNotNull() & (clean(c) != 0))
        rules.append(Rule("all_zero", c, nonzero, F.when(nonzero == 0, 1).otherwise(0)))
    return rules


def constant_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns with at most one distinct value (null and NaN not counted)."""
    d = distinct_counts(df, columns)
    bad = F.when(F.col("distinct") <= 1, 1).otherwise(0).cast("long")
    return d.select(F.lit("constant").alias("check"), "column", F.col("distinct").cast("double").alias("observed"),
                    bad.alias("violations"), (bad == 0).alias("passed"))


def degenerate_report(df: DataFrame, columns: Sequence[str], interactions: Sequence[str]) -> DataFrame:
    return constant_report(df, columns).unionByName(report(df, all_zero_rules(interactions)))


def duplicates_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows minus distinct rows over ``columns``: each repeat after the first counts once.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    both = df.groupBy(*columns).agg(_rows().alias("_c")).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("n"), _rows().alias("d"))
    v = (F.col("n") - F.col("d")).cast("long")
    return both.select(F.lit("duplicates").alias("check"), F.lit("").alias("column"),
                       F.when(F.col("n") > 0, v / F.col("n")).alias("observed"), v.alias("violations"),
                       (v == 0).alias("passed"))


def schema_report(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                  keys: Sequence[str] = ("customer_id", "split")) -> DataFrame:
    """Required columns, feature count, numeric features, label presence and non-emptiness."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    required = list(features) + [label]
    present = sum(1 for c in required if c in fields)
    feature_cols = [c for c in fields if c not in set(keys) | {label}]
    numeric = sum(1 for c in features if c in fields and isinstance(fields[c], NumericType))
    has_label = 1 if label in fields else 0
    fixed = [
        ("required_columns", float(present), len(required) - present),
        ("feature_count", float(len(feature_cols)), 0 if len(feature_cols) == len(features) else 1),
        ("numeric_features", float(numeric), len(features) - numeric),
        ("label_present", float(has_label), 1 - has_label),
    ]
    spark = df.sparkSession
    static = spark.createDataFrame(
        [(c, "", o, v, v == 0) for c, o, v in fixed], "check string, column string, observed double, "
                                                       "violations bigint, passed boolean")
    n = df.agg(_rows().alias("n")).select(
        F.lit("non_empty").alias("check"), F.lit("").alias("column"), F.col("n").cast("double").alias("observed"),
        F.when(F.col("n") > 0, 0).otherwise(1).cast("long").alias("violations"), (F.col("n") > 0).alias("passed"))
    return static.unionByName(n)


def split_consistency_report(df: DataFrame, label: str = LABEL, a: str = "train", b: str = "valid",
                             max_gap: float = 0.05) -> DataFrame:
    """Target rate of each split, columns filled in only one of them, and the rate gap."""
    cols = [c for c in df.columns if c != "split"]
    in_a, in_b = F.col("split") == a, F.col("split") == b
    aggs = [F.avg(F.when(in_a, clean(label))).alias("ra"), F.avg(F.when(in_b, clean(label))).alias("rb")]
    for i, c in enumerate(cols):
        aggs += [F.max(F.when(in_a & F.col(c).isNotNull(), 1).otherwise(0)).alias(f"a{i}"),
                 F.max(F.when(in_b & F.col(c).isNotNull(), 1).otherwise(0)).alias(f"b{i}")]
    wide = df.where(in_a | in_b).agg(*aggs)
    one_sided = sum((F.col(f"a{i}") != F.col(f"b{i}")).cast("long") for i in range(len(cols)))
    gap = F.abs(F.col("ra") - F.col("rb"))
    gap_bad = F.when(gap.isNull() | (gap >= max_gap), 1).otherwise(0).cast("long")
    rows = F.array(
        F.struct(F.lit("target_rate").alias("check"), F.lit(a).alias("column"), F.col("ra").alias("observed"),
                 F.lit(0).cast("long").alias("violations"), F.lit(True).alias("passed")),
        F.struct(F.lit("target_rate").alias("check"), F.lit(b).alias("column"), F.col("rb").alias("observed"),
                 F.lit(0).cast("long").alias("violations"), F.lit(True).alias("passed")),
        F.struct(F.lit("same_columns").alias("check"), F.lit("").alias("column"),
                 one_sided.cast("double").alias("observed"), one_sided.cast("long").alias("violations"),
                 (one_sided == 0).alias("passed")),
        F.struct(F.lit("target_rate_gap").alias("check"), F.lit("").alias("column"), gap.alias("observed"),
                 gap_bad.alias("violations"), (gap_bad == 0).alias("passed")),
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def conditional_target_rate(df: DataFrame, flags: Sequence[str] = FLAG_FEATURES, label: str = LABEL) -> DataFrame:
    aggs = []
    for i, f in enumerate(flags):
        on = (clean(f) == 1) & clean(label).isNotNull()
        aggs += [_count_if(on).alias(f"r{i}"), _count_if(on & (clean(label) == 1)).alias(f"p{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f"r{i}").cast("long").alias("rows"),
                              F.col(f"p{i}").cast("long").alias("positives")) for i, f in enumerate(flags)])
    out = wide.select(F.explode(rows).alias("r")).select("r.*")
    return out.withColumn("rate", F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")))


def suite(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """The full rule suite over an engineered table, one report row per check and column.

    Rules that are plain aggregates share a few passes; distinct counts share
    one unpivot; duplicates and split consistency take a pass each.  The
    engineered table is persisted because every part reads it.
    """
    df = df.persist()
    fused = range_rules() + predicate_rules() + class_balance_rule(label) + all_zero_rules(INTERACTION_FEATURES)
    parts = [schema_report(df, features, label), missing_report(df, list(features) + [label]), report(df, fused),
             skew_report(df, NON_BINARY_FEATURES), label_correlation_report(df, features, label),
             domain_report(df, BINARY_FEATURES + [label], FLAG_FEATURES + [label]),
             constant_report(df, NON_BINARY_FEATURES),
             duplicates_report(df, list(features) + [label]), split_consistency_report(df, label)]
    out = parts[0].select(*REPORT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*REPORT_COLUMNS))
    return out
