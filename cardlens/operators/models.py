"""Fitting, persistence and scoring of models.

The logistic baseline is MLlib's.  Boosted trees (``operators.boosting``) are
a table of nodes (split feature, threshold, children, leaf value, row count,
gain).  It is broadcast, since its size is bounded by rounds x leaves, and
evaluated with numpy inside ``mapInPandas`` to get the margin after every
round, which gives the validation learning curve, scoring cut at the best
round, gain importance and tree Shapley values.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.session import ship_package
from cardlens.sources.tables import read_if_written


@dataclass(frozen=True)
class BoostParams:
    """Boosted-tree settings.

    ``leaves`` bounds each tree, and ``depth`` too unless it is 0.  Fitting ends after ``max_rounds``, or after
    ``patience`` rounds in a row without a better model (0: never before).
    """
    max_rounds: int = 1000
    leaves: int = 31
    depth: int = 0
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    min_rows_per_leaf: int = 200
    patience: int = 100
    seed: int = 42

    def key(self) -> str:
        return "-".join(str(v) for v in (self.max_rounds, self.leaves, self.depth, self.learning_rate, self.row_sampling,
                                          self.column_sampling, self.min_rows_per_leaf, self.patience, self.seed))


CHAMPION = BoostParams()
CHALLENGER = BoostParams(max_rounds=300, leaves=16, depth=4, min_rows_per_leaf=1, patience=0)
RANKING = BoostParams(max_rounds=800, leaves=32, depth=5)


def with_label(df: DataFrame, label: str = "target") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def fit_logistic(train: DataFrame, features: Sequence[str], max_iter: int = 500) -> tuple[PipelineModel, float]:
    """L2 logistic regression minimising summed log loss + 0.5 ||w||^2 (intercept free).

    MLlib minimises the mean loss + regParam / 2 ||w||^2, so regParam = 1 / n.
    """
    data = with_label(train).select(*features, "label").persist()
    n = data.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=1.0 / max(n, 1),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-10)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), lr])
    start = time.time()
    model = pipe.fit(data)
    seconds = time.time() - start
    data.unpersist()
    return model, seconds


def exact_logistic(data: DataFrame, features: Sequence[str], weights: np.ndarray, label: str = "target",
                   tolerance: float = 1e-10, max_steps: int = 50) -> np.ndarray:
    """Newton steps from ``weights`` (the intercept last) to the minimum that ``fit_logistic`` approaches.

    Tasks sum the gradient and the curvature over their rows; only these sums, whose number depends on the features
    alone, leave the tasks.
    """
    ship_package(data.sparkSession)
    n = len(features) + 1

    def sums(at: np.ndarray):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((n + 1, n))
            for rows in batches:
                x = np.column_stack([rows[list(features)].to_numpy(float), np.ones(len(rows))])
                p = 1 / (1 + np.exp(-np.clip(x @ at, -700, 700)))
                total[0] += (p - rows[label].to_numpy(float)) @ x
                total[1:] += (x * (p * (1 - p))[:, None]).T @ x
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})
        return add

    penalty = np.append(np.ones(n - 1), 0.0)
    for _ in range(max_steps):
        found = data.select(*features, label).mapInPandas(sums(weights), "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
        total = found.toPandas().sort_values("at")["value"].to_numpy().reshape(n + 1, n)
        step = np.linalg.solve(total[1:] + np.diag(penalty), total[0] + penalty * weights)
        weights = weights - step
        if np.abs(step).max() < tolerance:
            return weights
    raise RuntimeError(f"No minimum found in {max_steps} steps")


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Adds the model's probability of class 1."""
    scored = model.transform(df)
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array("probability").getItem(1).alias(out))


# ---------------------------------------------------------------- persistence


def save_model(model: PipelineModel, path: str, features: Sequence[str], meta: dict | None = None) -> None:
    """Save the fitted pipeline with its ordered input columns and any extra metadata."""
    model.write().overwrite().save(os.path.join(path, "model"))
    save_info(path, {"features": list(features), **(meta or {})})


def save_info(path: str, info: dict) -> None:
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(info),)], "meta string").coalesce(1).write.mode("overwrite").json(
        os.path.join(path, "meta"))


def load_model(path: str) -> tuple[PipelineModel, dict]:
    spark = SparkSession.getActiveSession()
    model = PipelineModel.load(os.path.join(path, "model"))
    return model, saved_info(path)


def saved_info(path: str) -> dict | None:
    """What was saved beside the model at ``path``, or None if no model is there.

    It is written last, so a model with it is complete.
    """
    spark = SparkSession.getActiveSession()
    if read_if_written(spark, os.path.join(path, "meta", "_SUCCESS"), "text") is None:
        return None
    return json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])


def check_inputs(df: DataFrame, features: Sequence[str]) -> None:
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks model columns: {missing}")


# ---------------------------------------------------------------- tree tables


@dataclass
class Forest:
    """Arrays of a boosted forest: per tree, nodes indexed by node id."""
    feature: np.ndarray     # (T, N) split feature index, -1 for leaves
    threshold: np.ndarray   # (T, N)
    left: np.ndarray        # (T, N) child ids, -1 for leaves
    right: np.ndarray
    value: np.ndarray       # (T, N) node prediction (leaf value for leaves)
    cover: np.ndarray       # (T, N) training rows reaching the node
    gain: np.ndarray        # (T, N) impurity gain of the split
    weights: np.ndarray     # (T,)
    depth: int             # bound on the levels to descend (nodes per tree)

    @property
    def rounds(self) -> int:
        return len(self.weights)


_NODES = ["feature", "threshold", "left", "right", "value", "cover", "gain"]


def save_forest(forest: Forest, path: str, features: Sequence[str], meta: dict | None = None) -> None:
    """Save boosted trees as a table with one row per tree and node, with their ordered input columns and any extra metadata."""
    spark = SparkSession.getActiveSession()
    tree, node = (x.ravel() for x in np.indices(forest.feature.shape))
    rows = pd.DataFrame({"tree": tree, "node": node, **{c: getattr(forest, c).ravel() for c in _NODES}, "weight": forest.weights[tree]})
    spark.createDataFrame(rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "trees"))
    save_info(path, {"features": list(features), **(meta or {})})


def load_forest(path: str) -> tuple[Forest, dict]:
    spark = SparkSession.getActiveSession()
    rows = spark.read.parquet(os.path.join(path, "trees")).toPandas().sort_values(["tree", "node"])
    nodes = int(rows["node"].max()) + 1
    columns = [rows[c].to_numpy().reshape(-1, nodes) for c in _NODES]
    return Forest(*columns, rows["weight"].to_numpy()[::nodes], nodes), saved_info(path)


def leaf_values(forest: Forest, x: np.ndarray, rounds: int | None = None) -> np.ndarray:
    """(rows, T) node prediction reached in every tree; x <= threshold goes left."""
    t_count = forest.rounds if rounds is None else rounds
    x = np.asfortranarray(x)  # each feature's values side by side
    out = np.empty((t_count, x.shape[0])).T
    for t in range(t_count):
        inside = [(0, np.arange(x.shape[0]))]
        while inside:
            node, rows = inside.pop()
            f = forest.feature[t, node]
            if f < 0:
                out[rows, t] = forest.value[t, node]
            elif len(rows):
                goes_left = x[:, f].take(rows) <= forest.threshold[t, node]
                inside += [(forest.left[t, node], rows.compress(goes_left)), (forest.right[t, node], rows.compress(~goes_left))]
    return out


def margins(forest: Forest, x: np.ndarray, rounds: int | None = None) -> np.ndarray:
    """Weighted tree sum after the first ``rounds`` trees (half the log-odds)."""
    lv = leaf_values(forest, x, rounds)
    w = forest.weights[:lv.shape[1]]
    return lv @ w


def probability(margin: np.ndarray) -> np.ndarray:
    """Probability of class 1; the margin is half its log-odds."""
    return 1.0 / (1.0 + np.exp(-2.0 * margin))


def score_rounds(df: DataFrame, forest: Forest, features: Sequence[str], keys: Sequence[str], rounds: int,
                 out: str = "score") -> DataFrame:
    """Adds the probability of the forest cut after ``rounds`` trees (numpy per Arrow batch)."""
    ship_package(df.sparkSession)
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(forest)
    features = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            res = pdf[list(keys)].copy()
            res[out] = probability(margins(f, x, rounds))
            yield res

    schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys) + f", {out} double"
    return df.select(*keys, *features).mapInPandas(run, schema)


def round_margins(df: DataFrame, forest: Forest, features: Sequence[str], keys: Sequence[str],
                  rounds: int | None = None) -> DataFrame:
    """One row per input row and round r = 1..rounds with the margin after r trees."""
    ship_package(df.sparkSession)
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(forest)
    features = list(features)
    n_rounds = forest.rounds if rounds is None else rounds

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            cum = np.cumsum(leaf_values(f, x, n_rounds) * f.weights[:n_rounds], axis=1)
            rep = pdf[list(keys)].loc[pdf.index.repeat(n_rounds)].reset_index(drop=True)
            rep["round"] = np.tile(np.arange(1, n_rounds + 1, dtype="int32"), len(pdf))
            rep["margin"] = cum.ravel()
            yield rep

    schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys) + ", round int, margin double"
    return df.select(*keys, *features).mapInPandas(run, schema)


def round_margin_counts(df: DataFrame, forest: Forest, features: Sequence[str], label: str = "target",
                        low: int = 0, high: int | None = None) -> DataFrame:
    """Per round r (``low`` < r <= ``high``) and distinct margin after r trees: rows and positives, combined inside each batch.

    Equal margins of a round are counted together before anything leaves the
    task, so early rounds (few leaf combinations) shrink to a handful of rows;
    summing these counts per (round, margin) gives exact per-round metrics.
    """
    ship_package(df.sparkSession)
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(forest)
    features = list(features)
    high = forest.rounds if high is None else high

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            y = pdf[label].to_numpy(dtype="int64")
            cum = np.cumsum(leaf_values(f, x, high) * f.weights[:high], axis=1)[:, low:]
            frame = pd.DataFrame({"round": np.tile(np.arange(low + 1, high + 1, dtype="int32"), len(pdf)),
                                  "margin": cum.ravel(), "pos": np.repeat(y, high - low)})
            grouped = frame.groupby(["round", "margin"], sort=False)["pos"].agg(["size", "sum"]).reset_index()
            yield grouped.rename(columns={"size": "rows", "sum": "pos"}).astype({"rows": "int64", "pos": "int64"})

    schema = "round int, margin double, rows bigint, pos bigint"
    return df.select(label, *features).where(F.col(label).isNotNull()).mapInPandas(run, schema)


def round_aucs(df: DataFrame, forest: Forest, features: Sequence[str], label: str = "target",
               low: int = 0, high: int | None = None, rows_per_range: int = 1_000_000) -> pd.DataFrame:
    """Exact AUC (ties count half) after each round above ``low`` up to ``high``.

    A round's margins are compared in ranges of about ``rows_per_range`` rows, each in a task of its own.  A sample only
    finds where to cut the ranges; every row counts.
    """
    ship_package(df.sparkSession)
    features, high = list(features), forest.rounds if high is None else high
    df = df.select(F.col(label).cast("long").alias("_y"), *features).where("_y is not null")
    bc = df.sparkSession.sparkContext.broadcast(forest)

    def after_rounds(f: Forest, rows: pd.DataFrame) -> np.ndarray:
        values = leaf_values(f, rows[features].to_numpy(dtype="float64"), high)
        return np.cumsum(values * f.weights[:high], axis=1)[:, low:].T

    n = df.count()
    ranges = max(1, -(-n // rows_per_range))
    cuts = np.zeros((high - low, 0))
    if ranges > 1:
        sample = df.sample(min(1.0, 200 * ranges / n), seed=7).toPandas()
        if len(sample):
            cuts = np.quantile(after_rounds(forest, sample), np.arange(1, ranges) / ranges, axis=1).T

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            y, out = rows["_y"].to_numpy(), []
            for i, margin in enumerate(after_rounds(bc.value, rows)):
                margin, at = np.unique(margin, return_inverse=True)
                pos = np.bincount(at, y, len(margin)).astype(np.int64)
                neg = np.bincount(at, minlength=len(margin)) - pos
                ends = [0, *np.searchsorted(margin, cuts[i], "right"), len(margin)]
                out += [(low + i + 1, k, *(c[a:b].tobytes() for c in (margin, pos, neg)))
                        for k, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            yield pd.DataFrame(out, columns=["round", "range", "margin", "pos", "neg"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        margin, pos, neg = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("margin", float), ("pos", np.int64), ("neg", np.int64)))
        order = np.argsort(margin)
        starts = np.flatnonzero(np.diff(margin[order], prepend=np.nan) != 0)
        pos, neg = np.add.reduceat(pos[order], starts), np.add.reduceat(neg[order], starts)
        below = np.cumsum(neg) - neg
        return pd.DataFrame({"round": rows["round"][:1], "range": rows["range"][:1], "pos": pos.sum(), "neg": neg.sum(),
                             "twice": (pos * (2 * below + neg)).sum()})

    parts = df.mapInPandas(count, "round int, range int, margin binary, pos binary, neg binary")
    found = (parts.groupBy("round", "range").applyInPandas(compare, "round int, range int, pos long, neg long, twice long")
             .toPandas().sort_values(["round", "range"]))
    found["twice"] += 2 * found["pos"] * (found.groupby("round")["neg"].cumsum() - found["neg"])
    total = found.groupby("round")[["pos", "neg", "twice"]].sum()
    pairs = total["pos"].astype(float) * total["neg"]
    return (total["twice"] / 2 / pairs.where(pairs > 0)).rename("valid_auc").reset_index()


def patience_curve(aucs: Sequence[float | None], patience: int, max_rounds: int) -> tuple[int, int]:
    """(best_round, last_round): the first round with the highest AUC so far; the curve ends
    ``patience`` rounds after the best without improvement, or at ``max_rounds``."""
    best, best_auc = 1, None
    last = 0
    for r, a in enumerate(aucs[:max_rounds], start=1):
        last = r
        if a is not None and (best_auc is None or a > best_auc):
            best, best_auc = r, a
        if patience and r - best >= patience:
            break
    return best, last


def gain_table(forest: Forest, features: Sequence[str], rounds: int) -> pd.DataFrame:
    """Total loss reduction (gain times rows at the node) per feature over the first ``rounds`` trees."""
    feat, gain, cover = forest.feature[:rounds], forest.gain[:rounds], forest.cover[:rounds]
    totals = np.zeros(len(features))
    mask = feat >= 0
    np.add.at(totals, feat[mask], (gain * cover)[mask])
    return pd.DataFrame({"feature": list(features), "gain": totals})
