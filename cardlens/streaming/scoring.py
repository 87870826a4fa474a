"""Scoring requests as a stream with the model in Production at the start of each micro-batch.

Each micro-batch looks up the serving version in the registry log, loads it
from the model store, and keeps the previous model when that version cannot
be loaded.  Rejects, captures and scored rows are written per batch, so a
restart from the checkpoint neither loses nor repeats a request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans import scoring, training
from cardlens.plans.lifecycle import load_registered, serving_version_now
from cardlens.streaming.common import read_batches, run_available, stream_root, table_stream, without_redeliveries, write_batch


def run(spark: SparkSession, tables_dir: str, source: str | None = None, max_files: int | None = None) -> str:
    root = stream_root(spark, "score_requests", source or tables_dir)
    out = {n: os.path.join(root, n) for n in ("scored", "rejects", "captures", "served")}
    requests = without_redeliveries(table_stream(spark, source or tables_dir, "scoring_requests", max_files), "request_id")
    current = {"fit": None, "version": None}

    def score(batch: DataFrame, batch_id: int) -> None:
        version = serving_version_now(spark, tables_dir)
        if version != current["version"] or current["fit"] is None:
            fit = load_registered(spark, tables_dir, version)
            if fit is not None:
                current["fit"], current["version"] = fit, version
            elif current["fit"] is None:
                current["fit"] = training.champion(spark, tables_dir)
        fit = current["fit"]
        prepared = scoring.prepare(batch).persist()
        write_batch(scoring.rejects(prepared), out["rejects"], batch_id)
        scored = scoring.score_prepared(prepared, fit).persist()
        write_batch(scored.select(*scoring.SCORED_COLUMNS), out["scored"], batch_id)
        write_batch(scoring.captures(scored), out["captures"], batch_id)
        scored.unpersist()
        prepared.unpersist()

    run_available(requests.writeStream.foreachBatch(score), os.path.join(root, "checkpoint"))
    return out["scored"]


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted request scored by the stream, with the serving model of its batch."""
    path = run(spark, tables_dir)
    rows = read_batches(spark, path)
    if rows is None:
        return spark.createDataFrame([], "request_id bigint, customer_id string, propensity_score double, "
                                         "will_open_card boolean, threshold double, model_name string, "
                                         "model_version string")
    return rows.select(*scoring.SCORED_COLUMNS)


