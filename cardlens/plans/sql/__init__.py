"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``NAME.sql`` describes the result of the job of the same name over the
stored tables, registered as views under their table names.  Fragments
shared by several statements are spliced in with ``%(fragment)s``.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(__file__)
FRAGMENTS = ["scored_rows", "quantile_buckets", "roc_auc", "ks_statistic", "lift_at_k", "evaluate_models",
             "decile_table", "flag_thresholds", "flag_features", "ratio_columns",
             "recent_window", "drift_values", "drift_cdf", "baseline_sigma", "top_prospects", "gender_labels"]


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def load(name: str) -> str:
    """The SQL of one job with shared fragments filled in (fragments may use earlier ones)."""
    parts: dict[str, str] = {}
    for f in FRAGMENTS:
        parts[f] = _read(f) % parts if "%(" in _read(f) else _read(f)
    return _read(name) % parts


def available() -> list[str]:
    """Jobs with an expected-result statement (fragments that are also jobs included)."""
    helpers = ("scored_rows", "flag_thresholds", "ratio_columns", "recent_window", "drift_values", "drift_cdf",
               "baseline_sigma")
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and f[:-4] not in helpers)
