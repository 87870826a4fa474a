"""Column expressions shared by the operators."""

from cardlens.functions.columns import (
    bround6, chi2_sf, erfc, finite, finite_or_null, gender_label, ks_pvalue,
    labels_text, normal_sf2, pearson, positive, safe_ratio,
)

__all__ = [
    "bround6", "chi2_sf", "erfc", "finite", "finite_or_null", "gender_label",
    "ks_pvalue", "labels_text", "normal_sf2", "pearson", "positive", "safe_ratio",
]
