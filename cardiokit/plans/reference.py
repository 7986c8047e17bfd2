"""Reference SQL for checking jobs against an independent engine.

Each ``sql/<query>.sql`` file states, in DuckDB SQL over the stored tables
(registered as views under their names), what one job returns. Shared
table expressions live in their own files and are prefixed on demand.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Which shared table expressions each query's SQL builds on.
SHARED = {
    "clean_rows": ("drop_incomplete", "dedupe_rows", "clean_training_table", "conflicting_labels",
                   "duplicate_summary", "source_file_quality", "assemble_features",
                   "request_feature_drift", "support_vector_counts", "incremental_clean_merge"),
    "first_deliveries": ("dedupe_requests", "clamp_inputs", "clamp_audit", "input_warnings",
                         "risk_factors", "site_request_quality", "request_feature_drift"),
    "usable_scores": ("roc_auc", "youden_threshold", "binary_metrics", "evaluate_holdout_scores",
                      "confusion_matrix", "model_comparison", "metric_winners", "calibration_bins",
                      "roc_curve", "classification_report"),
    "class_quartiles": ("box_stats", "box_outliers", "violin_density"),
    "holdout_evaluation": ("binary_metrics", "evaluate_holdout_scores", "confusion_matrix",
                           "model_comparison", "metric_winners", "classification_report"),
}
FRAGMENTS = tuple(SHARED)


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def query_sql(name: str) -> str:
    """Self-contained SQL for query ``name``."""
    body = _strip_comments(_read(name))
    frags = [_strip_comments(_read(f)) for f, users in SHARED.items() if name in users]
    if not frags:
        return body
    head = "WITH " + ",\n".join(frags)
    upper = body.lstrip().upper()
    if upper.startswith("SELECT"):
        return f"{head}\n{body}"
    if upper.startswith("WITH"):
        return f"{head},\n{body.lstrip()[4:]}"
    return f"{head},\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)


def all_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in available()}
