"""Reference SQL for the reports, for checking them against an independent engine.

Each ``.sql`` file in ``sql/`` states a report over the raw tables (registered as
views under their table names). Some build on others: ``loan_ecl`` is shared by
the provision summaries, and ``with_views`` inlines such dependencies as CTEs so
every statement stands alone.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Reports whose SQL reads the result of another report, by view name.
DEPENDS = {
    "ecl_stage_summary": ["loan_ecl"],
    "ecl_portfolio_totals": ["loan_ecl"],
    "ecl_scenario_job": ["loan_ecl"],
    "score_ladder": ["labelled_scores"],
    "auc_gini": ["labelled_scores"],
    "ks_statistic": ["score_ladder"],
    "average_precision": ["score_ladder"],
    "brier_score": ["labelled_scores"],
    "confusion_matrix": ["labelled_scores"],
    "threshold_for_recall": ["labelled_scores", "score_ladder"],
    "roc_curve": ["labelled_scores", "score_ladder"],
    "pr_curve": ["score_ladder"],
    "classifier_report": ["labelled_scores", "auc_gini", "ks_statistic", "average_precision"],
    "calibration_table": ["labelled_scores"],
    "decile_lift": ["labelled_scores"],
    "rank_lift": ["labelled_scores"],
    "precision_at_k": ["labelled_scores"],
    "review_queue": ["labelled_scores"],
    "histogram": ["labelled_scores"],
    "woe_tables": ["numeric_loan_values"],
    "iv_selection": ["woe_tables"],
    "iv_ranking": ["woe_numeric", "woe_categorical"],
    "woe_transform": ["woe_tables"],
    "feature_psi": ["numeric_loan_values"],
    "component_scores": ["connected_components"],
    "graph_summary": ["account_graph_features"],
    "ring_features_leave_one_out": ["account_graph_features"],
    "fraud_ring_job": ["connected_components"],
    "graph_feature_histogram": ["account_graph_features"],
    "validation_suite": ["pd_scored_loans"],
    "model_comparison": ["validation_suite"],
    "vintage_monitoring": ["pd_scored_loans"],
    "numeric_bins": ["numeric_loan_values"],
    "quantile_bins": ["numeric_bins"],
    "woe_numeric": ["numeric_bins"],
    "connected_components": ["shared_attribute_edges"],
    "account_graph_features": ["connected_components"],
    "suspicious_rings": ["connected_components"],
}


def read_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read().strip().rstrip(";")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _closure(name: str) -> list[str]:
    """Views ``name`` reads, directly or not, dependencies first."""
    out: list[str] = []
    for d in DEPENDS.get(name, []):
        for x in _closure(d) + [d]:
            if x not in out:
                out.append(x)
    return out


def with_views(name: str) -> str:
    """The SQL of report ``name`` with the reports it reads inlined as CTEs."""
    body = _strip_comments(read_sql(name))
    deps = _closure(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip_comments(read_sql(d))}\n)" for d in deps)
    head = body.lstrip()
    if head.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {ctes},\n{head[15:]}"
    if head.upper().startswith("WITH "):
        return f"WITH {ctes},\n{head[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
