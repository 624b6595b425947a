"""Reference SQL shipped beside the code it checks.

Each ``.sql`` file states one result in plain SQL over the raw tables (as views
named like the tables). The test suite runs them on DuckDB and compares with
the Spark functions; they are not used to compute anything.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent

REFERENCE_FILES = {
    "good_desc_rows": "operators/good_desc_rows.sql",
    "desc_quarantine": "operators/desc_quarantine.sql",
    "good_labelled_rows": "operators/good_labelled_rows.sql",
    "labelled_quarantine": "operators/labelled_quarantine.sql",
    "meta_labels": "operators/meta_labels.sql",
    "meta_quarantine": "operators/meta_quarantine.sql",
    "external_projections": "operators/external_projections.sql",
    "split_assignment": "plans/split_assignment.sql",
    "fold_assignment": "plans/fold_assignment.sql",
    "width_counts": "plans/width_counts.sql",
    "class_token_counts": "plans/class_token_counts.sql",
    "load_counts": "plans/load_counts.sql",
    "combined_lines": "plans/combined_lines.sql",
    "combine_line_counts": "plans/combine_line_counts.sql",
    "class_counts": "plans/class_counts.sql",
    "latest_model_versions": "plans/latest_model_versions.sql",
    "model_width_check": "plans/model_width_check.sql",
    "hourly_line_counts": "streaming/hourly_line_counts.sql",
}


def reference_sql(name: str) -> str:
    return (_ROOT / REFERENCE_FILES[name]).read_text()
