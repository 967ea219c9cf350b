"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file computes one result over the raw tables registered as views under
their own names; ``{name}`` inside a file inserts another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent

# Job name -> reference SQL file (without extension).
REFERENCE_SQL = {
    "time_spine": "grid_buckets_per_site",
    "scan_tag_readings": "converting_line_process_readings",
    "scan_historian": "headbox_pressure_series",
    "assign_bucket": "readings_floored_to_buckets",
    "bucket_avg": "tag_bucket_means",
    "series_bucket_avg": "historian_bucket_means",
    "unify_target": "bond_test_targets",
    "distinct_events": "side_rows_deduplicated",
    "sentinel_to_null": "converting_line_lot_records",
    "count_matching": "bond_tests_per_site",
    "converting_line_state": "converting_line_grid_state",
    "lot_log": "paper_machine_lot_records",
    "bond_feature_table": "bond_features_per_test",
    "minutes_since_pass": "glue_clean_clock",
    "genealogy_join": "traced_lot_pairs",
    "exclude_band": "clear_bond_tests",
    "quality_label": "labelled_bond_tests",
    "ordered_split": "development_split",
    "one_hot_machine": "machine_lot_dummies",
    "paper_machine_lot_state": "machine_state_at_lots",
    "mean_event_time": "creper_change_mean_times",
    "confusion_matrix": "storage_rule_confusion",
    "attribution_importance": "linear_attribution_importance",
    "route_by_tag": "side_rows_by_role",
    "name_tags": "process_measure_names",
    "upsample_daily": "daily_humidity_on_grid",
    "last_lot_per_bucket": "last_lot_record_per_bucket",
    "roc_auc": "storage_score_roc",
    "feature_quartiles": "training_quartile_bins",
    "asof_align": "bond_tests_with_latest_process",
    "interval_exposure": "traced_lot_exposure",
    "run_counter": "buildup_run_counter",
    "derive_features": "traced_pair_features",
    "collapse_buckets": "tested_bucket_pair_means",
    "split_profile_report": "target_bins_per_set",
    "split_drift": "weekly_feature_drift",
    "feature_target_profile": "feature_bins_vs_target",
    "lot_storage_profile": "storage_by_machine",
    "product_quality_summary": "product_outcomes",
    "attribution_breakdown": "linear_attribution_paths",
    "attribution_dependence": "storage_attribution_points",
    "attribution_summary": "linear_attribution_bins",
    "correlation_matrix": "feature_measure_correlations",
    "minutes_since_reading": "cleaning_blade_life",
    "minutes_since_event": "creper_blade_life",
    "densify_buckets": "converting_process_grid",
    "pivot_mean": "side_measures_by_time",
    "nearest_bucket_mean": "side_measures_by_nearest_bucket",
}


def _body(name: str) -> str:
    text = (FOLDER / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def load(name: str) -> str:
    """The SQL of one file with ``{other}`` references expanded."""
    return re.sub(r"\{([a-z_]+)\}", lambda m: load(m.group(1)), _body(name))


def reference_sql() -> dict[str, str]:
    return {job: load(file) for job, file in REFERENCE_SQL.items()}
