"""Composable DataFrame operators: profiling, cleaning, grouping, ranking, words, upserts."""

from marquee.operators.cleaning import (
    cleaning_audit,
    column_mean,
    drop_missing,
    impute_mean,
    missing_rows,
)
from marquee.operators.grouping import group_stats
from marquee.operators.profiling import describe_numeric, null_profile, row_count, schema_report
from marquee.operators.ranking import rank_within, sort_positions, top_k, top_n_per_group
from marquee.operators.upsert import latest_per_key, upsert_latest

__all__ = [
    "cleaning_audit",
    "column_mean",
    "describe_numeric",
    "drop_missing",
    "group_stats",
    "impute_mean",
    "latest_per_key",
    "missing_rows",
    "null_profile",
    "rank_within",
    "row_count",
    "schema_report",
    "sort_positions",
    "top_k",
    "top_n_per_group",
    "upsert_latest",
]
