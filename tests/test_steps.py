"""Single-step jobs against their SQL definition (one operator each over the project tables)."""

from __future__ import annotations

import pytest

from ledgerflow.plans.artists import steps as artist_steps
from ledgerflow.plans.customers import steps as customer_steps
from ledgerflow.plans.retail import steps as retail_steps
from ledgerflow.plans.sql import load_sql
from ledgerflow.plans.taxi import steps as taxi_steps
from ledgerflow.plans.trades import steps as trade_steps

from .compare import assert_matches_sql

STEPS = [
    (trade_steps, "ledgerflow.plans.trades", name) for name in (
        "scan_table", "table_namespace", "table_create_drop", "matview_create", "cluster_by_key", "project_alias",
        "filter_compare", "filter_boolean", "filter_like", "filter_in", "join_inner", "compare_all",
        "scalar_subquery", "agg_sum", "agg_count", "agg_having", "sort_desc", "limit_rows", "fn_arithmetic",
        "fn_round_numeric", "fn_case", "fn_nullif", "fn_coalesce", "fn_concat", "fn_length", "insert_defaults",
        "write_jdbc_append")
] + [
    (taxi_steps, "ledgerflow.plans.taxi", name) for name in (
        "scan_parquet", "write_csv", "write_parquet", "stage_files", "copy_into", "full_refresh", "drop_missing",
        "drop_duplicates", "load_metrics")
] + [(customer_steps, "ledgerflow.plans.customers", "drop_columns")] + [
    (retail_steps, "ledgerflow.plans.retail", name) for name in ("rename_columns", "cast_columns", "fn_parse_timestamp")
] + [(artist_steps, "ledgerflow.plans.artists", name) for name in ("fn_json_fields", "fn_explode", "fn_array_join")]


def test_stacking_by_name_matches_filter(spark, small_dir):
    assert_matches_sql(trade_steps.concat_frames_by_name(spark, small_dir), small_dir,
                       load_sql("ledgerflow.plans.trades", "concat_frames"))
