"""Physical plans: no Python evaluation, pruned and filtered scans, top-k without a full sort."""

import contextlib
import io

import pytest

from seaway.operators import cleaning
from seaway.plans import jobs
from seaway.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


PLAIN_JOBS = [
    "typed_reports", "parse_report_time", "filter_valid_position", "filter_valid_speed", "filter_valid_mmsi",
    "fill_status", "normalize_identity", "dedupe_reports", "dedupe_reports_per_file",
    "rejection_reasons_by_file", "cleaning_audit_by_file", "cleaning_audit_total", "duplicate_key_report",
    "late_reports_by_file", "profile_raw_reports", "profile_reports_exact", "inspect_cleaned_table",
    "null_columns_store", "describe_sampled_measures", "describe_measures_full", "sample_reports_keyed",
    "daily_traffic", "hourly_traffic", "vessel_summary", "top_vessels", "geographic_traffic",
    "busiest_cells", "vessel_daily_activity", "ml_eligible_reports", "standardize_features",
    "training_cluster_sizes", "cluster_profiles", "silhouette_fixed_centres", "feed_daily_traffic",
]


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_plan(spark, tables_tiny, name):
    text = plan_text(getattr(jobs, name)(spark, tables_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "PythonUDF"):
        assert node not in text, (name, node)


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, tables_tiny):
    text = plan_text(jobs.daily_traffic_exact(spark, tables_tiny))
    assert "PushedFilters: [IsNotNull(base_date_time)]" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "vessel_name" not in read_schema and "base_date_time" in read_schema and "sog" in read_schema


def test_top_vessels_is_a_top_k(spark, tables_tiny):
    text = plan_text(jobs.top_vessels(spark, tables_tiny))
    assert "TakeOrderedAndProject" in text


def test_cleaning_shuffles_once(spark, tables_tiny):
    plan = cleaning.clean_reports(read_table(spark, tables_tiny, "ais_reports"))
    physical = plan_text(plan).split("== Physical Plan ==")[1]
    assert physical.count("Exchange hashpartitioning") == 1


def test_marts_combine_before_the_shuffle(spark, tables_tiny):
    text = plan_text(jobs.vessel_summary(spark, tables_tiny))
    assert "partial_count" in text and "partial_avg" in text


@pytest.mark.parametrize("name", PLAIN_JOBS + ["vessel_track_gaps", "implied_speed_outliers", "port_dwell_times",
                                               "upsert_store_reports", "score_reports_stored_model",
                                               "cluster_daily_mix"])
def test_no_pairwise_joins(spark, tables_tiny, name):
    text = plan_text(getattr(jobs, name)(spark, tables_tiny))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, (name, node)
