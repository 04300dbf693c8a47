"""Every exactly-defined job against its reference SQL, on two kinds of input: a small
regular scale and a copy with nulls, repeated rows and repeated keys."""

import pytest

from accessflow.plans import jobs, jobs_sql
from accessflow.streaming import runs, runs_sql
from tests.conftest import duck_for, odd_folder, rows_of, sql_rows

BATCH = [
    "log_marker_filter", "log_parse_fields", "log_time_buckets", "log_trace_keys", "log_rejects",
    "ingest_reject_summary", "access_log_ingest", "access_log_ingest_merge", "access_log_hour_backfill",
    "raw_log_hourly_percentiles", "raw_log_user_agent_counts", "hourly_request_counts",
    "method_hourly_request_counts", "status_hourly_counts", "host_hourly_traffic", "user_request_counts",
    "top_paths_per_hour", "access_log_hour_scan", "access_log_newest_first", "access_log_reload_dedup",
    "hourly_latency_percentiles", "method_latency_percentiles", "path_latency_percentiles",
    "daily_latency_percentiles", "custom_level_latency_percentiles", "latency_sorted_positions",
    "hourly_latency_rollup", "percentile_rollup_upsert", "rollup_month_newest_first",
    "user_agent_hourly_counts", "user_agent_daily_counts", "user_agent_ranks_entries",
    "user_agent_month_newest_first", "user_agent_hourly_rollup", "user_agent_literal_upsert",
    "substring_line_counts", "file_substring_line_counts", "text_tokens", "text_word_counts", "top_words",
    "hourly_error_rates", "daily_percentiles_from_histograms", "user_sessions", "user_retention",
    "percentile_rollup_audit", "traffic_subtotals", "hourly_latency_shift",
    "trace_id_lookup", "peak_concurrent_requests", "uri_parameter_usage", "log_schema_profile",
    "log_load_with_rollups", "access_log_expiry",
]
STREAMS = [
    "stream_topic_subscription", "stream_batch_word_counts", "stream_latest_word_counts",
    "stream_total_word_counts", "stream_topic_word_counts", "stream_windowed_word_counts",
    "stream_batch_substring_counts", "stream_access_log_ingest", "stream_log_rejects",
    "stream_hourly_request_counts", "stream_hourly_latency_percentiles", "stream_user_agent_hourly",
    "stream_access_log_compaction", "stream_error_rate_alerts", "stream_read_progress", "stream_resend_dedup",
    "stream_alert_context", "stream_user_sessions",
]
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/sf0.001" if request.param == "sf0.001" else odd_folder(data_dir)


@pytest.mark.parametrize("name", BATCH + STREAMS)
def test_job_matches_reference_sql(spark, folder, name):
    module, sql_module = (runs, runs_sql) if name.startswith("stream_") else (jobs, jobs_sql)
    df = getattr(module, name)(spark, folder)
    got = rows_of(df)
    expected = sql_rows(duck_for(folder), getattr(sql_module, name.upper()), df.columns)
    assert got == expected, (
        f"{name}: spark-only {list((got - expected).elements())[:3]} "
        f"sql-only {list((expected - got).elements())[:3]}"
    )
