"""Every job with a SQL statement of what it returns matches that SQL (DuckDB) on the test tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from routewise.plans import (
    cost_reports,
    cost_reports_sql,
    features,
    features_sql,
    reports,
    reports_sql,
    retry_reports,
    retry_reports_sql,
    url_labels,
)

CASES = {
    "column_info": (reports.column_info, reports_sql.COLUMN_INFO_SQL),
    "describe_columns": (reports.describe_columns, reports_sql.DESCRIBE_COLUMNS_SQL),
    "profile_table": (reports.profile_table, reports_sql.PROFILE_TABLE_SQL),
    "correlation_matrix": (reports.correlation_matrix, reports_sql.CORRELATION_MATRIX_SQL),
    "amount_histogram": (reports.amount_histogram, reports_sql.AMOUNT_HISTOGRAM_SQL),
    "amount_median": (reports.amount_median, reports_sql.AMOUNT_MEDIAN_SQL),
    "amount_decile_success_rates": (reports.amount_decile_success_rates, reports_sql.AMOUNT_DECILE_SUCCESS_RATES_SQL),
    "category_counts": (reports.category_counts, reports_sql.CATEGORY_COUNTS_SQL),
    "flag_shares": (reports.flag_shares, reports_sql.FLAG_SHARES_SQL),
    "success_rate_by": (reports.success_rate_by, reports_sql.SUCCESS_RATE_BY_SQL),
    "overall_success_rate": (reports.overall_success_rate, reports_sql.OVERALL_SUCCESS_RATE_SQL),
    "volume_and_rate_by_hour": (reports.volume_and_rate_by_hour, reports_sql.VOLUME_AND_RATE_BY_HOUR_SQL),
    "volume_and_rate_by_weekday": (reports.volume_and_rate_by_weekday, reports_sql.VOLUME_AND_RATE_BY_WEEKDAY_SQL),
    "volume_and_rate_by_date": (reports.volume_and_rate_by_date, reports_sql.VOLUME_AND_RATE_BY_DATE_SQL),
    "hour_weekday_success_grid": (reports.hour_weekday_success_grid, reports_sql.HOUR_WEEKDAY_SUCCESS_GRID_SQL),
    "country_card_success_grid": (reports.country_card_success_grid, reports_sql.COUNTRY_CARD_SUCCESS_GRID_SQL),
    "hourly_country_share": (reports.hourly_country_share, reports_sql.HOURLY_COUNTRY_SHARE_SQL),
    "hourly_provider_share": (reports.hourly_provider_share, reports_sql.HOURLY_PROVIDER_SHARE_SQL),
    "daily_provider_share": (reports.daily_provider_share, reports_sql.DAILY_PROVIDER_SHARE_SQL),
    "weekday_card_rate": (reports.weekday_card_rate, reports_sql.WEEKDAY_CARD_RATE_SQL),
    "weekday_3ds_rate": (reports.weekday_3ds_rate, reports_sql.WEEKDAY_3DS_RATE_SQL),
    "rolling_daily_volume": (reports.rolling_daily_volume, reports_sql.ROLLING_DAILY_VOLUME_SQL),
    "day_labels": (reports.day_labels, reports_sql.DAY_LABELS_SQL),
    "first_rows": (reports.first_rows, reports_sql.FIRST_ROWS_SQL),
    "deduplicate_attempts": (reports.deduplicate_attempts, reports_sql.DEDUPLICATE_ATTEMPTS_SQL),
    "duplicate_report": (reports.duplicate_report, reports_sql.DUPLICATE_REPORT_SQL),
    "row_slice": (reports.row_slice, reports_sql.ROW_SLICE_SQL),
    "quarantine_invalid_attempts": (reports.quarantine_invalid_attempts, reports_sql.QUARANTINE_INVALID_ATTEMPTS_SQL),
    "time_since_previous": (retry_reports.time_since_previous, retry_reports_sql.TIME_SINCE_PREVIOUS_SQL),
    "detect_retries": (retry_reports.detect_retries, retry_reports_sql.DETECT_RETRIES_SQL),
    "retry_chains": (retry_reports.retry_chains, retry_reports_sql.RETRY_CHAINS_SQL),
    "psp_switch_flags": (retry_reports.psp_switch_flags, retry_reports_sql.PSP_SWITCH_FLAGS_SQL),
    "filter_retries": (retry_reports.filter_retries, retry_reports_sql.FILTER_RETRIES_SQL),
    "retry_gap_histogram": (retry_reports.retry_gap_histogram, retry_reports_sql.RETRY_GAP_HISTOGRAM_SQL),
    "slow_retry_gap_counts": (retry_reports.slow_retry_gap_counts, retry_reports_sql.SLOW_RETRY_GAP_COUNTS_SQL),
    "slow_retry_distinct_gaps": (retry_reports.slow_retry_distinct_gaps, retry_reports_sql.SLOW_RETRY_DISTINCT_GAPS_SQL),
    "slow_retry_total": (retry_reports.slow_retry_total, retry_reports_sql.SLOW_RETRY_TOTAL_SQL),
    "out_of_order_attempts": (retry_reports.out_of_order_attempts, retry_reports_sql.OUT_OF_ORDER_ATTEMPTS_SQL),
    "provider_switch_matrix": (retry_reports.provider_switch_matrix, retry_reports_sql.PROVIDER_SWITCH_MATRIX_SQL),
    "retry_chain_summary": (retry_reports.retry_chain_summary, retry_reports_sql.RETRY_CHAIN_SUMMARY_SQL),
    "success_by_retry_position": (retry_reports.success_by_retry_position, retry_reports_sql.SUCCESS_BY_RETRY_POSITION_SQL),
    "switch_effect_on_chain_success": (retry_reports.switch_effect_on_chain_success, retry_reports_sql.SWITCH_EFFECT_ON_CHAIN_SUCCESS_SQL),
    "retry_key_skew": (retry_reports.retry_key_skew, retry_reports_sql.RETRY_KEY_SKEW_SQL),
    "chain_outcome_by_first_provider": (
        retry_reports.chain_outcome_by_first_provider,
        retry_reports_sql.CHAIN_OUTCOME_BY_FIRST_PROVIDER_SQL,
    ),
    "chain_cost_by_provider_path": (
        retry_reports.chain_cost_by_provider_path,
        retry_reports_sql.CHAIN_COST_BY_PROVIDER_PATH_SQL,
    ),
    "model_features": (features.model_features, features_sql.MODEL_FEATURES_SQL),
    "analysis_features": (features.analysis_features, features_sql.ANALYSIS_FEATURES_SQL),
    "provider_model_features": (features.provider_model_features, features_sql.PROVIDER_MODEL_FEATURES_SQL),
    "fit_vocabulary": (features.fit_vocabulary, features_sql.FIT_VOCABULARY_SQL),
    "train_test_split": (features.train_test_split, features_sql.TRAIN_TEST_SPLIT_SQL),
    "retry_audit_export": (features.retry_audit_export, features_sql.RETRY_AUDIT_EXPORT_SQL),
    "provider_candidates": (features.provider_candidates, features_sql.PROVIDER_CANDIDATES_SQL),
    "provider_kpis": (cost_reports.provider_kpis, cost_reports_sql.PROVIDER_KPIS_SQL),
    "daily_provider_kpis": (cost_reports.daily_provider_kpis, cost_reports_sql.DAILY_PROVIDER_KPIS_SQL),
    "fee_schedule_comparison": (cost_reports.fee_schedule_comparison, cost_reports_sql.FEE_SCHEDULE_COMPARISON_SQL),
    "labelled_urls": (url_labels.labelled_urls, url_labels.LABELLED_URLS_SQL),
    "segment_rate_routing": (cost_reports.segment_rate_routing, cost_reports_sql.SEGMENT_RATE_ROUTING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir).sql(sql).df())
