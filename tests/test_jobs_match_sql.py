"""Compare each batch job with its reference SQL query. Incremental and streaming jobs are tested separately."""

import pytest

from claimtally.plans import (
    builds,
    builds_sql,
    code_quality,
    code_quality_sql,
    cost,
    cost_sql,
    examples,
    linkage,
    linkage_sql,
    membership,
    membership_sql,
    reconciliation,
    reconciliation_sql,
    views,
    views_sql,
)
from tests.comparison import assert_matches_sql

JOBS = [
    (examples.monthly_summary, builds_sql.MONTHLY_SUMMARY),
    (examples.mapping_validity_monthly, builds_sql.MAPPING_VALIDITY_MONTHLY),
    (builds.output_data_tests, builds_sql.OUTPUT_DATA_TESTS),
    (builds.output_test_failures, builds_sql.OUTPUT_TEST_FAILURES),
    (examples.summary_csv_export, builds_sql.MONTHLY_SUMMARY),
    (examples.validity_csv_export, builds_sql.MAPPING_VALIDITY_MONTHLY),
    (builds.code_set_union, builds_sql.CODE_SET_UNION),
    (examples.summary_filtered, views_sql.SUMMARY_FILTERED),
    (examples.validity_filtered, views_sql.VALIDITY_FILTERED),
    (views.summary_trend, views_sql.SUMMARY_TREND),
    (views.validity_trend, views_sql.VALIDITY_TREND),
    (views.summary_rollup, views_sql.SUMMARY_ROLLUP),
    (views.validity_rollup, views_sql.VALIDITY_ROLLUP),
    (views.monthly_summary_merged_blanks, views_sql.MONTHLY_SUMMARY_MERGED_BLANKS),
    (views.mapping_validity_distinct_codes, views_sql.MAPPING_VALIDITY_DISTINCT_CODES),
    (views.shareable_summary, views_sql.SHAREABLE_SUMMARY),
    (views.enrolled_claim_lines, views_sql.ENROLLED_CLAIM_LINES),
    (views.claim_line_field_status, views_sql.CLAIM_LINE_FIELD_STATUS),
    (views.pharmacy_line_status, views_sql.PHARMACY_LINE_STATUS),
    (reconciliation.input_quarantine, reconciliation_sql.INPUT_QUARANTINE),
    (reconciliation.input_column_profile, reconciliation_sql.INPUT_COLUMN_PROFILE),
    (reconciliation.claim_drop_waterfall, reconciliation_sql.CLAIM_DROP_WATERFALL),
    (
        reconciliation.pharmacy_drop_waterfall,
        reconciliation_sql.PHARMACY_DROP_WATERFALL,
    ),
    (
        reconciliation.group_spelling_variants,
        reconciliation_sql.GROUP_SPELLING_VARIANTS,
    ),
    (
        reconciliation.enrollment_month_faults,
        reconciliation_sql.ENROLLMENT_MONTH_FAULTS,
    ),
    (reconciliation.unenrolled_claims, reconciliation_sql.UNENROLLED_CLAIMS),
    (
        reconciliation.input_core_monthly_tieout,
        reconciliation_sql.INPUT_CORE_MONTHLY_TIEOUT,
    ),
    (reconciliation.input_core_line_diff, reconciliation_sql.INPUT_CORE_LINE_DIFF),
    (reconciliation.summary_restatement, reconciliation_sql.SUMMARY_RESTATEMENT),
    (reconciliation.feed_coverage_gaps, reconciliation_sql.FEED_COVERAGE_GAPS),
    (
        reconciliation.suspected_duplicate_claims,
        reconciliation_sql.SUSPECTED_DUPLICATE_CLAIMS,
    ),
    (reconciliation.split_claims, reconciliation_sql.SPLIT_CLAIMS),
    (reconciliation.reversal_matching, reconciliation_sql.REVERSAL_MATCHING),
    (membership.enrollment_spans, membership_sql.ENROLLMENT_SPANS),
    (membership.enrollment_roll_forward, membership_sql.ENROLLMENT_ROLL_FORWARD),
    (membership.enrollment_conflicts, membership_sql.ENROLLMENT_CONFLICTS),
    (cost.yearly_summary_cube, cost_sql.YEARLY_SUMMARY_CUBE),
    (cost.rolling_12_month_summary, cost_sql.ROLLING_12_MONTH_SUMMARY),
    (cost.summary_period_changes, cost_sql.SUMMARY_PERIOD_CHANGES),
    (cost.monthly_metric_outliers, cost_sql.MONTHLY_METRIC_OUTLIERS),
    (cost.pmpm_trend_forecast, cost_sql.PMPM_TREND_FORECAST),
    (cost.total_cost_pmpm, cost_sql.TOTAL_COST_PMPM),
    (cost.member_cost_concentration, cost_sql.MEMBER_COST_CONCENTRATION),
    (cost.claim_lag_triangle, cost_sql.CLAIM_LAG_TRIANGLE),
    (cost.completed_paid_estimate, cost_sql.COMPLETED_PAID_ESTIMATE),
    (code_quality.top_invalid_codes, code_quality_sql.TOP_INVALID_CODES),
    (code_quality.invalid_code_repairs, code_quality_sql.INVALID_CODE_REPAIRS),
    (code_quality.invalid_code_suggestions, code_quality_sql.INVALID_CODE_SUGGESTIONS),
    (code_quality.drg_type_mismatches, code_quality_sql.DRG_TYPE_MISMATCHES),
    (code_quality.npi_failure_reasons, code_quality_sql.NPI_FAILURE_REASONS),
    (
        code_quality.hidden_codes_by_claim_type,
        code_quality_sql.HIDDEN_CODES_BY_CLAIM_TYPE,
    ),
    (code_quality.repeated_code_inflation, code_quality_sql.REPEATED_CODE_INFLATION),
    (code_quality.code_release_impact, code_quality_sql.CODE_RELEASE_IMPACT),
    (code_quality.validity_drop_alerts, code_quality_sql.VALIDITY_DROP_ALERTS),
    (code_quality.code_mix_drift, code_quality_sql.CODE_MIX_DRIFT),
    (code_quality.paid_by_field_status, code_quality_sql.PAID_BY_FIELD_STATUS),
    (code_quality.group_health_scorecard, code_quality_sql.GROUP_HEALTH_SCORECARD),
    (code_quality.clean_claim_rate, code_quality_sql.CLEAN_CLAIM_RATE),
    (
        code_quality.billing_provider_scorecard,
        code_quality_sql.BILLING_PROVIDER_SCORECARD,
    ),
    (code_quality.field_failure_patterns, code_quality_sql.FIELD_FAILURE_PATTERNS),
    (linkage.claim_adjustment_chains, linkage_sql.CLAIM_ADJUSTMENT_CHAINS),
    (linkage.person_identity_clusters, linkage_sql.PERSON_IDENTITY_CLUSTERS),
    (linkage.provider_affiliation_groups, linkage_sql.PROVIDER_AFFILIATION_GROUPS),
    (examples.extract_review, views_sql.EXTRACT_REVIEW),
    (examples.tested_feed_release, builds_sql.TESTED_FEED_RELEASE),
    (code_quality.claim_repair_run, code_quality_sql.CLAIM_REPAIR_RUN),
    (views.summary_history, views_sql.SUMMARY_HISTORY),
    (
        reconciliation.pharmacy_reversal_matching,
        reconciliation_sql.PHARMACY_REVERSAL_MATCHING,
    ),
    (
        reconciliation.summary_spelling_inflation,
        reconciliation_sql.SUMMARY_SPELLING_INFLATION,
    ),
]
MAIN_BUILDS = JOBS[:2]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize(
        ("job", "sql"), jobs, ids=[job.__name__ for job, _ in jobs]
    )


@parametrize_jobs(JOBS)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, job, sql):
    assert assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql) > 0


@parametrize_jobs(MAIN_BUILDS)
def test_matches_sql_on_realistic_data(spark, sample_dir, job, sql):
    assert assert_matches_sql(job(spark, sample_dir), sample_dir, sql) > 0
