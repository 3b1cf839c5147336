"""Each job's result equals its plain SQL statement run by DuckDB over the same tables.

Runs over the sf0.01 tables and over the small ``odd`` copy (NULLs, repeated
rows, repeated keys) when it is present.
"""

from __future__ import annotations

import os

import pytest

from agentlend.plans import bureau, bureau_sql, eligibility, eligibility_sql, offers, offers_sql, pricing, pricing_sql
from agentlend.plans import reports, reports_sql
from agentlend.streaming import jobs as streams

from helpers import duckdb_over, rows_of, sql_rows

CASES = {
    "agent_roster": (eligibility.agent_roster_job, eligibility_sql.AGENT_ROSTER_SQL),
    "agent_vintage": (reports.agent_vintage_job, eligibility_sql.AGENT_VINTAGE_SQL),
    "monthly_gtv": (reports.monthly_gtv_job, eligibility_sql.MONTHLY_GTV_SQL),
    "gtv_qualified_agents": (reports.gtv_qualified_agents_job, eligibility_sql.GTV_QUALIFIED_AGENTS_SQL),
    "live_account_count": (reports.live_account_count_job, eligibility_sql.LIVE_ACCOUNT_COUNT_SQL),
    "closed_loan_count": (reports.closed_loan_count_job, eligibility_sql.CLOSED_LOAN_COUNT_SQL),
    "monthly_max_dpd": (reports.monthly_max_dpd_job, eligibility_sql.MONTHLY_MAX_DPD_SQL),
    "repayment_stats": (reports.repayment_stats_job, eligibility_sql.REPAYMENT_STATS_SQL),
    "writeoff_flags": (reports.writeoff_flags_job, eligibility_sql.WRITEOFF_FLAGS_SQL),
    "otr_flags": (reports.otr_flags_job, eligibility_sql.OTR_FLAGS_SQL),
    "dls_flags": (reports.dls_flags_job, eligibility_sql.DLS_FLAGS_SQL),
    "agent_features": (eligibility.agent_features_job, eligibility_sql.AGENT_FEATURES_SQL),
    "eligibility_run": (eligibility.eligibility_run_job, eligibility_sql.ELIGIBILITY_RUN_SQL),
    "feature_checkpoint_reload": (eligibility.feature_checkpoint_reload_job, eligibility_sql.AGENT_FEATURES_SQL),
    "eligibility_rule_flags": (eligibility.eligibility_rule_flags_job, eligibility_sql.ELIGIBILITY_RULE_FLAGS_SQL),
    "rejection_reason_counts": (eligibility.rejection_reason_counts_job, eligibility_sql.REJECTION_REASON_COUNTS_SQL),
    "eligibility_funnel": (eligibility.eligibility_funnel_job, eligibility_sql.ELIGIBILITY_FUNNEL_SQL),
    "branch_eligibility_summary": (
        eligibility.branch_eligibility_summary_job,
        eligibility_sql.BRANCH_ELIGIBILITY_SUMMARY_SQL,
    ),
    "screened_agents": (eligibility.screened_agents_job, eligibility_sql.SCREENED_AGENTS_SQL),
    "eligibility_backfill": (eligibility.eligibility_backfill_job, eligibility_sql.ELIGIBILITY_BACKFILL_SQL),
    "branch_eligibility_trend": (eligibility.branch_eligibility_trend_job, eligibility_sql.BRANCH_ELIGIBILITY_TREND_SQL),
    "eligibility_change": (eligibility.eligibility_change_job, eligibility_sql.ELIGIBILITY_CHANGE_SQL),
    "agent_screening_outcome": (eligibility.agent_screening_outcome_job, eligibility_sql.AGENT_SCREENING_OUTCOME_SQL),
    "bureau_prefixed_references": (bureau.bureau_prefixed_references_job, bureau_sql.BUREAU_PREFIXED_REFERENCES_SQL),
    "bureau_tradeline_profile": (bureau.bureau_tradeline_profile_job, bureau_sql.BUREAU_TRADELINE_PROFILE_SQL),
    "handoff_read": (bureau.handoff_read_job, bureau_sql.HANDOFF_READ_SQL),
    "bureau_extract_ingest": (bureau.bureau_extract_ingest_job, bureau_sql.BUREAU_EXTRACT_INGEST_SQL),
    "bureau_summary": (bureau.bureau_summary_job, bureau_sql.BUREAU_SUMMARY_SQL),
    "bureau_screening_run": (bureau.bureau_screening_run_job, bureau_sql.BUREAU_SCREENING_RUN_SQL),
    "bureau_rejections": (bureau.bureau_rejections_job, bureau_sql.BUREAU_REJECTIONS_SQL),
    "bureau_unmatched_candidates": (bureau.bureau_unmatched_candidates_job, bureau_sql.BUREAU_UNMATCHED_CANDIDATES_SQL),
    "agent_loan_exposure": (bureau.agent_loan_exposure_job, bureau_sql.AGENT_LOAN_EXPOSURE_SQL),
    "topup_quote": (pricing.topup_quote_job, pricing_sql.TOPUP_QUOTE_SQL),
    "topup_pricing_run": (pricing.topup_pricing_run_job, pricing_sql.TOPUP_PRICING_RUN_SQL),
    "topup_exposure_by_grade": (pricing.topup_exposure_by_grade_job, pricing_sql.TOPUP_EXPOSURE_BY_GRADE_SQL),
    "offer_publish_run": (offers.offer_publish_run_job, offers_sql.OFFER_PUBLISH_RUN_SQL),
    "offer_limit_bounds": (offers.offer_limit_bounds_job, offers_sql.OFFER_LIMIT_BOUNDS_SQL),
    "offer_upsert": (offers.offer_upsert_job, offers_sql.OFFER_UPSERT_SQL),
    "offer_history_latest": (offers.offer_history_latest_job, offers_sql.OFFER_HISTORY_LATEST_SQL),
    "offer_duplicate_audit": (offers.offer_duplicate_audit_job, offers_sql.OFFER_DUPLICATE_AUDIT_SQL),
    "offer_batch_reconciliation": (offers.offer_batch_reconciliation_job, offers_sql.OFFER_BATCH_RECONCILIATION_SQL),
    "offer_monthly_summary": (offers.offer_monthly_summary_job, offers_sql.OFFER_MONTHLY_SUMMARY_SQL),
    "snapshot_completeness": (reports.snapshot_completeness_job, reports_sql.SNAPSHOT_COMPLETENESS_SQL),
    "snapshot_window": (reports.snapshot_window_job, reports_sql.SNAPSHOT_WINDOW_SQL),
    "month_labels": (reports.month_labels_job, reports_sql.MONTH_LABELS_SQL),
    "period_bounds": (reports.period_bounds_job, reports_sql.PERIOD_BOUNDS_SQL),
    "roster_quality_report": (reports.roster_quality_report_job, reports_sql.ROSTER_QUALITY_REPORT_SQL),
    "shared_mobile_agents": (reports.shared_mobile_agents_job, reports_sql.SHARED_MOBILE_AGENTS_SQL),
    "txn_dedup": (reports.txn_dedup_job, reports_sql.TXN_DEDUP_SQL),
    "late_txns": (reports.late_txns_job, reports_sql.LATE_TXNS_SQL),
    "orphan_txns": (reports.orphan_txns_job, reports_sql.ORPHAN_TXNS_SQL),
    "snapshot_status_profile": (reports.snapshot_status_profile_job, reports_sql.SNAPSHOT_STATUS_PROFILE_SQL),
    "snapshot_duplicates": (reports.snapshot_duplicates_job, reports_sql.SNAPSHOT_DUPLICATES_SQL),
    "loan_closure_gaps": (reports.loan_closure_gaps_job, reports_sql.LOAN_CLOSURE_GAPS_SQL),
    "exclusion_list_overlap": (reports.exclusion_list_overlap_job, reports_sql.EXCLUSION_LIST_OVERLAP_SQL),
    "writeoff_recovery_summary": (reports.writeoff_recovery_summary_job, reports_sql.WRITEOFF_RECOVERY_SUMMARY_SQL),
    "gtv_rolling_3m": (reports.gtv_rolling_3m_job, reports_sql.GTV_ROLLING_3M_SQL),
    "branch_monthly_gtv": (reports.branch_monthly_gtv_job, reports_sql.BRANCH_MONTHLY_GTV_SQL),
    "onboarding_cohort_gtv": (reports.onboarding_cohort_gtv_job, reports_sql.ONBOARDING_COHORT_GTV_SQL),
    "top_branches_by_gtv": (reports.top_branches_by_gtv_job, reports_sql.TOP_BRANCHES_BY_GTV_SQL),
    "dpd_bucket_migration": (reports.dpd_bucket_migration_job, reports_sql.DPD_BUCKET_MIGRATION_SQL),
    "portfolio_at_risk": (reports.portfolio_at_risk_job, reports_sql.PORTFOLIO_AT_RISK_SQL),
    "agent_identity_clusters": (reports.agent_identity_clusters_job, reports_sql.AGENT_IDENTITY_CLUSTERS_SQL),
    "approx_heavy_customers": (reports.approx_heavy_customers_job, reports_sql.HEAVY_CUSTOMERS_SQL),
    "gtv_stream_monthly": (streams.gtv_stream_monthly_job, reports_sql.GTV_MONTHLY_TOTALS_SQL),
    "txn_stream_dedup": (streams.txn_stream_dedup_job, reports_sql.TXN_DEDUP_SQL),
    "snapshot_stream_live_counts": (streams.snapshot_stream_live_counts_job, reports_sql.LIVE_COUNTS_BY_SNAPSHOT_SQL),
    "bureau_stream_rollup": (streams.bureau_stream_rollup_job, bureau_sql.BUREAU_SUMMARY_SQL),
    "offer_stream_publish": (streams.offer_stream_publish_job, offers_sql.OFFER_PUBLISH_RUN_SQL),
}


def _folders(data_dir: str) -> list[str]:
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    for candidate in (os.path.join(data_dir, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duckdb_over(f) for f in _folders(data_dir)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, connections, name):
    job, sql = CASES[name]
    for folder, con in connections.items():
        df = job(spark, folder)
        want_cols, want = sql_rows(con, sql)
        assert df.columns == want_cols, folder
        got = rows_of(df.collect())
        assert got == want, f"{name} differs on {folder}: {len(got)} vs {len(want)} rows"
