"""Index of the reports' independent SQL, by report name.

Each statement lives beside its report, in the ``unitlens.plans.*_sql`` modules;
this maps report names to them for the tests.
"""

from unitlens.plans import (
    audits_sql, coverage_sql, fact_reports_sql, unit_reports_sql, cohort_reports_sql,
    workforce_reports_sql, research_reports_sql, legacy_extract_sql, report_tables_sql,
)
from unitlens.streaming import fact_upsert_sql

ORACLE_SQL: dict[str, str] = {
    "org_hierarchy": unit_reports_sql.ORG_HIERARCHY_SQL,
    "current_unit_facts": fact_reports_sql.CURRENT_UNIT_FACTS_SQL,
    "availability_long": unit_reports_sql.AVAILABILITY_LONG_SQL,
    "unit_metric_values": unit_reports_sql.UNIT_METRIC_VALUES_SQL,
    "metric_anchor_years": unit_reports_sql.METRIC_ANCHOR_YEARS_SQL,
    "metric_at_anchor": unit_reports_sql.METRIC_AT_ANCHOR_SQL,
    "trailing_six_years": unit_reports_sql.TRAILING_SIX_YEARS_SQL,
    "period_changes": unit_reports_sql.PERIOD_CHANGES_SQL,
    "benchmark_status": unit_reports_sql.BENCHMARK_STATUS_SQL,
    "peer_cutoffs": unit_reports_sql.PEER_CUTOFFS_SQL,
    "tertile_bands": unit_reports_sql.TERTILE_BANDS_SQL,
    "college_trend": unit_reports_sql.COLLEGE_TREND_SQL,
    "department_trend": unit_reports_sql.DEPARTMENT_TREND_SQL,
    "unit_scorecard": unit_reports_sql.UNIT_SCORECARD_SQL,
    "cohort_population": cohort_reports_sql.COHORT_POPULATION_SQL,
    "latest_mature_cohort": cohort_reports_sql.LATEST_MATURE_COHORT_SQL,
    "cohort_rates": cohort_reports_sql.COHORT_RATES_SQL,
    "time_to_degree": cohort_reports_sql.TIME_TO_DEGREE_SQL,
    "cohort_member_counts": cohort_reports_sql.COHORT_MEMBER_COUNTS_SQL,
    "degree_unit_flows": cohort_reports_sql.DEGREE_UNIT_FLOWS_SQL,
    "active_positions": workforce_reports_sql.ACTIVE_POSITIONS_SQL,
    "position_units": workforce_reports_sql.POSITION_UNITS_SQL,
    "workforce_composition": workforce_reports_sql.WORKFORCE_COMPOSITION_SQL,
    "workforce_change": workforce_reports_sql.WORKFORCE_CHANGE_SQL,
    "workforce_citizenship": workforce_reports_sql.WORKFORCE_CITIZENSHIP_SQL,
    "unmapped_positions": workforce_reports_sql.UNMAPPED_POSITIONS_SQL,
    "research_index_by_college": research_reports_sql.RESEARCH_INDEX_BY_COLLEGE_SQL,
    "fact_restatements": fact_reports_sql.FACT_RESTATEMENTS_SQL,
    "unit_facts_quarantine": fact_reports_sql.UNIT_FACTS_QUARANTINE_SQL,
    "cohort_scorecard": cohort_reports_sql.COHORT_SCORECARD_SQL,
    "completion_scorecard": cohort_reports_sql.COMPLETION_SCORECARD_SQL,
    "college_cohort_trend": cohort_reports_sql.COLLEGE_COHORT_TREND_SQL,
    "department_cohort_trend": cohort_reports_sql.DEPARTMENT_COHORT_TREND_SQL,
    "trailing_cohorts": cohort_reports_sql.TRAILING_COHORTS_SQL,
    "program_scorecard": research_reports_sql.PROGRAM_SCORECARD_SQL,
    "research_trend": research_reports_sql.RESEARCH_TREND_SQL,
    "program_release_change": research_reports_sql.PROGRAM_RELEASE_CHANGE_SQL,
    "latest_metrics_extract": legacy_extract_sql.LATEST_METRICS_EXTRACT_SQL,
    "interpolated_cutoffs": legacy_extract_sql.INTERPOLATED_CUTOFFS_SQL,
    "department_period_matrix": unit_reports_sql.DEPARTMENT_PERIOD_MATRIX_SQL,
    "workforce_breakdown": workforce_reports_sql.WORKFORCE_BREAKDOWN_SQL,
    "workforce_change_breakdown": workforce_reports_sql.WORKFORCE_CHANGE_BREAKDOWN_SQL,
    "student_entries_load": fact_reports_sql.STUDENT_ENTRIES_LOAD_SQL,
    "positions_load": fact_reports_sql.POSITIONS_LOAD_SQL,
    "unit_facts_stream_upsert": fact_upsert_sql.STREAMED_CURRENT_FACTS_SQL,
    "program_research_load": research_reports_sql.PROGRAM_RESEARCH_LOAD_SQL,
    "dept_research_load": research_reports_sql.DEPT_RESEARCH_LOAD_SQL,
    "college_period_matrix": unit_reports_sql.COLLEGE_PERIOD_MATRIX_SQL,
    "professional_visibility": unit_reports_sql.PROFESSIONAL_VISIBILITY_SQL,
    "active_units": unit_reports_sql.ACTIVE_UNITS_SQL,
    "teaching_unit_scorecard": unit_reports_sql.TEACHING_UNIT_SCORECARD_SQL,
    "enrolled_unit_scorecard": unit_reports_sql.ENROLLED_UNIT_SCORECARD_SQL,
    "scorecard_wide": unit_reports_sql.SCORECARD_WIDE_SQL,
    "band_profile": unit_reports_sql.BAND_PROFILE_SQL,
    "report_row_order": unit_reports_sql.REPORT_ROW_ORDER_SQL,
    "enrollment_growth_leaders": unit_reports_sql.ENROLLMENT_GROWTH_LEADERS_SQL,
    "metric_period_labels": unit_reports_sql.METRIC_PERIOD_LABELS_SQL,
    "section_index": coverage_sql.SECTION_INDEX_SQL,
    "college_cohort_matrix": cohort_reports_sql.COLLEGE_COHORT_MATRIX_SQL,
    "department_cohort_matrix": cohort_reports_sql.DEPARTMENT_COHORT_MATRIX_SQL,
    "legacy_scorecard": legacy_extract_sql.LEGACY_SCORECARD_SQL,
    "fact_store_versions": fact_reports_sql.FACT_STORE_VERSIONS_SQL,
    "cohort_report_table": report_tables_sql.COHORT_REPORT_TABLE_SQL,
    "research_report_table": report_tables_sql.RESEARCH_REPORT_TABLE_SQL,
    "snapshot_report": report_tables_sql.SNAPSHOT_REPORT_SQL,
    "trend_report": report_tables_sql.TREND_REPORT_SQL,
    "cohort_metric_labels": cohort_reports_sql.COHORT_METRIC_LABELS_SQL,
    "trend_section_index": coverage_sql.TREND_SECTION_INDEX_SQL,
    "workforce_turnover": workforce_reports_sql.WORKFORCE_TURNOVER_SQL,
    "growth_contributions": unit_reports_sql.GROWTH_CONTRIBUTIONS_SQL,
    "scorecard_revisions": unit_reports_sql.SCORECARD_REVISIONS_SQL,
    "payroll_drivers": workforce_reports_sql.PAYROLL_DRIVERS_SQL,
    "graduation_outlook": cohort_reports_sql.GRADUATION_OUTLOOK_SQL,
    "reference_audit": audits_sql.REFERENCE_AUDIT_SQL,
    "suspect_facts": audits_sql.SUSPECT_FACTS_SQL,
    "scorecard_gaps": audits_sql.SCORECARD_GAPS_SQL,
}
