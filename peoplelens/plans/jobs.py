"""Jobs: each reads the extracts in ``folder`` and returns one result.

Every function here has the signature ``(spark, folder) -> DataFrame``.
``folder`` holds one Parquet file per extract (``hris_export.parquet`` and
so on).  Jobs that publish tables write them under the session's shared
folder (see :func:`peoplelens.session.shared_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peoplelens.operators import backtest, calibration, dated, drift, filters, forewarning, governance, identity, integration, movement, periods, proposals, reconcile, reports, scorecard, summaries, suppression
from peoplelens.sources.extracts import read_table
from peoplelens.sources.tables import store_table


def extracts(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """The named extracts of ``folder``, each read with its declared schema."""
    return [read_table(spark, folder, n) for n in names]


_t = extracts


# --- the ten departmental SQL reports -------------------------------------------------


def turnover_overall(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_overall(*_t(spark, folder, "hris_export"))


def turnover_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_by_department(*_t(spark, folder, "hris_export"))


def turnover_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_by_tenure(*_t(spark, folder, "hris_export"))


def turnover_by_department_and_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_by_department_and_tenure(*_t(spark, folder, "hris_export"))


def compensation_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.compensation_by_department(*_t(spark, folder, "hris_export"))


def engagement_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.engagement_by_department(*_t(spark, folder, "hris_export"))


def overtime_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overtime_by_department(*_t(spark, folder, "hris_export"))


def time_to_hire(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_to_hire(*_t(spark, folder, "hris_export", "id_bridge", "ats_export"))


def hire_source_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hire_source_effectiveness(*_t(spark, folder, "hris_export", "id_bridge", "ats_export"))


def promotion_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.promotion_gap(*_t(spark, folder, "hris_export"))


def ticket_vs_attrition(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_vs_attrition(*_t(spark, folder, "hris_export", "id_bridge", "case_log"))


def ticket_vs_attrition_corrected(spark: SparkSession, folder: str) -> DataFrame:
    h, b, c = _t(spark, folder, "hris_export", "id_bridge", "case_log")
    return reports.ticket_vs_attrition(h, b, c, missing_as_zero=True)


# --- endpoint filters and summaries ---------------------------------------------------


def filter_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Leavers in Finance, as the employee endpoint serves ``?department=Finance&attrition=Yes``."""
    return filters.filter_employees(*_t(spark, folder, "hris_export"), department="Finance", attrition="Yes")


def filter_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Technology hires, as the candidate endpoint serves ``?department=Technology``."""
    return filters.filter_candidates(*_t(spark, folder, "ats_export"), department="Technology")


def hiring_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.hiring_source_summary(*_t(spark, folder, "ats_export"))


def ticket_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.ticket_summary(*_t(spark, folder, "case_log"))


def value_counts_department(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.value_counts(*_t(spark, folder, "hris_export"), "Department")


def value_counts_ticket_category(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.value_counts(*_t(spark, folder, "case_log"), "TicketCategory")


def case_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.case_log_profile(*_t(spark, folder, "case_log", "hris_export", "id_bridge"))


def escalation_rate_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.escalation_rate_by_department(*_t(spark, folder, "case_log", "id_bridge", "hris_export"))


def ticket_category_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.ticket_category_by_department(*_t(spark, folder, "case_log", "id_bridge", "hris_export"))


def case_volume(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.case_volume(*_t(spark, folder, "case_log", "id_bridge"))


def approx_ticket_email_count(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_distinct_mailboxes(*_t(spark, folder, "case_log"))


def approx_time_to_hire_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_time_to_hire_quantiles(*_t(spark, folder, "ats_export"))


def approx_resolve_days_median(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_resolve_days_median(*_t(spark, folder, "case_log"))


# --- identity -------------------------------------------------------------------------


def email_key(spark: SparkSession, folder: str) -> DataFrame:
    return identity.email_key(*_t(spark, folder, "id_bridge"))


def identity_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    (bridge,) = _t(spark, folder, "id_bridge")
    return identity.identity_crosswalk(bridge.select("EmployeeID", "TrueName"))


def shared_email_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Shared crosswalk emails, stored as the ``shared_email_audit`` table."""
    return store_table(identity.shared_email_audit(*_t(spark, folder, "id_bridge", "case_log")), "shared_email_audit")


def unmatched_cases_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unattributed case mailboxes, stored as the ``unmatched_cases`` quality table."""
    return store_table(identity.unmatched_cases_report(*_t(spark, folder, "case_log", "id_bridge")), "unmatched_cases")


# --- integration ----------------------------------------------------------------------


def employee_hires(spark: SparkSession, folder: str) -> DataFrame:
    return integration.employee_hires(*_t(spark, folder, "hris_export", "id_bridge", "ats_export"))


def integrate_sources(spark: SparkSession, folder: str) -> DataFrame:
    return integration.integrate_sources(*_t(spark, folder, "hris_export", "id_bridge", "ats_export"))


def tickets_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    return integration.tickets_per_employee(*_t(spark, folder, "case_log", "id_bridge"))


def attach_tickets(spark: SparkSession, folder: str) -> DataFrame:
    h, b, c = _t(spark, folder, "hris_export", "id_bridge", "case_log")
    return integration.attach_tickets(h.select("EmployeeID"), b, c)


def name_match(spark: SparkSession, folder: str) -> DataFrame:
    matched = integration.matched_sources(*_t(spark, folder, "hris_export", "id_bridge", "ats_export"))
    return matched.select("EmployeeID", "NameMatchScore", "MatchStatus")


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Doubtful identity matches, stored as the restricted ``data_quality_report`` table."""
    matched = integration.matched_sources(*_t(spark, folder, "hris_export", "id_bridge", "ats_export"))
    return store_table(integration.data_quality_report(matched), "data_quality_report")


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    matched = integration.matched_sources(*_t(spark, folder, "hris_export", "id_bridge", "ats_export"))
    return integration.validation_summary(matched)


# --- governance, periods and hiring medians ---------------------------------------------


def engagement_by_department_suppressed(spark: SparkSession, folder: str) -> DataFrame:
    """Department engagement for groups of five or more people only."""
    report = reports.engagement_by_department(*_t(spark, folder, "hris_export"))
    return governance.suppress_small_groups(report, "Headcount", governance.MINIMUM_GROUP)


def tier1_view(spark: SparkSession, folder: str) -> DataFrame:
    return governance.tier1_view(*_t(spark, folder, "hris_export"))


def median_time_to_hire(spark: SparkSession, folder: str) -> DataFrame:
    hires = integration.employee_hires(*_t(spark, folder, "hris_export", "id_bridge", "ats_export"))
    return periods.median_time_to_hire(hires)


def period_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return periods.period_headcount(*_t(spark, folder, "employment", "fiscal_periods"))


def period_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return periods.period_turnover(*_t(spark, folder, "employment", "fiscal_periods"))


def rehire_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return periods.rehire_turnover(*_t(spark, folder, "employment", "fiscal_periods"))


def case_resolution_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return movement.case_resolution_backlog(*_t(spark, folder, "case_register", "fiscal_periods"))


def model_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.model_score_drift(*_t(spark, folder, "score_history"))


def risk_score_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.risk_score_backtest(*_t(spark, folder, "score_history", "employment"))


def department_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return scorecard.department_scorecard(*_t(spark, folder, "hris_export", "employment", "id_bridge", "case_log", "fiscal_periods"))


def reconcile_people_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Records on which the people systems disagree; stored as ``people_source_issues``."""
    issues = reconcile.reconcile_people_sources(*_t(spark, folder, "hris_export", "id_bridge", "ats_export", "employment"))
    return store_table(issues, "people_source_issues")


def complementary_suppression(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover of every group that can be shown to all leaders; stored as ``leaders_turnover``."""
    return store_table(suppression.complementary_suppression(*_t(spark, folder, "hris_export")), "leaders_turnover")


def calibrated_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month resignation probabilities, stored for HR partners as ``resignation_probabilities``."""
    return store_table(calibration.calibrated_risk(*_t(spark, folder, "score_history", "employment")), "resignation_probabilities")


def cases_as_of_department(spark: SparkSession, folder: str) -> DataFrame:
    return dated.cases_as_of_department(*_t(spark, folder, "case_log", "id_bridge", "ats_export", "score_history"))


def cases_before_resignation(spark: SparkSession, folder: str) -> DataFrame:
    return forewarning.cases_before_resignation(*_t(spark, folder, "employment", "id_bridge", "case_log"))


def tenure_survival(spark: SparkSession, folder: str) -> DataFrame:
    return dated.tenure_survival(*_t(spark, folder, "employment", "hris_export"))


def identity_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed tracker records for employees without one, stored for HR partners as ``identity_candidates``."""
    return store_table(proposals.identity_candidates(*_t(spark, folder, "hris_export", "id_bridge", "ats_export")), "identity_candidates")


def mailbox_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed employee mailboxes for unmatched cases, stored for HR partners as ``mailbox_corrections``."""
    return store_table(proposals.mailbox_corrections(*_t(spark, folder, "case_log", "id_bridge")), "mailbox_corrections")


# --- movement and backlog -------------------------------------------------------------------


def hire_department_moves(spark: SparkSession, folder: str) -> DataFrame:
    hires = integration.employee_hires(*_t(spark, folder, "hris_export", "id_bridge", "ats_export"))
    return movement.hire_department_moves(hires)


def rehires(spark: SparkSession, folder: str) -> DataFrame:
    return movement.rehires(*_t(spark, folder, "employment"))


def open_case_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return movement.open_case_backlog(*_t(spark, folder, "case_log"))
