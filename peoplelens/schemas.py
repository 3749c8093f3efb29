"""Declared schemas of the people-system extracts.

Every column is nullable: the exports are dirty and left joins introduce
gaps anyway.  Reading with these schemas (never inference) keeps the types
stable from one extract to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HRIS = _struct(
    ("EmployeeID", L),
    ("Age", L),
    ("Department", S),
    ("JobRole", S),
    ("TenureYears", D),
    ("AnnualSalary", L),
    ("JobSatisfaction", L),
    ("EngagementScore", L),
    ("WorkLifeBalance", L),
    ("OverTime", S),
    ("YearsSinceLastPromotion", D),
    ("PerformanceRating", L),
    ("WorkMode", S),
    ("Attrition", S),
)

ID_BRIDGE = _struct(
    ("EmployeeID", L),
    ("CandidateID", L),
    ("TrueName", S),
    ("Email", S),
)

ATS = _struct(
    ("CandidateID", L),
    ("CandidateName", S),
    ("Department", S),
    ("RoleHiredFor", S),
    ("HireSource", S),
    ("TimeToHireDays", L),
    ("HireDate", T.DateType()),
)

CASE_LOG = _struct(
    ("Email", S),
    ("TicketCategory", S),
    ("DaysToResolve", L),
    ("Escalated", I),
    ("OpenedAt", T.TimestampType()),
    ("LoadedAt", T.TimestampType()),
)

EMPLOYMENT = _struct(
    ("EmployeeID", L),
    ("WorkerType", S),
    ("HireDate", T.DateType()),
    ("SeparationDate", T.DateType()),
    ("SeparationType", S),
    ("Regretted", T.BooleanType()),
)

API_LANDING = _struct(
    ("ResponseID", L),
    ("Endpoint", S),
    ("RunDate", T.DateType()),
    ("FetchedAt", T.TimestampType()),
    ("StatusCode", I),
    ("Body", S),
)

FISCAL_PERIODS = _struct(
    ("PeriodID", L),
    ("PeriodType", S),
    ("PeriodStart", T.DateType()),
    ("PeriodEnd", T.DateType()),
)

CASE_REGISTER = _struct(
    ("CaseID", L),
    ("TicketCategory", S),
    ("OpenedAt", T.TimestampType()),
    ("ClosedAt", T.TimestampType()),
)

SCORE_HISTORY = _struct(
    ("EmployeeID", L),
    ("RunDate", T.DateType()),
    ("Department", S),
    ("AttritionRiskScore", D),
)

# Table name -> declared schema, for every extract the library reads.
TABLES: dict[str, T.StructType] = {
    "hris_export": HRIS,
    "id_bridge": ID_BRIDGE,
    "ats_export": ATS,
    "case_log": CASE_LOG,
    "employment": EMPLOYMENT,
    "api_landing": API_LANDING,
    "fiscal_periods": FISCAL_PERIODS,
    "case_register": CASE_REGISTER,
    "case_landing": API_LANDING,
    "score_history": SCORE_HISTORY,
}

HRIS_COLUMNS = HRIS.fieldNames()
ATS_COLUMNS = ATS.fieldNames()

# The 19 model features, in the order of the analytics-ready table once the
# two ids, the hire date and the label are removed.
FEATURES = [
    "Age",
    "Department",
    "JobRole",
    "TenureYears",
    "AnnualSalary",
    "JobSatisfaction",
    "EngagementScore",
    "WorkLifeBalance",
    "OverTime",
    "YearsSinceLastPromotion",
    "PerformanceRating",
    "WorkMode",
    "HireSource",
    "TimeToHireDays",
    "NameMatchScore",
    "MatchStatus",
    "TicketCount",
    "EscalatedTickets",
    "AvgResolveDays",
]

# Text features coded as integers before training.
CATEGORICAL = ["Department", "JobRole", "OverTime", "WorkMode", "HireSource", "MatchStatus"]
