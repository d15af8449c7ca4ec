"""Metric catalog and business rules, held as data.

Every report reads its metrics, formulas, directions, labels and formats from
here, so a new metric is a new catalog entry rather than new code.  ``[n]`` in
a formula is the sum of base metric id ``n`` at the level being reported, so a
college ratio is a ratio of college sums and never a mean of department ratios.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    """One reported unit metric.

    kind: ``base`` (one id), ``ratio`` (inputs[0] / inputs[1]) or ``sum`` (all inputs added).
    better: ``high`` or ``low``; low-is-better metrics swap favourable/unfavourable and top/bottom.
    """

    name: str
    kind: str
    inputs: tuple[int, ...]
    better: str = "high"
    label: str | None = None
    trend_order: int | None = None
    fmt: str = "count"
    trend_fmt: str = "count"
    scorecard: bool = False
    banded: bool = False


# Unit metrics: name, formula, direction, trend label and order, display format.
UNIT_METRICS: tuple[Metric, ...] = (
    Metric("Total_Student", "base", (46,), label="Total Fall Enrollment", trend_order=1),
    Metric("Undergraduates", "base", (42,), label="Undergraduates Fall Enrollment", trend_order=2,
           scorecard=True),
    Metric("Masters", "base", (43,), label="Masters Fall Enrollment", trend_order=3, scorecard=True),
    Metric("Doctoral", "base", (44,), label="Doctoral Fall Enrollment", trend_order=4, scorecard=True),
    Metric("Grad_Prof", "base", (45,), scorecard=True),
    Metric("V1", "ratio", (108, 37), better="low", label="General Fund Budget/FY Admin SCH",
           trend_order=5, fmt="currency", trend_fmt="currency", scorecard=True, banded=True),
    Metric("V2", "ratio", (37, 153), label="Admin Based SCH per Rank Faculty FY", trend_order=6,
           scorecard=True, banded=True),
    Metric("V3", "ratio", (882, 883), label="Tuition Revenue/Instructional Cost", trend_order=7,
           fmt="percent", trend_fmt="percent", scorecard=True, banded=True),
    Metric("V4", "base", (376,), label="Total Grants - 3 Year Average-PI-Real$", trend_order=8,
           fmt="currency", scorecard=True, banded=True),
    Metric("V5", "ratio", (375, 81), label="Total Grant PI Based/TS AF-FTE", trend_order=9,
           fmt="currency", scorecard=True, banded=True),
    Metric("V6", "base", (5,), label="Tenure System Faculty Headcount", trend_order=10),
    Metric("V7", "base", (6,), label="Fixed Term Faculty Headcount", trend_order=11),
    Metric("V8", "sum", (487, 488), label="Other Academics Headcount", trend_order=12),
    Metric("V9", "base", (19,), label="Tenure System New Hire Headcount", trend_order=13),
)

METRICS_BY_NAME = {m.name: m for m in UNIT_METRICS}

# Base metric ids any unit metric reads, in catalog order.
BASE_METRIC_IDS: tuple[int, ...] = tuple(dict.fromkeys(i for m in UNIT_METRICS for i in m.inputs))

TREND_METRICS = tuple(m.name for m in UNIT_METRICS if m.trend_order is not None)
SCORECARD_METRICS = tuple(m.name for m in UNIT_METRICS if m.scorecard)
BANDED_METRICS = tuple(m.name for m in UNIT_METRICS if m.banded)
LOW_IS_BETTER = tuple(m.name for m in UNIT_METRICS if m.better == "low")

# Instructional colleges shown in unit reports (the institution total still counts every college).
INSTRUCTIONAL_COLLEGES: tuple[str, ...] = (
    "02", "04", "06", "08", "10", "14", "16", "22", "24", "28", "30", "32", "33", "34", "38", "46",
)

# The availability row of this unit decides each base metric's latest usable year.
INSTITUTION_INFOUNIT = "51000"

# Trend window: the anchor year and this many years before it.
TREND_BACK_YEARS = 5

# Peer cutoffs, in thousandths: the empirical 33.3rd and 66.6th percentiles.
TERTILE_POINTS = (333, 666)
# Legacy cutoffs: exact thirds with linear interpolation.
LEGACY_TERTILE_PROBS = (1.0 / 3.0, 2.0 / 3.0)

# ---- cohorts -------------------------------------------------------------------------

# Entering-cohort outcomes on a 0-100 scale (mean per group), higher is better; trend order 1-6.
COHORT_OUTCOMES: tuple[str, ...] = ("persist1", "persist2", "persist3", "grad4", "grad5", "grad6")
# Time to degree, lower is better; trend order 7.
TTD_METRIC = "TTD"
COHORT_LOW_IS_BETTER = (TTD_METRIC,)


@dataclass(frozen=True)
class CohortMetric:
    """One cohort outcome: trend label and order, the periods it is followed over, and its two cell formats."""

    name: str
    label: str
    trend_order: int
    period_kind: str = "Entering Cohort"
    fmt: str = "decimal1"
    trend_fmt: str = "percent1"


COHORT_METRICS: tuple[CohortMetric, ...] = (
    CohortMetric("PERSIST1", "Persist 1st Returning Fall", 1),
    CohortMetric("PERSIST2", "Persist 2nd Returning Fall", 2),
    CohortMetric("PERSIST3", "Persist 3rd Returning Fall", 3),
    CohortMetric("GRAD4", "Graduated by 4th Yr", 4),
    CohortMetric("GRAD5", "Graduated by 5th Yr", 5),
    CohortMetric("GRAD6", "Graduated by 6th Yr", 6),
    CohortMetric(TTD_METRIC, "Time-to-Degree in Year", 7, "Graduating Cohort", "decimal2", "decimal2"),
)
# Scale that turns a 0-100 rate into a fraction in trend tables.
RATE_SCALE = 100.0
# Reported graduating cohort ceiling.
DEFAULT_GRADUATING_CEILING = "2019-2020"

# ---- workforce -----------------------------------------------------------------------

# Position subgroups that are not regular paid positions.
EXCLUDED_SUBGROUPS: tuple[str, ...] = ("AT", "AS", "B4", "AC", "A1", "AW", "AD", "AX", "B7", "B8")
DEFAULT_SNAPSHOT_YEARS: tuple[str, str] = ("2015", "2020")

# ---- research ------------------------------------------------------------------------

# College abbreviation in research data -> college code; others have no code.
COLLEGE_ABBREVIATIONS: dict[str, str] = {
    "AG": "02", "CAL": "04", "BUS": "08", "COMM": "10", "ED": "14", "ENG": "16", "CHM": "22",
    "MUS": "30", "CNS": "32", "NUR": "33", "COM": "34", "SOC": "38", "VET": "46",
}

# The thirteen research measures, delivered as text.
RESEARCH_MEASURES: tuple[str, ...] = (
    "pct_schlr_rsch_index", "rank_schlr_rsch_index", "aau_prog_in_discipline",
    "pct_citations_per_publication", "pct_journal_pubs_per_faculty", "pct_citations_per_faculty",
    "national_academy_members", "pct_grants_per_faculty", "pct_grant_dollars_per_faculty",
    "pct_dollars_per_grant", "pct_awards_per_faculty", "pct_conf_proceed_per_faculty",
    "pct_books_per_faculty",
)
# The seven precomputed percentiles banded on the program scorecard.
BANDED_RESEARCH_MEASURES: tuple[str, ...] = (
    "pct_journal_pubs_per_faculty", "pct_citations_per_faculty", "pct_grants_per_faculty",
    "pct_grant_dollars_per_faculty", "pct_awards_per_faculty", "pct_citations_per_publication",
    "pct_dollars_per_grant",
)
RESEARCH_INDEX = "pct_schlr_rsch_index"
# Columns of the printed research table, in order.
RESEARCH_TABLE: tuple[str, ...] = (
    "faculty_in_prog", "national_academy_members", "mult_flag", "aau_prog_in_discipline",
    "pct_schlr_rsch_index", "rank_schlr_rsch_index", "pct_journal_pubs_per_faculty",
    "pct_citations_per_faculty", "pct_citations_per_publication", "pct_grants_per_faculty",
    "pct_grant_dollars_per_faculty", "pct_dollars_per_grant", "pct_awards_per_faculty",
)
DEFAULT_RELEASE = "2021.1"


def metric_inputs() -> list[tuple[str, int]]:
    """(metric, base id) pairs: the edges a derived metric's anchor is taken over."""
    return [(m.name, i) for m in UNIT_METRICS for i in m.inputs]


# ---- run parameters ------------------------------------------------------------------

# Names in the report parameter table: the reported graduating cohort, the research release and
# the version of the unit metrics.
CEILING_PARAMETER = "PAG_GRADUATING_COHORT_CEILING_YEAR"
RELEASE_PARAMETER = "ACAD_ANALYTIC_AAU_COMP_VERSION"
DATA_VERSION_PARAMETER = "DATA_VERSION_DATE"
