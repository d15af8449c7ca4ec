"""Independent SQL of the research reports: one statement per report, named for what it computes.

DuckDB dialect over the warehouse tables registered as views under their names;
the tests run each statement and compare its rows with the report's.
"""

from unitlens.plans.shared_sql import (
    COLLEGE_MAP, number_sql, DEPT_RESEARCH, PROGRAMS, tertile_cutoffs_sql, with_ctes,
)

RESEARCH_INDEX_BY_COLLEGE_SQL = with_ctes([DEPT_RESEARCH], """
SELECT college, any_value(college_code) AS college_code, year, count(idx) AS departments,
       avg(idx) AS mean_index FROM dr GROUP BY college, year""")

PROGRAM_SCORECARD_SQL = with_ctes([PROGRAMS], f"""
, rel_rows AS (SELECT * EXCLUDE (year) FROM prog WHERE version = '2021.1'),
long AS (
  SELECT * FROM rel_rows UNPIVOT INCLUDE NULLS (value FOR measure IN (
    pct_journal_pubs_per_faculty, pct_citations_per_faculty, pct_grants_per_faculty,
    pct_grant_dollars_per_faculty, pct_awards_per_faculty, pct_citations_per_publication, pct_dollars_per_grant))
),
cut AS ({tertile_cutoffs_sql("long", "measure", "value")})
SELECT l.version, l.college, l.college_code, l.phd_program, l.taxonomy, l.faculty_in_prog, l.mult_flag,
       l.pct_schlr_rsch_index, l.rank_schlr_rsch_index, l.measure, l.value, c.low_cutoff, c.high_cutoff,
       CASE WHEN l.value IS NULL THEN NULL WHEN l.value < c.low_cutoff THEN 'bottom'
            WHEN l.value > c.high_cutoff THEN 'top' ELSE 'middle' END AS band
FROM long l LEFT JOIN cut c ON c.measure = l.measure""")

RESEARCH_TREND_SQL = with_ctes([DEPT_RESEARCH], """
, yrs AS (SELECT college, year, row_number() OVER (PARTITION BY college ORDER BY year) AS k
          FROM (SELECT DISTINCT college, year FROM dr)),
lab AS (SELECT college, max(year) FILTER (WHERE k = 1) AS year_1, max(year) FILTER (WHERE k = 2) AS year_2,
               max(year) FILTER (WHERE k = 3) AS year_3 FROM yrs GROUP BY college),
v AS (SELECT d.college, any_value(d.college_code) AS college_code, d.dept, d.taxonomy,
             max(d.idx) FILTER (WHERE y.k = 1) AS value_1, max(d.idx) FILTER (WHERE y.k = 2) AS value_2,
             max(d.idx) FILTER (WHERE y.k = 3) AS value_3
      FROM dr d JOIN yrs y ON y.college = d.college AND y.year = d.year GROUP BY d.college, d.dept, d.taxonomy)
SELECT v.college, v.college_code, v.dept, v.taxonomy, lab.year_1, lab.year_2, lab.year_3,
       value_1, value_2, value_3,
       CASE WHEN value_1 <> 0 THEN (value_3 - value_1) / value_1 END AS change_long,
       CASE WHEN value_2 <> 0 THEN (value_3 - value_2) / value_2 END AS change_short,
       CASE WHEN (value_3 - value_1) / nullif(value_1, 0) > 0 THEN 'favorable'
            WHEN (value_3 - value_1) / nullif(value_1, 0) < 0 THEN 'unfavorable' END AS status_long,
       CASE WHEN (value_3 - value_2) / nullif(value_2, 0) > 0 THEN 'favorable'
            WHEN (value_3 - value_2) / nullif(value_2, 0) < 0 THEN 'unfavorable' END AS status_short
FROM v JOIN lab ON lab.college = v.college""")

PROGRAM_RELEASE_CHANGE_SQL = with_ctes([PROGRAMS], """
, rel AS (SELECT version, row_number() OVER (ORDER BY version) AS k
          FROM (SELECT version FROM (SELECT DISTINCT version FROM prog) ORDER BY version DESC LIMIT 3)),
lab AS (SELECT max(version) FILTER (WHERE k = 1) AS release_1, max(version) FILTER (WHERE k = 2) AS release_2,
               max(version) FILTER (WHERE k = 3) AS release_3 FROM rel),
v AS (SELECT p.phd_program, p.taxonomy, arg_max(p.college_code, p.version) AS college_code,
             max(p.pct_schlr_rsch_index) FILTER (WHERE r.k = 1) AS value_1,
             max(p.pct_schlr_rsch_index) FILTER (WHERE r.k = 2) AS value_2,
             max(p.pct_schlr_rsch_index) FILTER (WHERE r.k = 3) AS value_3
      FROM prog p LEFT JOIN rel r ON r.version = p.version GROUP BY p.phd_program, p.taxonomy)
SELECT v.phd_program, v.taxonomy, v.college_code, lab.release_1, lab.release_2, lab.release_3,
       value_1, value_2, value_3,
       CASE WHEN value_1 <> 0 THEN (value_3 - value_1) / value_1 END AS change_long,
       CASE WHEN value_2 <> 0 THEN (value_3 - value_2) / value_2 END AS change_short,
       CASE WHEN (value_3 - value_1) / nullif(value_1, 0) > 0 THEN 'favorable'
            WHEN (value_3 - value_1) / nullif(value_1, 0) < 0 THEN 'unfavorable' END AS status_long,
       CASE WHEN (value_3 - value_2) / nullif(value_2, 0) > 0 THEN 'favorable'
            WHEN (value_3 - value_2) / nullif(value_2, 0) < 0 THEN 'unfavorable' END AS status_short
FROM v, lab""")


_MEASURES = ("pct_schlr_rsch_index", "rank_schlr_rsch_index", "aau_prog_in_discipline",
             "pct_citations_per_publication", "pct_journal_pubs_per_faculty", "pct_citations_per_faculty",
             "national_academy_members", "pct_grants_per_faculty", "pct_grant_dollars_per_faculty",
             "pct_dollars_per_grant", "pct_awards_per_faculty", "pct_conf_proceed_per_faculty",
             "pct_books_per_faculty")
_TYPED_MEASURES = ",\n       ".join(f"{number_sql(m)} AS {m}" for m in _MEASURES)
_FLAG = "CASE WHEN trim(prog_in_mult_taxonomies) = 'Y' THEN 'Y' ELSE 'N' END AS mult_flag"

PROGRAM_RESEARCH_LOAD_SQL = f"""
SELECT version, year, college, {COLLEGE_MAP} AS college_code, phd_program, taxonomy,
       {number_sql('faculty_in_prog')} AS faculty_in_prog, {_FLAG},
       {_TYPED_MEASURES}
FROM program_research"""

DEPT_RESEARCH_LOAD_SQL = f"""
SELECT year, college, {COLLEGE_MAP} AS college_code, dept, taxonomy, {_FLAG},
       {_TYPED_MEASURES}
FROM dept_research"""
