"""Reports without an exact SQL statement, checked against exact Spark computations."""

import math
import os

from pyspark.sql import functions as F

from unitlens import api
from unitlens.plans.unit_reports import peer_rows
from unitlens.sources.tables import Warehouse


def test_approximate_distinct_students_track_exact_counts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    approx = {(r.cohort, r.college_first): (r.entries, r.persons)
              for r in api.approx_distinct_students(spark, base).collect()}
    exact = (Warehouse(spark, base).student_entries.groupBy("cohort", "college_first")
             .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("pid").alias("persons")))
    exact = {(r.cohort, r.college_first): (r.entries, r.persons) for r in exact.collect()}
    assert approx.keys() == exact.keys()
    for key, (entries, persons) in exact.items():
        got_entries, got_persons = approx[key]
        assert got_entries == entries
        # Relative standard deviation 1%: allow five of them, and a count of 2 for tiny groups.
        assert abs(got_persons - persons) <= max(2, 0.05 * persons), (key, got_persons, persons)


def test_approximate_peer_cutoffs_fall_near_the_exact_ranks(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    wh = Warehouse(spark, base)
    values = {}
    for r in peer_rows(wh).filter(F.col("value").isNotNull()).select("metric", "value").collect():
        values.setdefault(r.metric, []).append(r.value)
    approx = {r.metric: r for r in api.approx_peer_cutoffs(spark, base).collect()}
    assert approx.keys() == values.keys()
    for metric, vals in values.items():
        vals.sort()
        row = approx[metric]
        assert row.n == len(vals)
        for p, got in ((0.333, row.low_cutoff), (0.666, row.high_cutoff)):
            k = max(0, math.ceil(p * len(vals)) - 1)
            assert got in vals[max(0, k - 2): k + 3], (metric, p, got)
