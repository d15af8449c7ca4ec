"""unitlens: organisational scorecards on Spark.

Rolls unit metrics up a leaf -> department -> college -> institution hierarchy,
aligns every metric to its own latest usable year, computes cohort persistence,
graduation and time to degree, bands departments against their peers, judges
one- and five-year changes against the institution, and measures workforce
composition and its change.  It also keeps the current fact table (batch or
streaming, late restatements included), validates and quarantines facts, builds
the legacy latest-year extract and its scorecard, and publishes every report as
one dated dataset.  Every job is a DataFrame plan; nothing is pulled through the
driver.
"""

__version__ = "0.1.0"
