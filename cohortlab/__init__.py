"""cohortlab: cohort studies of timestamped field events on Spark.

The package cleans raw event and context tables, derives interval and
calendar features, aligns events with a periodic context log through a
time rollup and a nearest as-of join, caps outliers with Tukey fences,
summarises cohorts, runs rank and contingency tests and fits overall and
per-segment linear regressions. Every operator takes and returns Spark
DataFrames; only small summaries (fences, test statistics, model moments)
ever reach the Spark driver.

Subpackages:

* ``functions`` - column expressions (time parsing, cleaning, bins) and
  distribution tails used on aggregated rows.
* ``sources`` - schemas, readers, profiles and ingestion of the raw tables.
* ``operators`` - rollups, the nearest-bucket join, quantiles and fences,
  ranks, descriptive summaries, hypothesis tests and regression.
* ``plans`` - the study's composed jobs, one function per report.
* ``streaming`` - Structured Streaming versions of the rollup, the
  enrichment and the running cohort counts.
"""

__version__ = "0.1.0"
