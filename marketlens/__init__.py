"""marketlens: a Spark-native warehouse for marketplace order data.

The package loads staged order tables into typed raw tables, builds a validated
clean layer, runs data-quality checks and publishes quality and BI views.  Every
job is a composition of DataFrame operations, so Catalyst plans it and the work
is spread over the cluster.

Layout:

* ``functions``  column expressions shared by all jobs (text folding, milestone
  rules, exact rounding).
* ``sources``    table declarations and readers for the staged inputs.
* ``operators``  DataFrame-to-DataFrame jobs: cleaning, checks, quality and BI
  views, analyses.
* ``plans``      ready-to-run jobs that read a folder of source tables.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
