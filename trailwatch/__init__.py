"""trailwatch: anomaly detection over cloud activity logs, built on Spark DataFrames.

The package ingests CSV uploads and CloudTrail-style JSON documents, cleans and
de-duplicates activity events, derives time, location and per-user features,
scores every event with an isolation forest that is grown and applied on Spark,
and turns the scores into severity grades, rankings, summaries and a text
threat report.

Subpackages:

- ``functions``: column expressions (cleaning rules, time parsing, grading,
  alert wording) that stay inside Spark's generated code.
- ``sources``: readers for uploaded CSV lines, CloudTrail documents and stage
  tables.
- ``operators``: DataFrame-to-DataFrame steps (cleaning, features, forest,
  analytics, alerts, evaluation).
- ``plans``: runnable jobs over a folder of tables, including the sinks that
  write stage tables, reports and chart data.
- ``streaming``: Structured Streaming versions of ingestion, scoring and the
  windowed activity monitors.
"""

__version__ = "0.1.0"
