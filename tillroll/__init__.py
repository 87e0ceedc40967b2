"""tillroll: point-of-sale log analytics on Apache Spark.

Raw sales-log lines become typed sales; malformed, replayed and resent messages are
set aside; sales are joined to the menu catalog and summed per business day,
category and product; shares, top-ten rankings and time-of-day revenue are
reported; and Structured Streaming keeps running totals current in a keyed
serving table with expiry.

Sub-packages:

* ``sources``   - readers for the landed feed, the menu file and the serving table
* ``functions`` - column expressions: the log-line grammar, serving keys, time buckets
* ``operators`` - DataFrame -> DataFrame building blocks (parse, join, totals, shares ...)
* ``plans``     - whole jobs and reports that read tables by path and return results
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks
* ``storage``   - versioned table folders shared by the stream sinks and batch jobs
* ``cli``       - command line for the jobs
"""

__version__ = "0.1.0"
