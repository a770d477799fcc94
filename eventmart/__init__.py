"""eventmart: Spark jobs for web and app analytics exports.

Nested export files are flattened into a day-partitioned curated event
table, from which the library builds reporting marts, a behavioural visitor
profile, reports, table checks, approximate and streaming aggregates and
behavioural models. See ``eventmart.plans.jobs`` for every job as a function
of (spark, source_dir), and ``python -m eventmart --list`` to run them.
"""
