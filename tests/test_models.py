"""Behavioural models: planted cases and held-out accuracy."""

import datetime as dt
import os
from pyspark.sql import functions as F
from rows import curated
from eventmart.plans import jobs


def _human(v, n_events, day0, revenue=None):
    rows = []
    for i in range(n_events):
        rows.append(dict(user_pseudo_id=v, session_id=day0 * 10 + i // 4, event_name="page_view",
                         event_date=dt.date(2025, 3, 1) + dt.timedelta(days=day0 + i // 4),
                         page_location=f"https://shop.example/p{i % 5}", engagement_time_msec=3000 + i,
                         geo_country="Mexico", platform="WEB",
                         purchase_revenue_usd=revenue if i == n_events - 1 else None))
    return rows


def test_propensity_scores_every_visitor_with_a_probability(spark, odd_dir):
    out = jobs.conversion_propensity(spark, odd_dir)
    visitors = jobs.events(spark, odd_dir).filter(F.col("event_date").isNotNull()) \
        .select("user_pseudo_id").distinct().count()
    rows = out.collect()
    assert len(rows) == visitors
    assert all(0.0 <= r.propensity <= 1.0 for r in rows)
