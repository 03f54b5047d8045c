"""Queries on naive timestamps give the same rows whatever the session time
zone, including on the day a daylight-saving gap skips an hour."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from txn_analytics.operators import aggregates, alerts, features, validation
from txn_analytics.plans import extracts

CASES = [
    (aggregates.run_fraud_by_hour, aggregates.FRAUD_BY_HOUR_SQL),
    (aggregates.run_daily_fraud_summary, aggregates.DAILY_FRAUD_SUMMARY_SQL),
    (alerts.run_build_alerts, alerts.BUILD_ALERTS_SQL),
    (features.run_engineer_features, features.ENGINEER_FEATURES_SQL),
    (validation.run_conform_transactions, validation.CONFORM_TRANSACTIONS_SQL),
    (validation.run_feed_lateness_report, validation.FEED_LATENESS_REPORT_SQL),
    (extracts.run_write_transactions_csv, extracts.WRITE_TRANSACTIONS_CSV_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_in_a_zone_with_daylight_saving(spark, mid_dir, run, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches(run(spark, mid_dir), sql, mid_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
