"""Fraud aggregates against their reference SQL, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from txn_analytics.operators import aggregates as agg

CASES = [
    (agg.run_fraud_summary, agg.FRAUD_SUMMARY_SQL),
    (agg.run_fraud_by_category, agg.FRAUD_BY_CATEGORY_SQL),
    (agg.run_fraud_by_country, agg.FRAUD_BY_COUNTRY_SQL),
    (agg.run_fraud_by_hour, agg.FRAUD_BY_HOUR_SQL),
    (agg.run_top_fraud_merchants, agg.TOP_FRAUD_MERCHANTS_SQL),
    (agg.run_top_risk_countries, agg.TOP_RISK_COUNTRIES_SQL),
    (agg.run_category_counts, agg.CATEGORY_COUNTS_SQL),
    (agg.run_daily_fraud_summary, agg.DAILY_FRAUD_SUMMARY_SQL),
    (agg.run_fraud_rate_country_hour, agg.FRAUD_RATE_COUNTRY_HOUR_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    from tests.conftest import DATA_DIR
    import os

    root = os.path.join(DATA_DIR, scale)
    assert_matches(run(spark, root), sql, root, ordered=True)
