"""Card velocity and merchant spellings, on small hand-made tables with odd rows."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tests.conftest import DATA_DIR
from tests.oracle import assert_matches
from txn_analytics.operators import merchants
from txn_analytics.operators.merchants import common_purchase_points, merchant_name_variants


def test_merchant_folding(spark):
    # Made-up names: case, inner and outer white space, accents, a missing name and one outside the catalog.
    names = ["Café Noir", "CAFÉ  NOIR ", "café noir\n", "Cafe Noir", None, " Kiosk", "Café Noir"]
    tx = spark.createDataFrame([(n,) for n in names], "merchant string")
    catalog = spark.createDataFrame([("Café Noir",), ("café noir",), ("Unused",)], "merchant string")
    got = {tuple(r) for r in merchant_name_variants(tx, catalog).collect()}
    assert got == {
        ("Café Noir", True, 3, 4),
        ("cafe noir", False, 1, 1),
        ("kiosk", False, 1, 1),
        (None, False, 0, 1),
    }


def test_common_purchase_points_edges(spark):
    # Made-up transactions: fraud before, at and after the first visit, spellings of one shop, and a row without a card.
    rows = [
        ("C1", "Shop", 1, False), ("C1", "SHOP ", 5, False), ("C1", "Else", 3, True),
        ("C2", "shop", 4, False), ("C2", "Else", 4, True),
        ("C3", "Shop", 2, False), ("C3", "Shop", 3, True), ("C3", "Shop", 9, True),
        (None, "Shop", 1, False), ("C4", "Kiosk", 1, False),
    ]
    tx = spark.createDataFrame(
        [(c, m, dt.datetime(2025, 1, day), fraud) for c, m, day, fraud in rows],
        "card_id string, merchant string, timestamp timestamp_ntz, is_fraud boolean",
    )
    catalog = spark.createDataFrame([("Shop",)], "merchant string")
    got = {tuple(r) for r in common_purchase_points(tx, catalog).collect()}
    assert got == {("Shop", 3, 2, 100.0 * 2 / 3), ("kiosk", 1, 0, 0.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_common_purchase_points_match_reference_sql(spark, scale):
    root = os.path.join(DATA_DIR, scale)
    assert_matches(merchants.run_common_purchase_points(spark, root), merchants.COMMON_PURCHASE_POINTS_SQL, root)
