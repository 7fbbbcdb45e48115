"""Each query equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from shoplens.operators import ads, topic_audit
from shoplens.plans import queries as q
from tests.conftest import assert_same_rows, duck_over, sf_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def duck(scale):
    return duck_over(sf_dir(scale))


def test_sliding_hour_matches_sql(spark):
    base = sf_dir("sf0.001")
    assert_same_rows(q.sliding_hour_ad_clicks(spark, base), duck_over(base), ads.SLIDING_HOUR_AD_CLICKS_SQL)
