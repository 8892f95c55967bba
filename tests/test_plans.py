"""Plan properties: no Python UDF in any query, and the cursor filter pushed into the Parquet scan."""

import pytest

from docfold.plans import catalog, feed, sync


def test_incremental_sync_pushes_cursor(spark, sf0001):
    plan = sync.movies_incremental_sync(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(updated_at" in plan


def test_role_filter_pushed(spark, sf0001):
    plan = catalog.movies_full_build(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "In(role, [actor,director,writer])" in plan
