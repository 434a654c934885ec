"""Physical plans stay in the JVM and read only the columns they need."""

import pytest

from reelrank.plans import catalog, ingest, model
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_parse_is_jvm_only(spark):
    from reelrank.operators import ingest as ops
    from reelrank.sources.tables import read_table

    parsed = ops.parse_rating_lines(read_table(spark, data_dir("sf0.001"), "rating_feed"))
    assert not any(node in _plan(parsed) for node in PYTHON_NODES)


def test_scans_are_pruned(spark):
    plan = _plan(catalog.rating_distribution(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<rating:int>" in plan


def test_current_ratings_need_no_sorted_aggregate(spark):
    from reelrank.operators.cleaning import latest_rating_per_pair
    from reelrank.sources.tables import read_table

    plan = _plan(latest_rating_per_pair(read_table(spark, data_dir("sf0.001"), "film_ratings")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
