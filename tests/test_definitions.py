"""Tests that queries with a reference SQL definition return the same results as that SQL."""

from __future__ import annotations

import inspect

import pytest

from footfall.cli import table_commands
from footfall.definitions import has_sql
from footfall.storage.scratch import materialize
from tests.support import get_physical_plan, recorded_plans

QUERIES = {name: query for name, query in table_commands().items() if has_sql(name)}

REPLAY_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if "deliveries" in inspect.signature(query).parameters
]

# Physical plan nodes that compare all pairs of rows or move rows from the JVM to Python.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "Python", "InPandas")


def test_recorded_plans_include_materialized_steps(spark):
    with recorded_plans() as plans:
        result = materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert "Join" not in get_physical_plan(result) and any(
        node in plans[0] for node in UNSCALABLE_NODES
    )
