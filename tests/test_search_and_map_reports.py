"""Searches, maps and flows against their DuckDB reference SQL."""

import pytest

from compare import assert_same, duck
from tradeflow.plans import jobs


def test_port_flow_nodes(spark, sf001):
    from tradeflow.plans import geo as g
    got = jobs.port_flow_nodes(spark, sf001)
    assert_same(got, duck(sf001, g.PORT_FLOW_NODES_SQL))
    nodes = [r["node"] for r in got.collect()]
    assert sorted(nodes) == list(range(len(nodes)))


def test_country_month_pivot(spark, sf001):
    from tradeflow.plans import summary
    long = jobs.country_month_matrix(spark, sf001)
    wide = summary.country_month_pivot(long)
    assert wide.count() == long.select("label").distinct().count()
    assert len(wide.columns) == 1 + long.select("mes").distinct().count()
