"""Components that further links join."""

from __future__ import annotations

from termweight.llm.linking import _joined


def test_links_between_components_join_all_their_members(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "node bigint, component bigint")
    # 7 and 3 have had no link so far.
    found = spark.createDataFrame([(6, 2), (7, 6), (7, 6), (3, 9)], "a bigint, b bigint")
    rows = [tuple(r) for r in _joined(groups, found).select("node", "component").collect()]
    assert sorted(rows) == [(1, 1), (2, 1), (3, 3), (5, 1), (6, 1), (7, 1), (8, 3), (9, 3)]
