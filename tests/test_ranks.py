"""Positions of rows in a sorted table, counted over many tasks."""

from collections import Counter

from pulseboard.operators.ranks import numbered


def test_rows_are_numbered_without_gaps_in_order(spark):
    # Half of the rows are one repeated row.
    rows = [("a", 5)] * 500 + [("a", i) for i in range(300)] + [("b", -i) for i in range(200)]
    table = spark.createDataFrame(rows, "g string, v long").repartition(7)
    got = numbered(table, "g", ["v"]).collect()
    for group in "ab":
        own = sorted((r.slot, r.v) for r in got if r.g == group)
        assert [s for s, _ in own] == list(range(len(own)))
        assert {r.size for r in got if r.g == group} == {len(own)}
        assert [v for _, v in own] == sorted(v for g, v in rows if g == group)
    assert Counter((r.g, r.v) for r in got) == Counter(rows)
    assert numbered(table.where("false"), "g", ["v"]).count() == 0
