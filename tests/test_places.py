"""Picking rows by their stored places."""

from __future__ import annotations

from rankmart.operators.materialize import at_places


def test_listed_and_other_rows(spark):
    numbers = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 1 << 33, (1 << 33) + 1, (5 << 33) + 40_000]
    rows = spark.createDataFrame([(n, str(n)) for n in numbers], "place long, text string")
    for listed in ([], numbers, numbers[::2], numbers[1::3]):
        places = spark.createDataFrame([(n,) for n in [*listed, *listed]], "place long")
        assert {r.place for r in at_places(rows, places).collect()} == set(listed)
        assert sorted(r.text for r in at_places(rows, places, listed=False).collect()) == sorted(str(n) for n in numbers if n not in listed)


def test_long_lists_take_little_room(spark):
    """Half a million places are sent to the tasks as 17 bitmaps, not as rows."""
    places = spark.range(500_000).withColumnRenamed("id", "place")
    found = at_places(places, places)
    assert found.count() == 500_000
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    sent = plan[plan.index("BroadcastExchange"):]
    assert "bitmap_construct_agg" in sent
