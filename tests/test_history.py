import random

import pytest

from flowtable.operators.history import carried_values, running_history
from flowtable.operators.scan import chunk_cuts, with_place
from tests.conftest import rows_of_spark


def _brute(rows):
    seen = {}
    out = {}
    for oid, user, val in sorted(rows):
        hist = seen.setdefault(user, [])
        if val in hist:
            hist.remove(val)
        hist.insert(0, val)
        out[oid] = tuple(hist)
    return out


@pytest.mark.parametrize("chunk", [1, 3, 50, 4096])
def test_history_equals_brute_force(spark, chunk):
    rnd = random.Random(chunk)
    # A hot user with many repeats and a few quiet users; values repeat often.
    rows = [(i * 2 + rnd.randint(0, 1), "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b"]),
             rnd.choice(["p1", "p2", "p3", "x", "y"])) for i in range(300)]
    df = spark.createDataFrame(rows, "line_id long, user string, value string")
    got = {r[0]: r[3] for r in rows_of_spark(running_history(df, "user", "line_id", "value", chunk))}
    assert got == _brute(rows)


def test_example_moves_repeat_to_front(spark):
    df = spark.createDataFrame([(1, "u", "p1"), (2, "u", "p2"), (3, "u", "p1")], "line_id long, user string, value string")
    got = sorted((r[0], r[3]) for r in rows_of_spark(running_history(df, "user", "line_id", "value", 1)))
    assert got == [(1, ("p1",)), (2, ("p2", "p1")), (3, ("p1", "p2"))]


def test_values_are_carried_only_where_their_user_has_rows(spark):
    """A user seen at the start and the end does not pay for the chunks in between."""
    rows = [(0, "rare", "x"), *[(i, "busy", "y") for i in range(1, 200)], (200, "rare", "z")]
    df = spark.createDataFrame(rows, "line_id long, user string, value string")
    tagged = with_place(df, ["user"], "line_id", chunk_cuts(df, "line_id", 10))
    carried = carried_values(tagged, "line_id", "value").where("_place.k0 = 'rare'").collect()
    assert [(r["value"], r["last"]) for r in carried] == [("x", 0)]
