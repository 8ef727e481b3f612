"""The clean cast list: spelling changes nothing but the spelling shown."""

from tessera.operators.graph_build import cast_register

# Names made up for the test.
ROWS = [(1, "Ann", "Bo Lee"), (2, "Ann", " bo  lee "), (2, "Ann", "BO\tLEE"), (3, "Ann", "Bo Lee"), (3, "Cid", "bo lee"), (1, "Cid", "Bó Lee"),
        (4, "Ann", "Di"), (9, "Ann", "Di"), (1, "Ann", None), (1, None, "Di"), (1, "Ann", " \n")]


def test_cast_register(spark):
    episodes = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4)], "episode_id long")
    load = lambda rows: [tuple(r) for r in cast_register(spark.createDataFrame(rows, "episode_id long, character string, actor string"), episodes).collect()]
    want = [("Ann", "Bo Lee", 3, 1, 3), ("Ann", "Di", 1, 4, 4), ("Cid", "Bo Lee", 1, 3, 3), ("Cid", "Bó Lee", 1, 1, 1)]
    assert sorted(load(ROWS)) == want
    other = load([(e, c, a and f"  {a.upper()}\n") for e, c, a in ROWS])
    assert sorted(r[:1] + r[2:] for r in other) == sorted(r[:1] + r[2:] for r in want)
