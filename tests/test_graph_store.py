"""CSV exports as exact round trips, and merging exports into a stored graph."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.graph_store import TABLES, merge_export
from tessera.session import new_run_dir
from tessera.sources.feeds import read_csv, write_csv
from tessera.sources.steps import StepTables

TEXTS = [None, "", " ", "  a ", '"', '""', 'a "b", c', "a,b", "\\", '\\"', "\\N", "null", "line\nbreak", "\r\n", "a\rb", "\n", "\t", "é ", "#x", "'"]


def test_csv_changes_no_value(spark):
    rows = [(i, a, b, i / 7) for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    df = spark.createDataFrame(rows + [(None, None, None, None)], "id long, a string, `b c` string, x double")
    path = new_run_dir(spark, "csv")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, {"id": "bigint", "x": "double"})
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text(alphabet=' ",\\\n\r\tab', max_size=6), st.none() | st.text(alphabet=' ",\\\n\r\tab', max_size=6)), min_size=1, max_size=200))
def test_csv_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    path = new_run_dir(spark, "csv")
    write_csv(df, path)
    assert sorted(map(repr, read_csv(spark, path, {}).collect())) == sorted(map(repr, df.collect()))


def export(spark, episodes, appearances, topics):
    return (spark.createDataFrame([(i, n, f"t{i}", "9.1", "", None, 1, s, "8.7") for n, (i, s) in enumerate(episodes)],
                                  "episode_id long, row_no long, title string, viewers string, date_aired string, aired_ts long, "
                                  "number_in_season int, season int, rating string"),
            spark.createDataFrame([(*r, n) for n, r in enumerate(appearances)], "episode_id long, character string, actor string, row_no long"),
            spark.createDataFrame([(*r, n) for n, r in enumerate(topics)], "episode_id long, topic_id long, topic string, score double, row_no long"))


def test_merge_adds_only_what_is_new(spark):
    store = StepTables(spark, new_run_dir(spark, "graph"))
    first = export(spark, [(1, 1), (2, 1)], [(1, "Ann", "x"), (9, "Bob", "y")], [(1, 5, "cats", 0.5)])
    second = export(spark, [(1, 3), (3, 2), (3, 4), (4, None)], [(1, "Ann", "new"), (3, "Ann", "new"), (2, "Cid", None), (9, "Bob", "y"), (3, None, "z")],
                    [(1, 5, "dogs", 0.5), (1, 5, "cats", 0.7), (4, 6, "owls", None), (9, 7, "ants", 0.1)])
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert len(rows(merge_export(store, *first))) == 9
    want = [("episode", "3", None, None), ("episode", "4", None, None), ("season", "2", None, None), ("in_season", "3", "2", None),
            ("character", "Cid", None, None), ("appeared_in", "Ann", "3", None), ("appeared_in", "Cid", "2", None),
            ("topic", "6", None, None), ("topic", "7", None, None), ("has_topic", "1", "5", 0.7)]
    # a merge that stopped half-way leaves rows that nobody reads
    store.write("episodes", 1, store.read("episodes", TABLES["episodes"]))
    assert store.read("episodes", TABLES["episodes"]).count() == 2
    assert rows(merge_export(store, *second)) == sorted(want, key=repr)
    assert rows(merge_export(store, *second)) == rows(merge_export(store, *first)) == []
    assert {r.episode_id: r.season for r in store.read("episodes", TABLES["episodes"]).collect()} == {1: 1, 2: 1, 3: 2, 4: None}
    assert [tuple(r) for r in store.read("characters", TABLES["characters"]).filter("character = 'Ann'").collect()] == [("Ann", "x")]
    assert store.last() == 3
