"""Generic table operations: keyed updates, guarded deletes, idempotent node and edge merges, CSV feeds."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.operators.graph_build import merge_edges, merge_nodes
from tessera.sources.feeds import read_csv
from tessera.sources.tables import delete_where, update_by_key


def test_update_by_key_changes_only_matches(spark):
    target = spark.createDataFrame([(1, 10, 0), (2, 5, 1)], "prod_id bigint, stock bigint, sales bigint")
    changes = spark.createDataFrame([(2, 3)], "prod_id bigint, q bigint")
    out = update_by_key(target, changes, ["prod_id"], {"stock": F.col("t.stock") - F.col("c.q"),
                                                       "sales": F.col("t.sales") + F.col("c.q")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, 0), (2, 2, 4)]


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 1.0)], "id bigint, price double")
    kept = delete_where(df, F.col("price") > 2)
    assert sorted(r.id for r in kept.collect()) == [1, 3]


def test_merges_are_idempotent(spark):
    nodes = spark.createDataFrame([(1, "a", 0)], "id bigint, name string, row_no bigint")
    rows = spark.createDataFrame([(2, "b", 5), (2, "B", 3), (1, "z", 9)], "id bigint, name string, row_no bigint")
    once = merge_nodes(nodes, rows, ["id"])
    twice = merge_nodes(once, rows, ["id"])
    assert sorted((r.id, r.name) for r in twice.collect()) == [(1, "a"), (2, "B")]
    keys = once.select("id")
    edges = spark.createDataFrame([], "src bigint, dst bigint, score double")
    new = spark.createDataFrame([(1, 2, 0.5), (1, 2, 0.5), (1, 2, 0.7), (1, 9, 0.1)],
                                "src bigint, dst bigint, score double")
    e1 = merge_edges(edges, new, keys, keys, "src", "dst", ("score",))
    e2 = merge_edges(e1, new, keys, keys, "src", "dst", ("score",))
    assert sorted(tuple(r) for r in e2.collect()) == [(1, 2, 0.5), (1, 2, 0.7)]


def test_read_csv_casts_leniently(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    path = os.path.join(folder, "episodes.csv")
    with open(path, "w") as fh:
        fh.write('NumberOverall,Title,Rating\n1,"Pilot, part 1",8.7\n2,Second,n/a\n')
    df = read_csv(spark, path, {"NumberOverall": "bigint", "Rating": "int"})
    assert [tuple(r) for r in df.orderBy("NumberOverall").collect()] == [(1, "Pilot, part 1", 8), (2, "Second", None)]
