"""Hand-made graph cases: path semantics, traversals, chains, loaders and recommenders."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import graph_build as B
from tessera.operators import recommend as M


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _seeds(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "seed bigint")


def _brute_paths(edges, max_hops):
    adj = collections.defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    out = collections.Counter()

    def walk(seed, node, used, hops):
        if hops:
            out[(seed, node, hops)] += 1
        if hops == max_hops:
            return
        for nxt in adj[node]:
            if (node, nxt) not in used:
                walk(seed, nxt, used | {(node, nxt)}, hops + 1)

    for s in {x for e in edges for x in e}:
        walk(s, s, frozenset(), 0)
    return out


def test_shortest_paths_directed_and_absent(spark):
    e = _edges(spark, [(1, 2), (1, 3), (2, 4), (3, 4)])
    got = {(r.seed, r.node): (r.hops, list(r.path)) for r in G.shortest_paths(e, _seeds(spark, [1, 4])).collect()}
    assert got[(1, 4)] == (2, [1, 2, 4])
    assert (4, 1) not in got


def test_pair_shortest_path_undirected(spark):
    pairs = [("1", "2"), ("1", "3"), ("2", "4"), ("3", "4")]
    both = pairs + [(b, a) for a, b in pairs]
    e = spark.createDataFrame(both, "src string, dst string")
    row = G.pair_shortest_path(e, "4", "1").collect()[0]
    assert row.hops == 2 and row.path[0] == "4" and row.path[-1] == "1"
    assert G.pair_shortest_path(e, "4", "9").count() == 0


def test_pair_shortest_path_from_both_ends(spark):
    rng = random.Random(5)
    pairs = [(str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(60)]
    e = spark.createDataFrame(pairs + pairs[:9], "src string, dst string").checkpoint()
    reached, hops = {"1": 0}, 0
    while hops in reached.values():
        hops += 1
        reached.update({b: hops for a, b in pairs if reached.get(a) == hops - 1 and b not in reached})
    far = max(reached.values())
    assert far > 3
    for target in ["1", next(n for n in reached if reached[n] == far), next(n for n in reached if reached[n] == 2),
                   next(b for b in map(str, range(40)) if b not in reached)]:
        got = [(r.hops, r.path) for r in G.pair_shortest_path(e, "1", target).collect()]
        assert [h for h, _ in got] == [reached[n] for n in reached if n == target]
        for h, path in got:
            assert (path[0], path[-1], len(path)) == ("1", target, h + 1) and set(zip(path, path[1:])) <= set(pairs)


def test_few_nodes_go_to_the_edges(spark):
    """Looking up the edges of a few nodes must not move all edges."""
    e = spark.createDataFrame([("1", "2"), ("2", "3")], "src string, dst string").checkpoint()
    start = spark.createDataFrame([("1", ["1"])], "node string, path array<string>").hint("merge")
    plan = G._next_nodes(start, True, e)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1  # only what was reached


def test_reachable_on_cycle_and_chain(spark):
    e = _edges(spark, [(1, 2), (2, 3), (3, 1), (4, 5), (6, 6)])
    got = {(r.seed, r.node) for r in G.reachable(e, _seeds(spark, [1, 4, 6])).collect()}
    assert got == {(1, 2), (1, 3), (1, 1), (4, 5), (6, 6)}


def test_chain_gaps_and_spans(spark):
    ids, days = [1, 2, 3, 5, 8, 9, 10], [0, 7, 7, 21, 120, 127, 134]
    nodes = spark.createDataFrame([(i, d * 86400) for i, d in zip(ids, days)], "episode_id bigint, aired_ts bigint")
    links = G.link_sequence(nodes, "episode_id", "next_episode_id")
    assert sorted((r.episode_id, r.next_episode_id) for r in links.collect()) == list(zip(ids, ids[1:]))
    five = G.chain_steps(links, "episode_id", "next_episode_id", 5)
    assert sorted((r.first, r.last) for r in five.collect()) == [(1, 9), (2, 10)]


def test_appearance_actor_follows_latest_first_row(spark):
    raw = spark.createDataFrame([(1, "c", "X", 0), (2, "c", "Y", 1), (1, "c", "Z", 2)],
                                "episode_id bigint, character string, actor string, row_no bigint")
    eps = spark.createDataFrame([(1,), (2,)], "episode_id bigint")
    got = sorted((r.episode_id, r.actor) for r in B.load_appearances(raw, eps).collect())
    assert got == [(1, "Y"), (2, "Y")]


def test_episode_text_parsing(spark):
    raw = spark.createDataFrame(
        [(1, "A", " 9.1 ", "8.7", 0), (2, "B", "N/A", "", 1), (3, "C", "", "n/a", 2), (1, "A2", "1", "1", 3)],
        "episode_id bigint, title string, viewers string, rating string, row_no bigint")
    raw = raw.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                            [("date_aired", "string"), ("aired_ts", "bigint"), ("number_in_season", "int"),
                             ("season", "int"), ("director", "string"), ("writers", "string")]])
    nodes, report = B.load_episodes(raw)
    got = {r.episode_id: (r.title, r.viewers, r.ranking) for r in nodes.collect()}
    assert got == {1: ("A", 9.1, 8), 2: ("B", None, None), 3: ("C", None, None)}
    assert sorted(r.row_no for r in report.collect()) == [1, 2]


def _users(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, nationality string, age int, fav_topic bigint, "
                                       "fav_episode bigint, fav_character bigint")


def test_suggest_friends_age_rule(spark):
    users = _users(spark, [(1, "x", 20, 1, 1, 1), (2, "y", 50, 9, 9, 9), (3, "x", 20, 2, 2, 2),
                           (4, "x", 21, 2, 2, 2), (5, "x", 23, 2, 2, 2), (6, "x", 17, 2, 2, 2)])
    edges = _edges(spark, [(1, 2), (2, 3), (2, 4), (2, 5), (2, 6)])
    got = [(r.seed_id, r.friend_id, r.hops) for r in M.suggest_friends(edges, users).collect() if r.seed_id == 1]
    assert sorted(got) == [(1, 3, 2), (1, 5, 2)]


def test_episode_score(spark):
    eps = spark.createDataFrame([(1, 8.0, 9), (2, 7.5, 10), (3, None, 10)],
                                "episode_id bigint, viewers double, ranking int")
    assert {r.episode_id: r.score for r in M.episode_score(eps).collect()} == {1: 8.0, 2: 8.5, 3: None}


def test_inverse_and_weighted_similarity(spark):
    te = spark.createDataFrame([(1, 10, 1.0, "x"), (2, 10, 1.0, "x"), (3, 10, 1.0, "x"), (1, 20, 1.0, "y"),
                                (2, 20, 1.0, "y")], "episode_id bigint, topic_id bigint, score double, topic string")
    nodes = spark.createDataFrame([(i,) for i in range(1, 5)], "episode_id bigint")
    w = M.inverse_weights(te, nodes)
    assert {r.topic: r.weight for r in w.collect()} == {"x": 0.25, "y": 0.5}
    got = {r.episode_id: r.score for r in M.weighted_similar_items(te, w).collect() if r.seed_id == 1}
    assert got == {2: 0.75, 3: 0.25}


def test_similar_items_counts_parallel_edges(spark):
    te = spark.createDataFrame([(1, 10, 0.1, "x"), (1, 10, 0.2, "x"), (2, 10, 0.3, "x")],
                               "episode_id bigint, topic_id bigint, score double, topic string")
    eps = spark.createDataFrame([(1, "A"), (2, "B")], "episode_id bigint, title string")
    got = {(r.seed_id, r.title): (r.shared, list(r.topics)) for r in M.similar_items(te, eps).collect()}
    assert got[(1, "A")] == (2, ["x", "x"])
    assert got[(1, "B")] == (2, ["x", "x"])
    assert got[(2, "A")] == (2, ["x", "x"])
    assert (2, "B") not in got


def test_longest_chain_prefers_smaller_start_and_list(spark):
    e = _edges(spark, [(3, 1), (3, 2), (2, 1), (5, 3), (6, 4), (4, 2), (7, 9)])
    row = G.longest_chain(e).collect()[0]
    assert (row.start_id, row.links, list(row.chain)) == (5, 3, [5, 3, 2, 1])


def test_longest_chain_takes_forward_links_outside_cycles(spark):
    links = [(1, 5), (5, 4), (4, 3)]
    for more in ([], [(3, 5)], [(2, 2)]):
        e = spark.createDataFrame(links + more, "src bigint, dst bigint")
        assert [tuple(r) for r in G.longest_chain(e).collect()] == [(1, 3, [1, 5, 4, 3])]
    assert G.longest_chain(e.filter("src = 2")).collect() == []


def test_reachable_counts_the_fewest_hops(spark):
    e = spark.createDataFrame([(5, 3), (3, 1), (5, 1), (1, 3)], "src bigint, dst bigint")
    seeds = spark.createDataFrame([(1,), (3,), (5,)], "seed bigint")
    assert {tuple(r) for r in G.reachable(e, seeds).select("seed", "node", "hops").collect()} == {
        (5, 3, 1), (5, 1, 1), (3, 1, 1), (3, 3, 2), (1, 3, 1), (1, 1, 2)}
