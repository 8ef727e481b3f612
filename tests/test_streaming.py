"""Request-feed stream: schema on read, replay-safe deduplication and checkout restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.operators.retail import checkout
from tessera.plans.shop import Shop
from tessera.sources.steps import RunningSums
from tessera.streaming.checkout_stream import OUTCOME_SCHEMA, REQUEST_SCHEMA, ShopStore, checkout_stream, dedupe_to_table


def _feed(spark, sf_dir, folder):
    reqs = spark.read.parquet(os.path.join(sf_dir, "purchase_requests.parquet"))
    # the same messages written twice, as a replaying producer would
    reqs.write.parquet(os.path.join(folder, "a"))
    reqs.write.parquet(os.path.join(folder, "b"))
    return reqs


def test_dedupe_is_replay_safe(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="feed-")
    reqs = _feed(spark, sf0001, os.path.join(folder, "in"))
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    first = dedupe_to_table(spark, os.path.join(folder, "in", "*"), out, ckpt)
    n = reqs.select("request_id").distinct().count()
    assert first.count() == n
    assert first.schema == REQUEST_SCHEMA
    again = dedupe_to_table(spark, os.path.join(folder, "in", "*"), out, ckpt)
    assert again.count() == n


def test_checkout_stream_restart_repeats_no_work(spark, sf0001):
    shop = Shop.read(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(sf0001, "purchase_requests.parquet")
    args = (spark, feed, shop.customers, shop.products, shop.inventory, shop.orders, shop.orderlines,
            os.path.join(folder, "store"), os.path.join(folder, "ckpt"))
    first = {tuple(r) for r in checkout_stream(*args).collect()}
    second = {tuple(r) for r in checkout_stream(*args).collect()}
    assert first == second
    assert len(first) == shop.requests.select("request_id").distinct().count()
    accepted = [r for r in first if r[1] == "accepted"]
    assert len({r[3] for r in accepted}) == len(accepted)
    assert all(r[3] > 0 for r in accepted)


def test_checkout_stream_over_several_batches_serves_each_request_once(spark, sf0001):
    shop = Shop.read(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="stream-multi-")
    reqs = shop.requests
    cut = reqs.approxQuantile("request_id", [0.5], 0.0)[0]
    feed = os.path.join(folder, "feed")
    # two files; the second also replays a few messages of the first
    reqs.filter(reqs.request_id <= cut).coalesce(1).write.parquet(os.path.join(feed, "part1"))
    reqs.filter((reqs.request_id > cut) | (reqs.request_id < cut / 2 + 50)).coalesce(1) \
        .write.parquet(os.path.join(feed, "part2"))
    out = checkout_stream(spark, os.path.join(feed, "*"), shop.customers, shop.products, shop.inventory,
                          shop.orders, shop.orderlines, os.path.join(folder, "store"),
                          os.path.join(folder, "ckpt"), files_per_batch=1)
    rows = out.collect()
    ids = [r.request_id for r in rows]
    assert len(ids) == len(set(ids)) == reqs.select("request_id").distinct().count()
    store = ShopStore(spark, os.path.join(folder, "store"), shop.customers, shop.products)
    assert store.steps.last() >= 2
    opening = {r.prod_id: r for r in shop.inventory.collect()}
    sold = {r.prod_id: r.q for r in store.steps.read("orderlines", "prod_id long, quantity long").groupBy("prod_id").agg(F.sum("quantity").alias("q")).collect()}
    last = store.inventory().collect()
    assert len(last) == len(opening)
    for r in last:
        assert r.quan_in_stock == opening[r.prod_id].quan_in_stock - sold.get(r.prod_id, 0)
        assert r.sales == opening[r.prod_id].sales + sold.get(r.prod_id, 0)
        assert r.quan_in_stock >= min(0, opening[r.prod_id].quan_in_stock)


def test_batches_see_the_same_past_as_whole_tables(spark, sf0001, monkeypatch):
    """Five batches from running sums equal checkouts that read all orders, also where sums are merged in between."""
    monkeypatch.setattr(RunningSums, "MERGE", 2)
    shop = Shop.read(spark, sf0001)
    store = ShopStore(spark, tempfile.mkdtemp(prefix="sums-"), shop.customers, shop.products, as_of="2026-02-01")
    store.open(shop.inventory, shop.orders, shop.orderlines)
    inventory, orders, lines = shop.inventory, shop.orders, shop.orderlines
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    for n in range(5):
        batch = shop.requests.filter(shop.requests.request_id % 5 == n).dropDuplicates(["request_id"])
        want = checkout(shop.customers, shop.products, inventory, orders, lines, batch, "2026-02-01")
        want = {name: df.checkpoint() for name, df in want.items()}
        store(batch, n)
        store(batch, n)  # a repeated batch changes nothing
        assert rows(store.steps.read("outcome", OUTCOME_SCHEMA, n + 1)) == rows(want["outcome"])
        assert rows(store.inventory()) == rows(want["inventory"])
        inventory, orders = want["inventory"], orders.unionByName(want["orders"])
        lines = lines.unionByName(want["orderlines"].select(*lines.columns))


def test_requests_of_any_age_are_taken(spark, sf0001):
    shop = Shop.read(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="late-")
    feed = os.path.join(folder, "feed")
    reqs = shop.requests
    dedupe = lambda: dedupe_to_table(spark, os.path.join(feed, "*"), os.path.join(folder, "out"), os.path.join(folder, "c1"))
    serve = lambda: checkout_stream(spark, os.path.join(feed, "*"), shop.customers, shop.products, shop.inventory,
                                    shop.orders, shop.orderlines, os.path.join(folder, "store"), os.path.join(folder, "c2"))
    # the newer requests are served first; weeks older ones arrive after a stop
    reqs.filter("received_ts >= '2026-01-20'").write.parquet(os.path.join(feed, "new"))
    dedupe()
    serve()
    reqs.filter("received_ts < '2026-01-10'").write.parquet(os.path.join(feed, "old"))
    want = sorted(r[0] for r in reqs.filter("received_ts >= '2026-01-20' or received_ts < '2026-01-10'")
                  .select("request_id").distinct().collect())
    for table in (dedupe(), serve()):
        assert sorted(r.request_id for r in table.select("request_id").collect()) == want
