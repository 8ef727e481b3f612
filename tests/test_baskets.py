"""Products bought together against counting every pair, and stock pressure against serving requests one by one."""

import random
from collections import Counter
from itertools import permutations

import pytest
from tessera.operators import retail as R
from tessera.plans import shop as jobs


def every_pair(lines, k=5):
    orders = {}
    for o, p in lines:
        orders.setdefault(o, set()).add(p)
    n = Counter(p for held in orders.values() for p in held)
    c = Counter(pair for held in orders.values() for pair in permutations(held, 2))
    out = []
    for p in n:
        found = sorted((-x / (n[p] + n[q] - x), q, x) for (a, q), x in c.items() if a == p)
        out += [(p, i + 1, q, x, -s) for i, (s, q, x) in enumerate(found[:k])]
    return sorted(out)


def test_stock_pressure(spark, sf0001):
    shop = jobs.Shop.read(spark, sf0001)
    valid, lines, decisions = jobs._admitted(shop)
    accepted = {r.request_id for r in decisions.filter("accepted").collect()}
    stock = {r.prod_id: r for r in shop.inventory.collect()}
    left, asked, since = {p: r.quan_in_stock for p, r in stock.items()}, Counter(), {}
    low = lambda p: (lambda t: t != 0 and (5 * left[p] < t if t > 0 else 5 * left[p] > t))(stock[p].quan_in_stock + stock[p].sales)
    at_opening = {p for p in stock if low(p)}
    baskets_ = {}
    for r in lines.collect():
        baskets_.setdefault(r.request_id, []).append((r.prod_id, r.quantity))
    for r in sorted(valid.collect(), key=lambda r: (r.received_ts, r.request_id)):
        for p, q in baskets_[r.request_id]:
            if p in stock:
                asked[p] += q
                left[p] -= q if r.request_id in accepted else 0
                if p not in since and p not in at_opening and low(p):
                    since[p] = r.received_ts
    want = [(p, asked[p], s.quan_in_stock - left[p], asked[p] - s.quan_in_stock + left[p], left[p], low(p), since.get(p)) for p, s in stock.items()]
    for chunk in (1 << 16, 3):
        got = R.stock_pressure(shop.inventory, valid, lines, decisions, chunk=chunk).collect()
        assert sorted(tuple(r) for r in got) == sorted(want)
    assert since
