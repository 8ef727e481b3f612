"""Hand-made shop cases: pricing modes, serial admission, replenishment tiers, validation order."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators import retail as R

D = Decimal


def _lines(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, line int, prod_id bigint, quantity bigint")


def _discounts(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, line int, prod_id bigint, factor decimal(3,2)")


def _products(spark, rows):
    return spark.createDataFrame(rows, "prod_id bigint, category int, price decimal(12,2)")


@pytest.mark.parametrize("mode,order,expected", [
    ("compound", [1, 2], ("104.55", "12.67", "117.22")),
    ("compound", [2, 1], ("119.85", "14.53", "134.38")),
    ("unit", [1, 2], ("25.93", "3.14", "29.07")),
    ("extended", [1, 2], ("68.85", "8.34", "77.19")),
])
def test_pricing_modes(spark, mode, order, expected):
    # product 1 costs 10.50 and is bought twice; product 2 costs 20.00 and is bought three times
    qty = {1: 2, 2: 3}
    lines = _lines(spark, [(1, i + 1, p, qty[p]) for i, p in enumerate(order)])
    disc = _discounts(spark, [(1, i + 1, p, D("0.85")) for i, p in enumerate(order)])
    prods = _products(spark, [(1, 1, D("10.50")), (2, 1, D("20.00"))])
    row = R.price_baskets(disc, lines, prods, mode).collect()[0]
    assert (str(row.netamount), str(row.tax), str(row.totalamount)) == expected


def test_compound_overflow_gives_null_amounts(spark):
    lines = _lines(spark, [(1, i, 1, 5) for i in range(1, 30)])
    disc = _discounts(spark, [(1, i, 1, D("1.00")) for i in range(1, 30)])
    prods = _products(spark, [(1, 1, D("29.99"))])
    row = R.price_baskets(disc, lines, prods, "compound").collect()[0]
    assert row.netamount is None and row.tax is None and row.totalamount is None


def _requests(spark, rows):
    base = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(rid, base, base + dt.timedelta(minutes=rid), 1, None, None) for rid in rows],
        "request_id bigint, request_ts timestamp_ntz, received_ts timestamp_ntz, customerid bigint, "
        "prods array<bigint>, quantities array<bigint>")


def test_admission_frees_stock_of_rejected_baskets(spark):
    # stock A(1) = 10, B(2) = 1; a single running sum would wrongly reject requests 2 and 4
    inv = spark.createDataFrame([(1, 10, 0), (2, 1, 0)], "prod_id bigint, quan_in_stock bigint, sales bigint")
    lines = _lines(spark, [(1, 1, 1, 6), (1, 2, 2, 2), (2, 1, 1, 6), (3, 1, 1, 5), (4, 1, 1, 4)])
    got = {r.request_id: r.accepted for r in R.admit_requests(_requests(spark, [1, 2, 3, 4]), lines, inv).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True}


def _serial(stock, baskets):
    stock = dict(stock)
    out = {}
    for rid, demand in baskets:
        ok = all(q <= stock[p] for p, q in demand.items() if p in stock)
        if ok:
            for p, q in demand.items():
                if p in stock:
                    stock[p] -= q
        out[rid] = ok
    return out


@pytest.mark.parametrize("seed,most", [(7, 6), (8, 25), (9, 25)])
def test_admission_matches_serial_model_on_random_baskets(spark, seed, most):
    rng = random.Random(seed)
    stock = {p: rng.randint(-1, most) for p in range(1, 5)}
    baskets, rows = [], []
    for rid in range(1, 41):
        demand = {}
        for line in range(1, rng.randint(1, 4) + 1):
            p, q = rng.randint(1, 6), rng.randint(1, 3)
            rows.append((rid, line, p, q))
            demand[p] = demand.get(p, 0) + q
        baskets.append((rid, demand))
    inv = spark.createDataFrame([(p, s, 0) for p, s in stock.items()], "prod_id bigint, quan_in_stock bigint, sales bigint")
    got = {r.request_id: r.accepted for r in
           R.admit_requests(_requests(spark, list(range(1, 41))), _lines(spark, rows), inv, chunk=4).collect()}
    assert got == _serial(stock, baskets)


def test_replenishment_tiers_and_second_run(spark):
    inv = spark.createDataFrame(
        [(10001, 2, 200), (1, 1, 100), (2, 3, 100), (3, 5, 60), (4, 1, 10), (5, 0, 9), (6, 0, 7), (7, 2, 8),
         (8, 0, 0)], "prod_id bigint, quan_in_stock bigint, sales bigint")
    plan = R.reorder_plan(R.low_stock(inv), "2026-01-01")
    got = {r.prod_id: (r.tier, r.quan_reordered) for r in plan.collect()}
    assert got == {10001: (1, 303), 1: (1, 152), 2: (2, 124), 3: (2, 78)}
    row = plan.filter("prod_id = 10001").collect()[0]
    assert (row.date_low, row.date_reordered, row.date_expected) == (
        dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 1, 8))
    after = R.replenish(inv, plan)
    again = {r.prod_id: (r.tier, r.quan_reordered) for r in R.reorder_plan(R.low_stock(after), "2026-01-01").collect()}
    assert again == {4: (1, 17), 5: (2, 11)}


def test_validation_reason_order(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [(1, None, [1], [1]), (2, 9, [1], [1]), (3, 1, [], []), (4, 1, [1, 2], [1]),
            (5, 1, [1], [0]), (6, 1, [1, 99, None], [1, 1, 1]), (7, 1, [1, 3], [1, 1]), (8, 1, [1], [2]),
            (8, 1, [1], [2])]
    reqs = spark.createDataFrame([(r, base, base, c, p, q) for r, c, p, q in rows],
                                 "request_id bigint, request_ts timestamp_ntz, received_ts timestamp_ntz, "
                                 "customerid bigint, prods array<bigint>, quantities array<bigint>")
    customers = spark.createDataFrame([(1, 30)], "customerid bigint, age int")
    products = _products(spark, [(1, 1, D("10.99")), (3, 1, None)])
    got = {r.request_id: (r.reason, r.prod_id)
           for r in R.validate_requests(R.distinct_requests(reqs), customers, products).collect()}
    assert got == {1: ("unknown_customer", None), 2: ("unknown_customer", None), 3: ("empty_basket", None),
                   4: ("length_mismatch", None), 5: ("bad_quantity", None), 6: ("unknown_product", 99),
                   7: ("unknown_product", 3)}


def test_stock_ratio_rounds_half_away_from_zero(spark):
    inv = spark.createDataFrame([(1, 1, 7), (2, -1, 3), (3, 0, 0), (4, 1, 1999999)],
                                "prod_id bigint, quan_in_stock bigint, sales bigint")
    got = {r.prod_id: r.stock_ratio for r in R.stock_ratio(inv).collect()}
    assert got == {1: D("0.125000"), 2: D("-0.500000"), 3: None, 4: D("0.000001")}


def test_checkout_conserves_stock_and_never_oversells(spark, sf0001):
    from tessera.plans.shop import Shop
    shop = Shop.read(spark, sf0001)
    out = R.checkout(shop.customers, shop.products, shop.inventory, shop.orders, shop.orderlines, shop.requests)
    before = {r.prod_id: (r.quan_in_stock, r.sales) for r in shop.inventory.collect()}
    after = {r.prod_id: (r.quan_in_stock, r.sales) for r in out["inventory"].collect()}
    assert before.keys() == after.keys()
    for p, (s0, v0) in before.items():
        s1, v1 = after[p]
        assert s0 + v0 == s1 + v1
        if s0 >= 0:
            assert s1 >= 0
    n_req = shop.requests.select("request_id").distinct().count()
    assert out["outcome"].count() == n_req
    accepted = out["outcome"].filter(F.col("status") == "accepted").count()
    assert out["orders"].count() == accepted


def test_only_first_accepted_request_is_a_first_purchase(spark):
    base = dt.datetime(2026, 1, 1)
    acc = spark.createDataFrame([(1, base, base + dt.timedelta(minutes=5), 7), (2, base, base, 7),
                                 (3, base, base, 8)],
                                "request_id bigint, request_ts timestamp_ntz, received_ts timestamp_ntz, customerid bigint")
    orders = spark.createDataFrame([(100, 8)], "orderid bigint, customerid bigint")
    lines = spark.createDataFrame([(100,)], "orderid bigint")
    got = {r.request_id: r.first_purchase for r in R.first_accepted_purchase(acc, orders, lines).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_order_ids_follow_arrival_and_lines_keep_repeats(spark):
    base = dt.datetime(2026, 1, 1)
    # request 3 arrived first; 1 and 2 at the same moment
    accepted = spark.createDataFrame(
        [(1, base + dt.timedelta(days=3), base + dt.timedelta(minutes=5), 7),
         (2, base, base + dt.timedelta(minutes=5), 8), (3, base, base, 7)],
        "request_id bigint, request_ts timestamp_ntz, received_ts timestamp_ntz, customerid bigint")
    orders = spark.createDataFrame([(40,), (12,)], "orderid bigint")
    ids = R.assign_order_ids(accepted, orders)
    assert {r.request_id: r.orderid for r in ids.collect()} == {3: 41, 1: 42, 2: 43}
    lines = _lines(spark, [(1, 1, 5, 2), (1, 2, 5, 1), (3, 1, 6, 4)])
    got = sorted(tuple(r) for r in R.record_order_lines(lines, ids, accepted).collect())
    assert got == [(1, 41, 6, 4, dt.date(2026, 1, 1), 7), (1, 42, 5, 2, dt.date(2026, 1, 4), 7),
                   (2, 42, 5, 1, dt.date(2026, 1, 4), 7)]


def test_basket_too_large_to_price_is_rejected_and_takes_no_stock(spark):
    base = dt.datetime(2026, 1, 1)
    requests = spark.createDataFrame(
        [(1, base, base, 7, [1] * 29, [5] * 29), (2, base, base + dt.timedelta(minutes=1), 7, [2], [2])],
        "request_id bigint, request_ts timestamp_ntz, received_ts timestamp_ntz, customerid bigint, "
        "prods array<bigint>, quantities array<bigint>")
    out = R.checkout(
        spark.createDataFrame([(7, 30)], "customerid bigint, age int"),
        _products(spark, [(1, 1, D("29.99")), (2, 1, D("10.00"))]),
        spark.createDataFrame([(1, 500, 0), (2, 3, 0)], "prod_id bigint, quan_in_stock bigint, sales bigint"),
        spark.createDataFrame([], "orderid bigint, customerid bigint, totalamount decimal(12,2)"),
        spark.createDataFrame([], "orderlineid int, orderid bigint, prod_id bigint, quantity bigint, orderdate date"),
        requests)
    got = {r.request_id: (r.status, r.reason, r.orderid, r.netamount) for r in out["outcome"].collect()}
    # first purchase of a product on offer: 10.00 * 0.85 * 2
    assert got == {1: ("rejected", "amount_too_large", None, None), 2: ("accepted", None, 1, D("17.00"))}
    assert {r.prod_id: r.quan_in_stock for r in out["inventory"].collect()} == {1: 500, 2: 1}
