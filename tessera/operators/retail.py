"""Shop operators: basket validation, promotions, pricing, admission, stock and replenishment.

A purchase request is ``(request_id, request_ts, received_ts, customerid, prods,
quantities)`` with two parallel arrays. Every operator works on a whole table of
requests at once; one request gives the answer a single checkout call would.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.money import MONEY, dec, order_amounts, to_money
from tessera.functions.ordering import global_position, top_k
from tessera.session import checkpoint_dir
from tessera.sources.tables import update_by_key

ARRIVAL_ORDER = ["received_ts", "request_id"]

# Promotion constants of the checkout: first-purchase offer and best-customer discount.
FIRST_PURCHASE_FACTOR = Decimal("0.85")
BEST_CUSTOMER_FACTOR = Decimal("0.80")
NO_DISCOUNT = Decimal("1.00")


def _as_date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


# ---------------------------------------------------------------- requests and lines

def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; replayed messages are identical copies."""
    return requests.dropDuplicates(["request_id"])


def basket_lines(requests: DataFrame) -> DataFrame:
    """One row per basket position (1-based): request_id, line, prod_id, quantity.

    A product listed twice gives two lines; a missing quantity is null; extra
    quantities beyond ``prods`` are ignored; null or empty baskets give no rows.
    """
    return (requests
            .select("request_id", "quantities", F.posexplode("prods").alias("pos", "prod_id"))
            .select("request_id",
                    (F.col("pos") + 1).cast("int").alias("line"),
                    "prod_id",
                    F.get("quantities", F.col("pos")).alias("quantity")))


def validate_requests(requests: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rejected requests with the first failing reason: request_id, reason, prod_id.

    Tests in order: unknown_customer, empty_basket, length_mismatch, bad_quantity,
    unknown_product (null element, unknown id, or a product without a price; prod_id
    names the lowest failing position). Valid requests give no row.
    """
    known_customers = customers.select("customerid").distinct().withColumn("__known", F.lit(True))
    req = requests.join(known_customers, "customerid", "left")
    shape_reason = (
        F.when(F.col("customerid").isNull() | F.col("__known").isNull(), F.lit("unknown_customer"))
        .when(F.col("prods").isNull() | (F.size("prods") == 0), F.lit("empty_basket"))
        .when(F.col("quantities").isNull() | (F.size("quantities") != F.size("prods")), F.lit("length_mismatch"))
        .when(F.exists("quantities", lambda q: q.isNull() | (q <= 0)), F.lit("bad_quantity")))
    req = req.withColumn("__shape", shape_reason)
    early = req.filter(F.col("__shape").isNotNull()).select(
        "request_id", F.col("__shape").alias("reason"), F.lit(None).cast("bigint").alias("prod_id"))

    priced = products.filter(F.col("price").isNotNull()).select("prod_id").distinct() \
        .withColumn("__priced", F.lit(True))
    lines = basket_lines(req.filter(F.col("__shape").isNull()).select("request_id", "prods", "quantities"))
    bad_lines = (lines.join(priced, "prod_id", "left")
                 .filter(F.col("__priced").isNull())
                 .groupBy("request_id")
                 .agg(F.min(F.struct("line", "prod_id")).alias("first_bad"))
                 .select("request_id", F.lit("unknown_product").alias("reason"),
                         F.col("first_bad.prod_id").alias("prod_id")))
    return early.unionByName(bad_lines)


def valid_requests(requests: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct requests with no rejection row."""
    reqs = distinct_requests(requests)
    rejected = validate_requests(reqs, customers, products).select("request_id")
    return reqs.join(rejected, "request_id", "left_anti")


def customers_with_history(orders: DataFrame, orderlines: DataFrame) -> DataFrame:
    """Distinct customerid of orders that have at least one line."""
    with_lines = orders.join(orderlines.select("orderid"), "orderid", "left_semi")
    return with_lines.select("customerid").distinct()


def first_purchase_flags(requests: DataFrame, orders: DataFrame, orderlines: DataFrame) -> DataFrame:
    """request_id, customerid, first_purchase = the customer has no purchase history."""
    return _flag_first(requests, customers_with_history(orders, orderlines))


def _flag_first(requests: DataFrame, buyers: DataFrame) -> DataFrame:
    history = buyers.select("customerid").withColumn("__seen", F.lit(True))
    reqs = requests.filter(F.col("customerid").isNotNull()).select("request_id", "customerid")
    return (reqs.join(history, "customerid", "left")
            .select("request_id", "customerid", F.col("__seen").isNull().alias("first_purchase")))


# ---------------------------------------------------------------- promotion lists

def overstock_offer(products: DataFrame, inventory: DataFrame, max_price=Decimal("15.00"), k: int = 50) -> DataFrame:
    """Cheap products with the most stock: rank, prod_id, quan_in_stock, price (top k)."""
    cand = (products.filter(F.col("price") < dec(max_price)).select("prod_id", "price")
            .join(inventory.select("prod_id", "quan_in_stock"), "prod_id"))
    ranked = top_k(cand, [F.col("quan_in_stock").desc(), F.col("prod_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "prod_id", "quan_in_stock", "price")


def top_spenders(customers: DataFrame, orders: DataFrame, older_than: int = 50, k: int = 1000) -> DataFrame:
    """Customers above an age by all-time spending: rank, customerid, total_spent (top k)."""
    spend = orders.groupBy("customerid").agg(F.sum("totalamount").alias("total_spent"))
    old = customers.filter(F.col("age") > older_than).select("customerid").distinct()
    cand = spend.join(old, "customerid", "left_semi")
    ranked = top_k(cand, [F.col("total_spent").desc_nulls_first(), F.col("customerid").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "customerid", "total_spent")


def previous_month(as_of) -> tuple[Column, Column]:
    """[first day of the month before as_of's month, first day of as_of's month)."""
    this_month = F.trunc(_as_date(as_of), "month")
    return F.add_months(this_month, -1), this_month


def monthly_best_sellers(orderlines: DataFrame, as_of="2026-01-01", k: int = 50) -> DataFrame:
    """Products sold in the largest quantity in the calendar month before as_of: rank, prod_id, sold."""
    return best_sellers(month_sales(orderlines, as_of), k)


def month_sales(orderlines: DataFrame, as_of="2026-01-01") -> DataFrame:
    """Units of every product sold in the calendar month before as_of: prod_id, sold."""
    start, end = previous_month(as_of)
    month = (orderlines.filter((F.col("orderdate") >= start) & (F.col("orderdate") < end))
             .dropDuplicates(["orderid", "orderlineid"]))
    return month.groupBy("prod_id").agg(F.sum("quantity").alias("sold"))


def best_sellers(sold: DataFrame, k: int = 50) -> DataFrame:
    """The k products with the most units: rank, prod_id, sold."""
    ranked = top_k(sold, [F.col("sold").desc(), F.col("prod_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "prod_id", "sold")


def best_customers(spenders: DataFrame, sellers: DataFrame, orders: DataFrame, orderlines: DataFrame) -> DataFrame:
    """Top spenders who ever bought a best seller: customerid.

    Both lists are top-k results (bounded size), so they are broadcast.
    """
    spender_ids = F.broadcast(spenders.select("customerid"))
    seller_ids = F.broadcast(sellers.select("prod_id"))
    their_orders = orders.join(spender_ids, "customerid", "left_semi").select("orderid", "customerid")
    seller_lines = orderlines.join(seller_ids, "prod_id", "left_semi").select("orderid")
    return their_orders.join(seller_lines, "orderid", "left_semi").select("customerid").distinct()


def slowest_category(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """The category with the lowest total sales (ties to the smaller number): category, total_sales."""
    totals = (products.select("prod_id", "category").join(inventory.select("prod_id", "sales"), "prod_id")
              .groupBy("category").agg(F.sum("sales").alias("total_sales")))
    return totals.orderBy(F.col("total_sales").asc(), F.col("category").asc()).limit(1)


# ---------------------------------------------------------------- discounts and pricing

def line_discounts(lines: DataFrame, flags: DataFrame, offer: DataFrame, best: DataFrame,
                   slowest: DataFrame, products: DataFrame, match: str = "product") -> DataFrame:
    """Price factor per line: request_id, line, prod_id, factor DECIMAL(3,2).

    0.85 for a first purchase on an offer product (``match="position"``: only when
    the product has the offer rank equal to the line number); otherwise 0.80 for a
    best customer on the slowest category; otherwise 1.00. Never stacked.
    ``lines`` must carry request_id, line, prod_id and customerid. The offer,
    best-customer and slowest-category inputs are bounded top-k lists.
    """
    if match not in ("product", "position"):
        raise ValueError("match must be 'product' or 'position'")
    l = lines.join(flags.select("request_id", "first_purchase"), "request_id", "left")
    if match == "product":
        offer_keys = F.broadcast(offer.select("prod_id").distinct().withColumn("__offer", F.lit(True)))
        l = l.join(offer_keys, "prod_id", "left")
    else:
        offer_keys = F.broadcast(offer.select("prod_id", F.col("rank").alias("line")).withColumn("__offer", F.lit(True)))
        l = l.join(offer_keys, ["prod_id", "line"], "left")
    best_keys = F.broadcast(best.select("customerid").distinct().withColumn("__best", F.lit(True)))
    l = l.join(best_keys, "customerid", "left")
    cats = products.select("prod_id", "category")
    l = l.join(cats, "prod_id", "left").join(
        F.broadcast(slowest.select(F.col("category").alias("__slow_cat"))),
        F.col("category") == F.col("__slow_cat"), "left")
    first = F.coalesce(F.col("first_purchase"), F.lit(False))
    factor = (F.when(first & F.col("__offer").isNotNull(), dec(FIRST_PURCHASE_FACTOR))
              .when(~first & F.col("__best").isNotNull() & F.col("__slow_cat").isNotNull(), dec(BEST_CUSTOMER_FACTOR))
              .otherwise(dec(NO_DISCOUNT))).cast("decimal(3,2)")
    return l.select("request_id", "line", "prod_id", factor.alias("factor"))


def _priced_lines(discounts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    qty = lines.select("request_id", "line", "quantity")
    prices = products.select("prod_id", "price")
    return discounts.join(qty, ["request_id", "line"]).join(prices, "prod_id")


def price_baskets(discounts: DataFrame, lines: DataFrame, products: DataFrame, mode: str) -> DataFrame:
    """request_id, netamount, tax, totalamount per basket.

    ``compound``: in line order acc = round((acc + price*factor) * quantity, 2).
    ``unit``: sum of round(price*factor, 2), quantities ignored.
    ``extended``: sum of round(price*factor*quantity, 2).
    Amounts that do not fit DECIMAL(12,2) make all three null.
    """
    priced = _priced_lines(discounts, lines, products)
    if mode == "compound":
        steps = priced.groupBy("request_id").agg(
            F.sort_array(F.collect_list(F.struct("line", "price", "factor", "quantity"))).alias("steps"))
        zero = F.lit(Decimal("0.00")).cast(MONEY)
        net = F.aggregate(
            "steps", zero,
            lambda acc, s: to_money((acc + s["price"] * s["factor"]) * s["quantity"].cast("decimal(20,0)")))
        per_request = steps.select("request_id", net.alias("net"))
    elif mode == "unit":
        per_request = priced.groupBy("request_id").agg(
            F.sum(F.round(F.col("price") * F.col("factor"), 2)).alias("net"))
    elif mode == "extended":
        per_request = priced.groupBy("request_id").agg(
            F.sum(F.round(F.col("price") * F.col("factor") * F.col("quantity").cast("decimal(20,0)"), 2)).alias("net"))
    else:
        raise ValueError("mode must be 'compound', 'unit' or 'extended'")
    net, tax, total = order_amounts(F.col("net"))
    return per_request.select("request_id", net.alias("netamount"), tax.alias("tax"), total.alias("totalamount"))


# ---------------------------------------------------------------- stock and admission

def stock_check(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each basket alone against opening stock: request_id, stock_ok, first_short_line.

    A line is short when its quantity plus earlier lines of the same product in the
    same basket exceeds the stock. Products without inventory never fall short.
    """
    w = Window.partitionBy("request_id", "prod_id").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    running = lines.withColumn("__asked", F.sum("quantity").over(w))
    stock = inventory.select("prod_id", "quan_in_stock")
    short = running.join(stock, "prod_id", "left").withColumn(
        "__short", F.coalesce(F.col("__asked") > F.col("quan_in_stock"), F.lit(False)))
    return (short.groupBy("request_id")
            .agg(F.min(F.when(F.col("__short"), F.col("line"))).alias("first_short_line"))
            .select("request_id", F.col("first_short_line").isNull().alias("stock_ok"), "first_short_line"))


def _prefix_before(df: DataFrame, key: str, order: str, values: dict, chunk: int) -> DataFrame:
    """Sums of value columns over earlier rows of the same ``key`` in ``order`` (a long position).

    ``values`` maps an output name to the column it sums. A hot key may hold a large
    share of all rows, so rows are cut into chunks of ``chunk`` consecutive
    positions: a running sum inside each (key, chunk) plus a running sum over the
    per-chunk totals (one row per chunk) give the prefix.
    """
    c = df.withColumn("__chunk", F.floor(F.col(order) / F.lit(chunk)))
    inner = Window.partitionBy(key, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    c = c.select("*", *[F.coalesce(F.sum(v).over(inner), F.lit(0)).alias(f"__in_{n}") for n, v in values.items()])
    totals = c.groupBy(key, "__chunk").agg(*[F.sum(v).alias(f"__tot_{n}") for n, v in values.items()])
    totals = totals.select(key, "__chunk", *[F.coalesce(F.sum(f"__tot_{n}").over(outer), F.lit(0)).alias(f"__base_{n}")
                                             for n in values])
    out = c.join(totals, [key, "__chunk"])
    for n in values:
        out = out.withColumn(n, F.col(f"__base_{n}") + F.col(f"__in_{n}")).drop(f"__base_{n}", f"__in_{n}")
    return out.drop("__chunk")


def admit_requests(requests: DataFrame, lines: DataFrame, inventory: DataFrame,
                   chunk: int = 1 << 16) -> DataFrame:
    """Serve valid baskets one at a time in (received_ts, request_id) order, all or nothing.

    Returns request_id, accepted. The serial rule is evaluated in rounds: per
    product, ``lo`` is earlier accepted demand and ``hi`` adds earlier undecided
    demand. A request is rejected once ``lo + demand > stock`` for some product and
    accepted once ``hi + demand <= stock`` for all; the earliest undecided request
    always resolves, so the rounds end with the serial outcome. Products without
    an inventory row always pass.

    A round reads only what the one before left open: lines on products that can still
    run out, each with the accepted demand ahead of it. Each round is checkpointed.
    """
    checkpoint_dir(requests.sparkSession)
    ordered = global_position(requests.select("request_id", *[c for c in ARRIVAL_ORDER if c != "request_id"]),
                              ARRIVAL_ORDER, name="seq")
    live = (lines.groupBy("request_id", "prod_id").agg(F.sum("quantity").alias("demand"))
            .join(inventory.select("prod_id", "quan_in_stock"), "prod_id")
            .join(ordered.select("request_id", "seq"), "request_id")
            .select("*", F.lit(0).cast("long").alias("lo"), F.lit(False).alias("accepted")))
    fits = lambda ahead: F.col(ahead) + F.col("demand") <= F.col("quan_in_stock")
    basket = Window.partitionBy("request_id")
    rounds = []
    while True:
        # live holds the open lines and those accepted in the last round, which now count as taken
        newly_taken = F.when(F.col("accepted"), F.col("demand")).otherwise(F.lit(0))
        judged = (_prefix_before(live, "prod_id", "seq", {"__taken": newly_taken, "__all": F.col("demand")}, chunk)
                  .filter(~F.col("accepted"))
                  .withColumn("hi", F.col("lo") + F.col("__all")).withColumn("lo", F.col("lo") + F.col("__taken"))
                  .select("request_id", "prod_id", "seq", "demand", "quan_in_stock", "lo", "hi",
                          F.coalesce(F.min(fits("hi")).over(basket), F.lit(True)).alias("accepted"),
                          F.coalesce(F.max(~fits("lo")).over(basket), F.lit(False)).alias("rejected"))
                  .checkpoint(eager=True))
        rounds.append(judged.filter(F.col("accepted") | F.col("rejected")).select("request_id", "accepted"))
        if judged.filter(~F.col("accepted") & ~F.col("rejected")).isEmpty():
            break
        # a product on which every open line fits can't run out any more
        tight = judged.filter(~fits("hi")).select("prod_id").distinct()
        live = judged.filter(~F.col("rejected")).drop("hi", "rejected").join(tight, "prod_id", "left_semi")
    decided = _union_parts(rounds).dropDuplicates(["request_id"])
    return (ordered.select("request_id").join(decided, "request_id", "left")
            .select("request_id", F.coalesce("accepted", F.lit(True)).alias("accepted")).checkpoint(eager=True))


def stock_pressure(inventory: DataFrame, requests: DataFrame, lines: DataFrame, decisions: DataFrame, threshold=Decimal("0.2"),
                   chunk: int = 1 << 16) -> DataFrame:
    """Demand, supply and the moment of low stock: prod_id, asked, served, refused, stock_left, is_low, low_since.

    ``requests`` and ``lines`` are valid baskets, ``decisions`` says which were accepted. A product is low when
    stock / (opening stock + sales) is below ``threshold``. ``low_since`` is the received_ts of the accepted request that
    made it low, in arrival order. Stock only falls, so that is the first request at which the running sum
    of served units passes what the product could spare; sums run over chunks of consecutive requests, so a
    hot product is spread over many tasks.
    """
    units = (lines.groupBy("request_id", "prod_id").agg(F.sum("quantity").alias("units"))
             .join(decisions, "request_id").join(inventory.select("prod_id"), "prod_id", "left_semi").checkpoint())
    per_product = units.groupBy("prod_id").agg(F.sum("units").alias("asked"), F.sum(F.when(F.col("accepted"), F.col("units"))).alias("served"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    stock = inventory.select("prod_id", "quan_in_stock", "sales").join(per_product, "prod_id", "left").select(
        "prod_id", "quan_in_stock", "sales", number("asked"), number("served"))

    def low(left: Column) -> Column:
        total = (F.col("quan_in_stock") + F.col("sales")).cast("decimal(20,0)")
        left = left.cast("decimal(20,0)")
        return F.when(total > 0, left < dec(threshold) * total).when(total < 0, left > dec(threshold) * total).otherwise(F.lit(False))

    left = F.col("quan_in_stock") - F.col("served")
    turned = stock.filter(~low(F.col("quan_in_stock")) & low(left)).select("prod_id", "quan_in_stock", "sales")
    arrival = global_position(requests.join(decisions.filter("accepted"), "request_id", "left_semi").select("request_id", "received_ts"),
                              ARRIVAL_ORDER, name="seq")
    served = units.filter("accepted").join(turned.select("prod_id"), "prod_id", "left_semi").join(arrival, "request_id")
    before = _prefix_before(served, "prod_id", "seq", {"before": F.col("units")}, chunk).join(turned, "prod_id")
    since = (before.filter(low(F.col("quan_in_stock") - F.col("before") - F.col("units")))
             .groupBy("prod_id").agg(F.min(F.struct("seq", "received_ts")).getField("received_ts").alias("low_since")))
    return stock.join(since, "prod_id", "left").select(
        "prod_id", "asked", "served", (F.col("asked") - F.col("served")).alias("refused"), left.alias("stock_left"), low(left).alias("is_low"), "low_since")


def _union_parts(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_order_ids(accepted: DataFrame, orders: DataFrame) -> DataFrame:
    """request_id, orderid = largest existing orderid + position in arrival order."""
    base = orders.agg(F.coalesce(F.max("orderid"), F.lit(0)).alias("__m"))
    pos = global_position(accepted.select("request_id", "received_ts"), ARRIVAL_ORDER, name="__p")
    return pos.crossJoin(F.broadcast(base)).select("request_id", (F.col("__m") + F.col("__p")).alias("orderid"))


def record_order_lines(lines: DataFrame, order_ids: DataFrame, requests: DataFrame) -> DataFrame:
    """Order lines plus history key: orderlineid, orderid, prod_id, quantity, orderdate, customerid."""
    req = requests.select("request_id", "customerid", F.to_date("request_ts").alias("orderdate"))
    l = lines.select("request_id", "line", "prod_id", "quantity")
    return (l.join(order_ids, "request_id").join(req, "request_id")
            .select(F.col("line").cast("int").alias("orderlineid"), "orderid", "prod_id", "quantity",
                    "orderdate", "customerid"))


def apply_sales(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Take sold quantities from stock and add them to sales; one row per inventory row."""
    sold = lines.groupBy("prod_id").agg(F.sum("quantity").alias("__q"))
    q = F.coalesce(F.col("c.__q"), F.lit(0))
    return update_by_key(inventory.select("prod_id", "quan_in_stock", "sales"), sold, ["prod_id"],
                         {"quan_in_stock": F.col("t.quan_in_stock") - q, "sales": F.col("t.sales") + q})


# ---------------------------------------------------------------- replenishment

def stock_ratio(inventory: DataFrame, scale: int = 6) -> DataFrame:
    """Add stock_ratio = stock / (stock + sales), rounded half away from zero; null when the sum is 0."""
    total = "cast(quan_in_stock + sales as decimal(38,0))"
    num = f"(cast(quan_in_stock as decimal(38,0)) * {10 ** scale})"
    # exact: |ratio| * 10^scale rounded half up is (2|num| + |total|) div (2|total|)
    magnitude = f"((2 * abs({num}) + abs({total})) div (2 * abs({total})))"
    signed = f"(CASE WHEN ({num} < 0) != ({total} < 0) THEN -1 ELSE 1 END) * {magnitude}"
    ratio = F.expr(f"CASE WHEN {total} != 0 THEN cast({signed} as decimal(38,0)) / {10 ** scale} END")
    ratio = ratio.cast(f"decimal({14 + scale},{scale})")
    return inventory.withColumn("stock_ratio", ratio)


def low_stock(inventory: DataFrame, threshold=Decimal("0.2")) -> DataFrame:
    """Products with stock / (stock + sales) below threshold, ranked by sales desc then prod_id.

    The ratio test is exact: it compares stock with threshold * total on the
    side given by the sign of the total; rows with a zero total are skipped.
    """
    total = (F.col("quan_in_stock") + F.col("sales")).cast("decimal(20,0)")
    limit = dec(threshold) * total
    stock = F.col("quan_in_stock").cast("decimal(20,0)")
    below = F.when(total > 0, stock < limit).when(total < 0, stock > limit).otherwise(F.lit(False))
    cand = inventory.filter(below).select("prod_id", "quan_in_stock", "sales")
    ranked = global_position(cand, [F.col("sales").desc(), F.col("prod_id").asc()], name="rank")
    return ranked.select("rank", "prod_id", "quan_in_stock", "sales")


def reorder_plan(candidates: DataFrame, as_of="2026-01-01", factors=(Decimal("1.5"), Decimal("1.2")),
                 lead_days: int = 7) -> DataFrame:
    """Two reorder tiers of t = n div 3 ranks each; later ranks get nothing.

    prod_id, tier, date_low, quan_low, date_reordered, quan_reordered, date_expected.
    """
    n = candidates.agg(F.count(F.lit(1)).alias("__n"))
    c = candidates.crossJoin(F.broadcast(n)).withColumn("__t", F.floor(F.col("__n") / 3))
    tier = (F.when(F.col("rank") <= F.col("__t"), F.lit(1))
            .when(F.col("rank") <= 2 * F.col("__t"), F.lit(2)))
    f1, f2 = (dec(f) for f in factors)
    factor = F.when(F.col("tier") == 1, f1).otherwise(f2)
    total = (F.col("quan_in_stock") + F.col("sales")).cast("decimal(20,0)")
    day = _as_date(as_of)
    return (c.withColumn("tier", tier).filter(F.col("tier").isNotNull())
            .select("prod_id", F.col("tier").cast("int"),
                    F.date_sub(day, 1).alias("date_low"),
                    F.col("quan_in_stock").alias("quan_low"),
                    day.alias("date_reordered"),
                    F.round(factor * total, 0).cast("bigint").alias("quan_reordered"),
                    F.date_add(day, lead_days).alias("date_expected"),
                    factor.alias("factor")))


def replenish(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Credit planned stock at once: quan_in_stock = round(stock + factor * (stock + sales)); sales unchanged."""
    stock = F.col("t.quan_in_stock").cast("decimal(20,0)")
    total = (F.col("t.quan_in_stock") + F.col("t.sales")).cast("decimal(20,0)")
    return update_by_key(inventory.select("prod_id", "quan_in_stock", "sales"), plan.select("prod_id", "factor"), ["prod_id"],
                         {"quan_in_stock": F.round(stock + F.col("c.factor") * total, 0).cast("bigint")})


# ---------------------------------------------------------------- whole checkout

@dataclass
class PastSales:
    """What a checkout needs to know of earlier orders."""
    buyers: DataFrame  #: customerid of everyone who bought something, once each
    best: DataFrame  #: customerid of the best customers
    last_order: DataFrame  #: orderid of the latest order; other rows do no harm

    @staticmethod
    def of(customers: DataFrame, orders: DataFrame, orderlines: DataFrame, as_of="2026-01-01") -> PastSales:
        best = best_customers(top_spenders(customers, orders), monthly_best_sellers(orderlines, as_of), orders, orderlines)
        return PastSales(customers_with_history(orders, orderlines), best, orders.select("orderid"))


def first_accepted_purchase(accepted: DataFrame, orders: DataFrame, orderlines: DataFrame) -> DataFrame:
    """``first_served`` where past sales are given as tables."""
    return first_served(accepted, customers_with_history(orders, orderlines))


def first_served(accepted: DataFrame, buyers: DataFrame) -> DataFrame:
    """request_id, first_purchase: the customer had no history and this is their first accepted
    request of the batch in arrival order (an earlier accepted request creates history)."""
    flags = _flag_first(accepted, buyers)
    # one customer may send a large share of all requests: take the first per
    # customer with a map-side-combined min instead of a per-customer window
    first = accepted.groupBy("customerid").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("__first"))
    firsts = first.select(F.col("__first.request_id").alias("request_id"), F.lit(True).alias("__is_first"))
    return (flags.join(firsts, "request_id", "left")
            .select("request_id", (F.col("first_purchase") & F.col("__is_first").isNotNull()).alias("first_purchase")))


def checkout(customers: DataFrame, products: DataFrame, inventory: DataFrame, orders: DataFrame,
             orderlines: DataFrame, requests: DataFrame, as_of="2026-01-01", mode: str = "compound") -> dict:
    """``serve`` a batch of requests to a store whose past sales are given as tables."""
    return serve(customers, products, inventory, PastSales.of(customers, orders, orderlines, as_of), requests, mode)


def serve(customers: DataFrame, products: DataFrame, inventory: DataFrame, past: PastSales, requests: DataFrame,
          mode: str = "compound") -> dict:
    """Serve a batch of purchase requests end to end.

    Promotion lists are fixed at the start of the batch; stock is decided exactly as
    if the requests were served one at a time in arrival order; only a customer's
    first accepted request can get the first-purchase offer. A basket whose amount at
    full price is too large to store is rejected before it can take stock. Returns a dict of
    DataFrames: ``outcome`` (one row per distinct request: request_id, status,
    reason, orderid, netamount, tax, totalamount), ``orders``, ``orderlines``,
    ``cust_hist`` (new rows only), ``inventory`` (the whole new table) and
    ``rejected`` (full request rows with their reason).
    """
    checkpoint_dir(requests.sparkSession)
    # requests and lines feed many branches of the plan: materialise them once
    reqs = distinct_requests(requests).checkpoint(eager=True)
    invalid = validate_requests(reqs, customers, products).checkpoint(eager=True)
    valid = reqs.join(invalid.select("request_id"), "request_id", "left_anti")
    lines = basket_lines(valid).join(valid.select("request_id", "customerid"), "request_id").checkpoint(eager=True)
    # judged at full price, as the discounts depend on who is served
    full_price = lines.select("request_id", "line", "prod_id", dec(NO_DISCOUNT).alias("factor"))
    too_large = (price_baskets(full_price, lines, products, mode).filter(F.col("totalamount").isNull())
                 .select("request_id", F.lit("amount_too_large").alias("reason"), F.lit(None).cast("bigint").alias("prod_id"))
                 .checkpoint(eager=True))
    invalid = invalid.unionByName(too_large)
    valid, lines = (x.join(too_large.select("request_id"), "request_id", "left_anti") for x in (valid, lines))
    decisions = admit_requests(valid, lines, inventory)
    ok = decisions.filter("accepted").select("request_id")
    accepted = valid.join(ok, "request_id", "left_semi")
    acc_lines = lines.join(ok, "request_id", "left_semi")

    offer = overstock_offer(products, inventory)
    slowest = slowest_category(products, inventory)
    flags = first_served(accepted, past.buyers)
    discounts = line_discounts(acc_lines, flags, offer, past.best, slowest, products)
    priced = price_baskets(discounts, acc_lines, products, mode)
    ids = assign_order_ids(accepted, past.last_order)
    header = (accepted.select("request_id", "customerid", F.to_date("request_ts").alias("orderdate"))
              .join(ids, "request_id").join(priced, "request_id").checkpoint(eager=True))
    ids = header.select("request_id", "orderid")
    new_orders = header.select("orderid", "orderdate", "customerid", "netamount", "tax", "totalamount")
    new_lines = record_order_lines(acc_lines, ids, accepted)
    new_inventory = apply_sales(inventory, acc_lines)

    refused = decisions.filter(~F.col("accepted")).select(
        "request_id", F.lit("out_of_stock").alias("reason"), F.lit(None).cast("bigint").alias("prod_id"))
    all_rejects = invalid.unionByName(refused)
    outcome = (reqs.select("request_id")
               .join(all_rejects.select("request_id", "reason"), "request_id", "left")
               .join(header.select("request_id", "orderid", "netamount", "tax", "totalamount"), "request_id", "left")
               .select("request_id",
                       F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                       "reason", "orderid", "netamount", "tax", "totalamount"))
    return {
        "outcome": outcome,
        "orders": new_orders,
        "orderlines": new_lines.select("orderlineid", "orderid", "prod_id", "quantity", "orderdate"),
        "cust_hist": new_lines.select("customerid", "orderid", "prod_id"),
        "inventory": new_inventory,
        "rejected": reqs.join(all_rejects, "request_id"),
    }
