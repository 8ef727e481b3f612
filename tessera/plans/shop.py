"""Shop jobs over a folder holding customers, products, inventory, shop_orders,
orderlines and purchase_requests.

Each job reads the tables it needs, runs the operator chain and returns the
result. Jobs that change the store write new snapshots into a fresh run folder
under the session's store folder and return the rows read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records
from tessera.operators import retail as R
from tessera.operators.baskets import also_bought
from tessera.session import checkpoint_dir, feed_dir, new_run_dir
from tessera.sources.tables import append_rows, read_table, write_snapshot

AS_OF = "2026-01-01"


@dataclass
class Shop:
    customers: DataFrame
    products: DataFrame
    inventory: DataFrame
    orders: DataFrame
    orderlines: DataFrame
    requests: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Shop":
        checkpoint_dir(spark)
        names = ["customers", "products", "inventory", "shop_orders", "orderlines", "purchase_requests"]
        return cls(*(read_table(spark, data_dir, name) for name in names))


@dataclass
class Promotions:
    """Promotion lists fixed at the start of a batch."""
    offer: DataFrame
    spenders: DataFrame
    sellers: DataFrame
    best: DataFrame
    slowest: DataFrame

    @classmethod
    def of(cls, shop: Shop, as_of=AS_OF) -> "Promotions":
        offer = R.overstock_offer(shop.products, shop.inventory)
        spenders = R.top_spenders(shop.customers, shop.orders)
        sellers = R.monthly_best_sellers(shop.orderlines, as_of)
        best = R.best_customers(spenders, sellers, shop.orders, shop.orderlines)
        slowest = R.slowest_category(shop.products, shop.inventory)
        return cls(offer, spenders, sellers, best, slowest)


def _valid_lines(shop: Shop) -> tuple[DataFrame, DataFrame]:
    valid = R.valid_requests(shop.requests, shop.customers, shop.products)
    lines = R.basket_lines(valid).join(valid.select("request_id", "customerid"), "request_id")
    return valid, lines


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    return R.basket_lines(R.distinct_requests(shop.requests))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections, also quarantined with their full request rows in the run folder."""
    shop = Shop.read(spark, data_dir)
    reqs = R.distinct_requests(shop.requests)
    rejected = R.validate_requests(reqs, shop.customers, shop.products)
    out = new_run_dir(spark, "validate_requests")
    stored = write_snapshot(rejected, f"{out}/rejections")
    write_snapshot(reqs.join(stored, "request_id"), f"{out}/quarantine")
    return stored


def first_purchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    return R.first_purchase_flags(R.distinct_requests(shop.requests), shop.orders, shop.orderlines)


def overstock_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    return R.overstock_offer(shop.products, shop.inventory)


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    return R.top_spenders(shop.customers, shop.orders)


def monthly_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    return R.monthly_best_sellers(shop.orderlines, AS_OF)


def best_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    return Promotions.of(shop).best


def slowest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    return R.slowest_category(shop.products, shop.inventory)


def _discounts(shop: Shop, match: str) -> DataFrame:
    valid, lines = _valid_lines(shop)
    promo = Promotions.of(shop)
    flags = R.first_purchase_flags(valid, shop.orders, shop.orderlines)
    return R.line_discounts(lines, flags, promo.offer, promo.best, promo.slowest, shop.products, match=match)


def line_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _discounts(Shop.read(spark, data_dir), "product")


def line_discounts_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _discounts(Shop.read(spark, data_dir), "position")


def stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    _, lines = _valid_lines(shop)
    return R.stock_check(lines, shop.inventory)


def _price(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    _, lines = _valid_lines(shop)
    discounts = _discounts(shop, "product")
    return R.price_baskets(discounts, lines, shop.products, mode)


def price_baskets_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    return _price(spark, data_dir, "compound")


def price_baskets_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _price(spark, data_dir, "unit")


def price_baskets_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return _price(spark, data_dir, "extended")


def _admitted(shop: Shop) -> tuple[DataFrame, DataFrame, DataFrame]:
    # both feed several branches of the plan
    valid = R.valid_requests(shop.requests, shop.customers, shop.products).checkpoint(eager=True)
    lines = R.basket_lines(valid)
    decisions = R.admit_requests(valid, lines, shop.inventory)
    return valid, lines, decisions


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, decisions = _admitted(Shop.read(spark, data_dir))
    return decisions


def stock_pressure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the request feed asked of every stocked product, what it got, and when its stock ran low."""
    shop = Shop.read(spark, data_dir)
    return R.stock_pressure(shop.inventory, *_admitted(shop))


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """With every product the five others most often bought in the same orders."""
    return also_bought(read_table(spark, data_dir, "orderlines"))


def _accepted(shop: Shop):
    valid, lines, decisions = _admitted(shop)
    ok = decisions.filter("accepted").select("request_id")
    accepted = valid.join(ok, "request_id", "left_semi")
    acc_lines = lines.join(ok, "request_id", "left_semi")
    return accepted, acc_lines


def assign_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    accepted, _ = _accepted(shop)
    return R.assign_order_ids(accepted, shop.orders)


def record_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """New order lines; they and their purchase history are written as folders to add to those tables.

    A reader of all lines takes the stored ``orderlines`` and the new folder together.
    """
    shop = Shop.read(spark, data_dir)
    accepted, acc_lines = _accepted(shop)
    ids = R.assign_order_ids(accepted, shop.orders)
    rows = R.record_order_lines(acc_lines, ids, accepted)
    out = new_run_dir(spark, "record_order_lines")
    new_rows = write_snapshot(rows, f"{out}/new_lines")
    append_rows(new_rows.select(*shop.orderlines.columns), f"{out}/orderlines")
    append_rows(new_rows.select("customerid", "orderid", "prod_id"), f"{out}/cust_hist")
    return new_rows


def apply_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.read(spark, data_dir)
    _, acc_lines = _accepted(shop)
    out = new_run_dir(spark, "apply_sales")
    return write_snapshot(R.apply_sales(shop.inventory, acc_lines), f"{out}/inventory")


def low_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return R.low_stock(read_table(spark, data_dir, "inventory"))


def reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    plan = R.reorder_plan(R.low_stock(read_table(spark, data_dir, "inventory")), AS_OF)
    return plan.drop("factor")


def replenish_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the plan to the reorder table and write the credited inventory snapshot."""
    inventory = read_table(spark, data_dir, "inventory")
    out = new_run_dir(spark, "replenish_store")
    plan = write_snapshot(R.reorder_plan(R.low_stock(inventory), AS_OF), f"{out}/plan")
    append_rows(plan.drop("tier", "factor"), f"{out}/reorder")
    return write_snapshot(R.replenish(inventory, plan), f"{out}/inventory")


def cluster_inventory_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory with its stock ratio, range-split and sorted by the ratio.

    Parquet min/max statistics per file and row group then let a filter such as
    ``stock_ratio < 0.2`` skip most of the table.
    """
    inventory = R.stock_ratio(read_table(spark, data_dir, "inventory"))
    out = new_run_dir(spark, "cluster_inventory_by_ratio")
    laid = inventory.repartitionByRange(F.col("stock_ratio").asc_nulls_last()) \
        .sortWithinPartitions(F.col("stock_ratio").asc_nulls_last())
    return write_snapshot(laid, f"{out}/inventory_by_ratio")


def delete_products(spark: SparkSession, data_dir: str, prod_ids: list | None = None) -> DataFrame:
    """Remove products (default: those with a null price) and their inventory rows."""
    products = read_table(spark, data_dir, "products")
    inventory = read_table(spark, data_dir, "inventory")
    if prod_ids is None:
        doomed = products.filter(F.col("price").isNull()).select("prod_id")
    else:
        doomed = spark.createDataFrame([(int(p),) for p in prod_ids], "prod_id bigint")
    out = new_run_dir(spark, "delete_products")
    kept = write_snapshot(products.join(doomed, "prod_id", "left_anti"), f"{out}/products")
    write_snapshot(inventory.join(doomed, "prod_id", "left_anti"), f"{out}/inventory")
    return kept


def run_checkout(spark: SparkSession, shop: Shop, out: str, mode: str = "compound") -> dict:
    """Run a checkout batch and write its tables under ``out``; returns the tables read back."""
    result = R.checkout(shop.customers, shop.products, shop.inventory, shop.orders, shop.orderlines,
                        shop.requests, AS_OF, mode)
    return {name: write_snapshot(df, f"{out}/{name}") for name, df in result.items()}


def checkout_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the whole request table as one batch; one outcome row per distinct request."""
    shop = Shop.read(spark, data_dir)
    return run_checkout(spark, shop, new_run_dir(spark, "checkout_batch"))["outcome"]


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers of the accepted requests of a checkout batch."""
    shop = Shop.read(spark, data_dir)
    return run_checkout(spark, shop, new_run_dir(spark, "order_totals"))["orders"]


def checkout_then_replenish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly run: checkout the request table, then replenish the updated inventory.

    Returns the final inventory; the batch tables, the reorder rows and the
    replenished inventory are written in the run folder.
    """
    shop = Shop.read(spark, data_dir)
    out = new_run_dir(spark, "checkout_then_replenish")
    tables = run_checkout(spark, shop, f"{out}/checkout")
    plan = write_snapshot(R.reorder_plan(R.low_stock(tables["inventory"]), AS_OF), f"{out}/plan")
    append_rows(plan.drop("tier", "factor"), f"{out}/reorder")
    return write_snapshot(R.replenish(tables["inventory"], plan), f"{out}/inventory")


def dedupe_request_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request feed as a stream with its schema and keep one row per request_id.

    Progress is kept per feed: the next call takes only messages that came since.
    """
    from tessera.streaming.checkout_stream import dedupe_to_table
    feed = f"{data_dir.rstrip('/')}/purchase_requests.parquet"
    out = feed_dir(spark, "distinct_requests", feed)
    return dedupe_to_table(spark, feed, f"{out}/requests", f"{out}/_checkpoint")


def checkout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request feed as a stream against the feed's own store, going on where the last call stopped."""
    from tessera.streaming.checkout_stream import checkout_stream as run
    shop = Shop.read(spark, data_dir)
    feed = f"{data_dir.rstrip('/')}/purchase_requests.parquet"
    out = feed_dir(spark, "shop_store", feed)
    return run(spark, feed, shop.customers, shop.products,
               shop.inventory, shop.orders, shop.orderlines, f"{out}/store", f"{out}/_checkpoint")


def audit_shop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that breaks the store's own references or totals."""
    shop = Shop.read(spark, data_dir)
    return records.audit_records(shop.customers, shop.products, shop.inventory, shop.orders, shop.orderlines)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase history sorted by customer, so that a look-up of one customer reads few row groups."""
    shop = Shop.read(spark, data_dir)
    history = records.purchase_history(shop.orders, shop.orderlines)
    # orderid too: a customer with very many purchases fills several files
    laid_out = history.repartitionByRange("customerid", "orderid").sortWithinPartitions("customerid", "orderid")
    return write_snapshot(laid_out, f"{new_run_dir(spark, 'purchase-history')}/purchase_history.parquet")


def returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    shop = Shop.read(spark, data_dir)
    return records.returning_customers(shop.orders, shop.orderlines)
