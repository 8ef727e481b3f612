"""Reports over the store's records: broken references and totals, purchase history, returning customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _problems(rows: DataFrame, key: str, tests: dict[str, Column]) -> DataFrame:
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    return rows.select(F.explode(found).alias("problem"), F.col(key).cast("long").alias("record_id"))


def audit_records(customers: DataFrame, products: DataFrame, inventory: DataFrame, orders: DataFrame,
                  orderlines: DataFrame) -> DataFrame:
    """One row per problem and order or product that shows it: problem, record_id.

    Orders: unknown_customer, no_lines, wrong_total (missing, or not net plus tax), unknown_order (lines without an
    order), repeated_line (a line number twice in one order). Products: unknown_product (sold or stocked but not in the
    catalogue), no_price, no_inventory, negative_stock. Lines are counted per order before any join, so a repeated
    line adds only its own problem.
    """
    mark = lambda name: F.lit(True).alias(name)
    lines = (orderlines.groupBy("orderid", "orderlineid").count()
             .groupBy("orderid").agg(F.max(F.col("count") > 1).alias("repeated"), F.lit(True).alias("has_lines")))
    known = customers.select("customerid", mark("known")).distinct()
    placed = orders.join(known, "customerid", "left").select(
        "orderid", mark("placed"), F.col("known").isNull().alias("stranger"),
        F.coalesce(F.col("totalamount") != F.col("netamount") + F.col("tax"), F.lit(True)).alias("wrong"))
    of_orders = _problems(placed.join(lines, "orderid", "full"), "orderid", {
        "unknown_customer": F.col("stranger"), "no_lines": F.col("has_lines").isNull(), "wrong_total": F.col("wrong"),
        "unknown_order": F.col("placed").isNull(), "repeated_line": F.col("repeated")})

    listed = products.select("prod_id", mark("listed"), F.col("price").isNull().alias("unpriced"))
    stocked = inventory.groupBy("prod_id").agg(F.lit(True).alias("stocked"), F.min("quan_in_stock").alias("stock"))
    sold = orderlines.select("prod_id").distinct()
    of_products = _problems(listed.join(stocked, "prod_id", "full").join(sold, "prod_id", "full"), "prod_id", {
        "unknown_product": F.col("listed").isNull(), "no_price": F.col("unpriced"),
        "no_inventory": F.col("listed") & F.col("stocked").isNull(), "negative_stock": F.col("stock") < 0})
    return of_orders.union(of_products).distinct()


def purchase_history(orders: DataFrame, orderlines: DataFrame) -> DataFrame:
    """customerid, orderid and prod_id of every order line; copies of a line count once."""
    lines = orderlines.dropDuplicates(["orderid", "orderlineid"]).select("orderid", "prod_id")
    return lines.join(orders.select("orderid", "customerid"), "orderid").select("customerid", "orderid", "prod_id")


def returning_customers(orders: DataFrame, orderlines: DataFrame) -> DataFrame:
    """How many of each month's new customers bought again, by months since: first_month, months_later, customers, share.

    Orders without lines are no purchases. A customer's purchases shrink to a set of months before they are shuffled.
    """
    bought = orders.join(orderlines.select("orderid"), "orderid", "left_semi")
    months = bought.groupBy("customerid").agg(F.collect_set(F.trunc("orderdate", "month")).alias("months"))
    each = months.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    number = lambda c: F.year(c) * 12 + F.month(c)
    counts = (each.groupBy("first_month", (number("month") - number("first_month")).alias("months_later"))
              .agg(F.count("*").alias("customers")))
    everyone = F.max("customers").over(Window.partitionBy("first_month"))  # all of them bought in the first month
    return counts.withColumn("share", F.col("customers") / everyone)
