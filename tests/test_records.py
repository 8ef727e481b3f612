"""Record reports on small tables made for the test."""

import datetime

from tessera.operators.records import audit_records, returning_customers


def test_audit_names_every_problem_once(spark):
    make = spark.createDataFrame
    customers = make([(1,)], "customerid long")
    products = make([(1, 5.0), (2, None), (3, 5.0)], "prod_id long, price double")
    inventory = make([(1, -1), (2, 4), (8, 4)], "prod_id long, quan_in_stock long")
    orders = make([(10, 1, 2, 1, 3), (11, 7, 2, 1, None), (12, 1, 2, 1, 4)],
                  "orderid long, customerid long, netamount int, tax int, totalamount int")
    lines = make([(10, 1, 1), (10, 1, 1), (10, 1, 1), (11, 1, 9), (11, 2, 9), (99, 1, 1)], "orderid long, orderlineid int, prod_id long")
    got = [tuple(r) for r in audit_records(customers, products, inventory, orders, lines).collect()]
    assert sorted(got) == [
        ("negative_stock", 1), ("no_inventory", 3), ("no_lines", 12), ("no_price", 2), ("repeated_line", 10),
        ("unknown_customer", 11), ("unknown_order", 99), ("unknown_product", 8), ("unknown_product", 9),
        ("wrong_total", 11), ("wrong_total", 12)]
    empty = [t.limit(0) for t in (customers, products, inventory, orders, lines)]
    assert audit_records(*empty).collect() == []


def test_returning_customers(spark):
    day = datetime.date
    orders = spark.createDataFrame([(1, 1, day(2023, 12, 31)), (2, 1, day(2024, 2, 1)), (3, 1, day(2024, 2, 9)), (4, 2, day(2023, 12, 1)),
                                    (5, 2, day(2024, 5, 1))], "orderid long, customerid long, orderdate date")
    lines = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "orderid long")  # order 5 has none
    got = sorted(tuple(r) for r in returning_customers(orders, lines).collect())
    assert got == [(day(2023, 12, 1), 0, 2, 1.0), (day(2023, 12, 1), 2, 1, 0.5)]
