"""Shop jobs against DuckDB reference SQL on the sf0.01 tables."""

import pytest

from tessera.plans import shop, shop_sql
from tests.compare import assert_same

CASES = [
    ("basket_lines", shop_sql.BASKET_LINES_SQL),
    ("validate_requests", shop_sql.VALIDATE_REQUESTS_SQL),
    ("first_purchase_flags", shop_sql.FIRST_PURCHASE_FLAGS_SQL),
    ("overstock_offer", shop_sql.OVERSTOCK_OFFER_SQL),
    ("top_spenders", shop_sql.TOP_SPENDERS_SQL),
    ("monthly_best_sellers", shop_sql.MONTHLY_BEST_SELLERS_SQL),
    ("best_customers", shop_sql.BEST_CUSTOMERS_SQL),
    ("slowest_category", shop_sql.SLOWEST_CATEGORY_SQL),
    ("line_discounts", shop_sql.LINE_DISCOUNTS_SQL),
    ("line_discounts_by_position", shop_sql.LINE_DISCOUNTS_BY_POSITION_SQL),
    ("stock_check", shop_sql.STOCK_CHECK_SQL),
    ("price_baskets_unit", shop_sql.PRICE_BASKETS_UNIT_SQL),
    ("price_baskets_extended", shop_sql.PRICE_BASKETS_EXTENDED_SQL),
    ("price_baskets_compound", shop_sql.PRICE_BASKETS_COMPOUND_SQL),
    ("low_stock_products", shop_sql.LOW_STOCK_PRODUCTS_SQL),
    ("reorder_plan", shop_sql.REORDER_PLAN_SQL),
    ("replenish_store", shop_sql.REPLENISH_STORE_SQL),
    ("cluster_inventory_by_ratio", shop_sql.CLUSTER_INVENTORY_BY_RATIO_SQL),
    ("delete_products", shop_sql.DELETE_PRODUCTS_SQL),
    ("also_bought_products", shop_sql.ALSO_BOUGHT_PRODUCTS_SQL),
    ("dedupe_request_replays", shop_sql.DEDUPE_REQUEST_REPLAYS_SQL),
    ("audit_shop_records", shop_sql.AUDIT_SHOP_RECORDS_SQL),
    ("purchase_history", shop_sql.PURCHASE_HISTORY_SQL),
    ("returning_customers", shop_sql.RETURNING_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, sql):
    assert_same(getattr(shop, name)(spark, sf001), sf001, sql)
