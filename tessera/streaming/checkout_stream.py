"""The purchase request feed as a stream.

``request_stream`` reads the feed with its declared schema. Messages may arrive twice and
any time late, so copies are found by their request_id among all requests taken before,
never by a time limit. Spark's state store keeps those ids by key: a batch looks up its own ids
and reads no earlier batch.

``checkout_stream`` applies each micro-batch to a store with ``foreachBatch``.
A basket spans several products, so no per-key state can admit it atomically; instead a batch
runs the whole checkout against running sums: units sold of each product, spending of each
customer, units of each product in the month that the promotions look at. It adds its own changes
to them and never reads orders of earlier batches. A batch becomes visible once all its tables are
written; one that is repeated after a stop overwrites what it had left, or is skipped if it was finished.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import retail as R
from tessera.sources.steps import RunningSums, StepTables

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("request_ts", T.TimestampNTZType()),
    T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("customerid", T.LongType()),
    T.StructField("prods", T.ArrayType(T.LongType())),
    T.StructField("quantities", T.ArrayType(T.LongType())),
])
OUTCOME_SCHEMA = ("request_id long, status string, reason string, orderid long, netamount decimal(12,2), tax decimal(12,2), "
                  "totalamount decimal(12,2)")
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of all messages from Parquet files under ``path``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(found) and files.getFileStatus(found).isFile():
        # a table kept as one file: watch its folder, restricted to that file name
        reader = reader.option("pathGlobFilter", found.getName())
        path = found.getParent().toString()
    return reader.parquet(path)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so that it may outgrow the executors' memory."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before) if before else spark.conf.unset(_STATE_STORE)


def _drain(requests: DataFrame, write, checkpoint: str) -> None:
    """Give ``write`` every request_id once, over all runs with this checkpoint, until the input is drained."""
    with _state_on_disk(requests.sparkSession):
        query = (requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def dedupe_to_table(spark: SparkSession, path: str, out: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Write each request once until the input is drained; returns the table, with those of earlier runs."""
    store = StepTables(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.last():
            store.write("requests", batch_id, batch)
            store.finish(batch_id)

    _drain(request_stream(spark, path, files_per_batch), write, checkpoint)
    return store.read("requests", REQUEST_SCHEMA)


class ShopStore:
    """The shop's tables as a stream leaves them: step 0 is the opening state, step n + 1 batch n.

    New orders, order lines, history and outcomes are kept by step. Opening inventory and running sums
    give the present inventory and all that promotions ask of the past.
    """

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, products: DataFrame, mode: str = "compound",
                 as_of: str = "2026-01-01"):
        self.steps, self.customers, self.products, self.mode, self.as_of = StepTables(spark, root), customers, products, mode, as_of
        self.sold = RunningSums(self.steps, "sold", "prod_id", quantity="long")
        self.spending = RunningSums(self.steps, "spending", "customerid", totalamount="decimal(38,2)", lines="long")
        self.month = RunningSums(self.steps, "month", "prod_id", sold="long")

    def open(self, inventory: DataFrame, orders: DataFrame, orderlines: DataFrame) -> None:
        """Take over the shop's tables, once."""
        if self.steps.last() >= 0:
            return
        self.steps.write("opening", 0, inventory.select("prod_id", "quan_in_stock", "sales"))
        self._add(0, orders, orderlines)
        self.steps.finish(0)

    def _add(self, step: int, orders: DataFrame, orderlines: DataFrame) -> None:
        """Add new orders to all that later batches read of the past."""
        per_order = orderlines.groupBy("orderid").agg(F.count(F.lit(1)).alias("lines"))
        self.spending.add(step, orders.select("orderid", "customerid", "totalamount").join(per_order, "orderid", "left"))
        self.month.add(step, R.month_sales(orderlines, self.as_of))
        self.steps.write("last_order", step, orders.agg(F.max("orderid").alias("orderid")))
        # by product, so that looking for buyers of a few products skips most of the files
        bought = (orderlines.select("orderid", "prod_id").join(orders.select("orderid", "customerid"), "orderid")
                  .select("prod_id", "customerid").distinct())
        self.steps.write("bought", step, bought.repartitionByRange("prod_id").sortWithinPartitions("prod_id"))

    def inventory(self) -> DataFrame:
        """The inventory after the last finished batch."""
        return R.apply_sales(self.steps.read("opening", "prod_id long, quan_in_stock long, sales long"), self.sold.read())

    def past_sales(self) -> R.PastSales:
        spending = self.spending.read()
        spenders = R.top_spenders(self.customers, spending)
        sellers = [r.prod_id for r in R.best_sellers(self.month.read()).collect()]
        best = (self.steps.read("bought", "prod_id long, customerid long").filter(F.col("prod_id").isin(sellers))
                .join(F.broadcast(spenders.select("customerid")), "customerid", "left_semi").select("customerid").distinct())
        return R.PastSales(spending.filter("lines > 0").select("customerid"), best, self.steps.read("last_order", "orderid long"))

    def outcome(self) -> DataFrame:
        return self.steps.read("outcome", OUTCOME_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Serve one micro-batch of new requests."""
        step = batch_id + 1
        if step <= self.steps.last():
            return
        served = R.serve(self.customers, self.products, self.inventory(), self.past_sales(), batch, self.mode)
        stored = {name: self.steps.write(name, step, df) for name, df in served.items() if name != "inventory"}
        self.sold.add(step, stored["orderlines"].select("prod_id", "quantity"))
        self._add(step, stored["orders"], stored["orderlines"])
        self.steps.finish(step)


def checkout_stream(spark: SparkSession, feed_path: str, customers: DataFrame, products: DataFrame,
                    inventory: DataFrame, orders: DataFrame, orderlines: DataFrame, store: str,
                    checkpoint: str, mode: str = "compound", files_per_batch: int | None = None) -> DataFrame:
    """Apply the request feed to a store until the input is drained; returns all outcomes so far."""
    shop = ShopStore(spark, store, customers, products, mode)
    shop.open(inventory, orders, orderlines)
    _drain(request_stream(spark, feed_path, files_per_batch), shop, checkpoint)
    return shop.outcome()
