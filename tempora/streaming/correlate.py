"""Orders and clicks correlated while both streams run.

Both streams feed one streaming query, so one checkpoint covers what was read of
either. Each has its own watermark: the greatest event time it has brought, less
the allowed delay. A row is kept until the other stream's watermark shows that
nothing can meet it any more, so either stream may run ahead of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.functions.time import floor_to
from tempora.operators.joins import band_join, cogroup_windows
from tempora.sources.tables import ORDER_EVENTS, WEB_EVENTS
from tempora.streaming.state import (ArrivalMark, VersionedTable, column_names, met_on_arrival, read_outputs,
                                     write_batch_output)

ORDERS = "orderId string, userId string, order_seq bigint, order_time bigint"
VIEWS = "user string, view_id bigint, view_seq bigint, url string, view_time bigint"
PAIR_COLS = ["orderId", "userId", "order_seq", "order_time", "view_id", "view_seq", "url", "view_time"]
TIMES = "key string, time bigint"
GROUPS = "user string, window_start bigint, window_end bigint, view_times array<bigint>, order_times array<bigint>"


class OrdersAndClicks:
    """A streaming query over both streams; subclasses say what a batch does
    with the rows of each and the event time that each had reached before."""

    def __init__(self, base: str, delay: int = 10_000):
        self.base, self.delay = base.rstrip("/"), delay
        self.order_mark = ArrivalMark(f"{self.base}/state/order-mark")
        self.click_mark = ArrivalMark(f"{self.base}/state/click-mark")
        self.output = f"{self.base}/output"

    def take(self, orders: DataFrame, clicks: DataFrame, reached: tuple[int | None, int | None], batch_id: int) -> None:
        """Rows carry `max_before`; `reached` holds the marks of orders and clicks
        after the batch."""
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several actions and writes; read its source once.
        batch = batch.persist()
        try:
            spark, sides, reached = batch.sparkSession, [], []
            for is_order, mark in ((True, self.order_mark), (False, self.click_mark)):
                rows, before = batch.where(F.col("is_order") == is_order), mark.before(spark, batch_id)
                sides.append(met_on_arrival(rows, before))
                reached.append(mark.advance(rows, before, batch_id))
            self.take(*sides, tuple(reached), batch_id)
        finally:
            batch.unpersist()

    def start(self, spark: SparkSession, orders: str, clicks: str, checkpoint: str) -> StreamingQuery:
        sides = [spark.readStream.schema(schema).parquet(source).withColumn("is_order", F.lit(is_order))
                 for schema, source, is_order in ((ORDER_EVENTS, orders, True), (WEB_EVENTS, clicks, False))]
        return (sides[0].unionByName(sides[1], allowMissingColumns=True).writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


class OrderViewJoinJob(OrdersAndClicks):
    """Pairs of a created order and a click of the same user within `reach` ms."""

    def __init__(self, base: str, delay: int = 10_000, reach: int = 30_000):
        super().__init__(base, delay)
        self.reach = reach
        self.orders = VersionedTable(f"{self.base}/state/orders", ORDERS)
        self.views = VersionedTable(f"{self.base}/state/views", VIEWS)

    def take(self, orders, clicks, reached, batch_id):
        spark = orders.sparkSession
        in_time = F.col("max_before").isNull() | (F.col("timestamp") >= F.col("max_before") - self.delay)
        new_orders = orders.where(in_time & (F.col("eventType") == "create") & F.col("userId").isNotNull()).select(
            "orderId", "userId", F.col("seq").alias("order_seq"), F.col("timestamp").alias("order_time"))
        new_views = clicks.where(in_time & F.col("user").isNotNull()).select(
            "user", F.col("id").alias("view_id"), F.col("seq").alias("view_seq"), "url", F.col("timestamp").alias("view_time"))
        old_orders, old_views = (table.read_before(spark, batch_id) for table in (self.orders, self.views))

        def pairs(o: DataFrame, v: DataFrame) -> DataFrame:
            return band_join(o, v, "order_time", "view_time", -self.reach, self.reach, ["userId"], ["user"]).select(*PAIR_COLS)

        write_batch_output(pairs(new_orders, old_views.unionByName(new_views)).unionByName(pairs(old_orders, new_views)),
                           self.output, batch_id)
        for table, rows, time, other in ((self.orders, old_orders.unionByName(new_orders), "order_time", reached[1]),
                                         (self.views, old_views.unionByName(new_views), "view_time", reached[0])):
            open_ = F.lit(True) if other is None else F.col(time) + self.reach >= other - self.delay
            table.write(rows.where(open_), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, self.output, f"{ORDERS}, {VIEWS.removeprefix('user string, ')}").select(*PAIR_COLS)


class ViewOrderGroupJob(OrdersAndClicks):
    """Each user's click and order times side by side in windows of `size` ms. A
    window comes out once, when both streams have passed it."""

    def __init__(self, base: str, delay: int = 10_000, size: int = 5_000):
        super().__init__(base, delay)
        self.size = size
        self.order_times = VersionedTable(f"{self.base}/state/order-times", TIMES)
        self.view_times = VersionedTable(f"{self.base}/state/view-times", TIMES)

    def _emit(self, views: DataFrame, orders: DataFrame, batch_id: int) -> None:
        groups = cogroup_windows(views, orders, "key", "key", "time", "time", self.size, "user", "view_times", "order_times")
        write_batch_output(groups, self.output, batch_id)

    def take(self, orders, clicks, reached, batch_id):
        spark, end = orders.sparkSession, floor_to("timestamp", self.size) + self.size
        in_time = F.col("max_before").isNull() | (end > F.col("max_before") - self.delay)
        passed = F.lit(False)
        if None not in reached:
            passed = floor_to("time", self.size) + self.size <= min(reached) - self.delay
        held = []
        for table, rows, key in ((self.view_times, clicks, "user"), (self.order_times, orders, "userId")):
            new = rows.where(in_time & F.col(key).isNotNull() & F.col("timestamp").isNotNull()).select(
                F.col(key).alias("key"), F.col("timestamp").alias("time"))
            held.append(table.read_before(spark, batch_id).unionByName(new))
            table.write(held[-1].where(~passed), batch_id)
        self._emit(*(rows.where(passed) for rows in held), batch_id)

    def finish(self, spark: SparkSession) -> None:
        """End of two bounded streams: emit every window still open."""
        last = self.view_times.latest_id(spark)
        if last >= 0:
            self._emit(*(t.read(spark, last) for t in (self.view_times, self.order_times)), last + 1)
            for table in (self.view_times, self.order_times):
                table.write(spark.createDataFrame([], TIMES), last + 1)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, self.output, GROUPS).select(*column_names(GROUPS))
