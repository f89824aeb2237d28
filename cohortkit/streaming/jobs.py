"""The streaming ledger, daily revenue, loyalty points and plan-status jobs.

Every ``start_*`` function takes the streaming input, the fixed tables it is joined with and a
``state_dir`` on shared storage, and starts the query: ``<state_dir>/checkpoint`` holds the source
offsets and aggregation state, and the result lives beside it. The ``*_table`` functions read the
result. No job sets a watermark: a row counts for its own day or customer however late it comes,
and state is bounded by the number of keys (days, customers, day-customer pairs), not by time.

Result tables are keyed change logs; ``compact_every`` sets how many micro-batches pass between
snapshots that keep their reads short (see :mod:`cohortkit.streaming.changelog`).

Trigger defaults to ``availableNow`` (process everything that has landed, in bounded micro-batches,
then stop), which suits scheduled runs; pass ``{"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.operators import loyalty
from cohortkit.streaming.changelog import KeyedChangelog

LEDGER_SCHEMA = "customer_id string, order_date date, product_name string, price int, member string"
POINTS_SCHEMA = "customer_id string, points long"
STATUS_SCHEMA = "customer_id long, plan_id int, start_date date"
COMPACT_EVERY = 50


def start(writer, state_dir: str, trigger: dict | None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint in ``<state_dir>/checkpoint``."""
    return (writer.option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def _read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


# Member-flagged purchase ledger: a stateless stream-static join written by the file sink, whose
# commit log makes every micro-batch's files visible exactly once, also across restarts.

def start_purchase_ledger(purchases: DataFrame, memberships: DataFrame, dishes: DataFrame,
                          state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    ledger = loyalty.purchase_ledger(purchases, memberships, dishes)
    writer = (ledger.writeStream.format("parquet").outputMode("append")
              .option("path", f"{state_dir}/ledger"))
    return start(writer, state_dir, trigger)


def purchase_ledger_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_files(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)


# Daily revenue. Items and revenue are a streaming sum per day. Distinct customers are not a
# mergeable sum, so a second stream de-duplicates (day, customer) pairs (state: every pair seen) and
# emits each pair once, the first time it appears; each micro-batch then adds its count of new
# pairs per day. Both results are per-day rows, so the tables stay small whatever the volume.

DAY_TOTALS_SCHEMA = "order_date date, items long, revenue long"
NEW_CUSTOMERS_SCHEMA = "order_date date, from_batch long, customers long"


def _day_totals(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/day_totals", ["order_date"], DAY_TOTALS_SCHEMA)


def _new_customers(state_dir: str) -> KeyedChangelog:
    # Keyed by (day, batch): a replayed batch rewrites its own count instead of adding it twice.
    return KeyedChangelog(f"{state_dir}/day_customers", ["order_date", "from_batch"], NEW_CUSTOMERS_SCHEMA)


def start_daily_revenue(purchases: DataFrame, dishes: DataFrame, state_dir: str,
                        trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> list[StreamingQuery]:
    """Starts the two queries (totals, new customers); both must run for the table to be current."""
    menu = dishes.where(F.col("product_id").isNotNull()).select("product_id", "price")
    pairs = (purchases.where(F.col("order_date").isNotNull())
             .select("order_date", "customer_id", "product_id")
             .join(menu, "product_id"))
    totals = (pairs.groupBy("order_date")
              .agg(F.count("*").cast("long").alias("items"), F.sum("price").cast("long").alias("revenue")))
    totals_log, customers_log = _day_totals(state_dir), _new_customers(state_dir)
    q_totals = start(totals.writeStream.outputMode("update")
                      .foreachBatch(lambda b, i: totals_log.append_and_compact(b, i, compact_every)),
                      f"{state_dir}/totals", trigger)

    def add_new_pairs(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy("order_date").agg(F.count("*").cast("long").alias("customers"))
                  .withColumn("from_batch", F.lit(batch_id).cast("long")))
        customers_log.append_and_compact(counts, batch_id, compact_every)

    new_pairs = (pairs.where(F.col("customer_id").isNotNull()).select("order_date", "customer_id")
                 .dropDuplicates(["order_date", "customer_id"]))
    q_customers = start(new_pairs.writeStream.outputMode("append").foreachBatch(add_new_pairs),
                         f"{state_dir}/customers", trigger)
    return [q_totals, q_customers]


def daily_revenue_table(spark: SparkSession, state_dir: str) -> DataFrame:
    customers = (_new_customers(state_dir).current(spark).groupBy("order_date")
                 .agg(F.sum("customers").cast("long").alias("customers")))
    return (_day_totals(state_dir).current(spark).join(customers, "order_date", "left")
            .select("order_date", "items", "revenue",
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


# Loyalty points: a streaming sum per customer (partial sums per task before the state shuffle, so
# the shared walk-in account is combined map-side), upserted into the points table.

def _points(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/points", ["customer_id"], POINTS_SCHEMA)


def start_loyalty_points(purchases: DataFrame, dishes: DataFrame, state_dir: str,
                         trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    points = loyalty.loyalty_points(purchases, dishes)
    log = _points(state_dir)
    writer = (points.writeStream.outputMode("update")
              .foreachBatch(lambda b, i: log.append_and_compact(b, i, compact_every)))
    return start(writer, state_dir, trigger)


def loyalty_points_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _points(state_dir).current(spark)


# Current plan per subscriber: the maximum of (start_date, logged_at, plan_id) per customer. A
# maximum does not depend on arrival order, so late changes win only when they are newer.

def _status(state_dir: str) -> KeyedChangelog:
    return KeyedChangelog(f"{state_dir}/status", ["customer_id"], STATUS_SCHEMA)


def start_subscription_status(subscriptions: DataFrame, state_dir: str,
                              trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    latest = (subscriptions.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
              .groupBy("customer_id")
              .agg(F.max(F.struct("start_date", "logged_at", "plan_id")).alias("s"))
              .select("customer_id", F.col("s.plan_id").alias("plan_id"),
                      F.col("s.start_date").alias("start_date")))
    log = _status(state_dir)
    writer = (latest.writeStream.outputMode("update")
              .foreachBatch(lambda b, i: log.append_and_compact(b, i, compact_every)))
    return start(writer, state_dir, trigger)


def subscription_status_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _status(state_dir).current(spark)
