"""Structured Streaming jobs over arriving order versions, survey answers and query logs.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes a sink whose state after any number of stops and restarts equals one
batch run over everything that arrived:

* Engine state (``dropDuplicates``, streaming aggregation) where Spark's
  state store holds what the job must remember, with a watermark wherever
  the state can be bounded.
* ``foreachBatch`` sinks that replace rows by key or write one folder per
  micro-batch id.  A micro-batch that is run again after a failure rewrites
  the same rows or the same folder, so the sink changes exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketry.operators import quality
from basketry.operators.orders import explode_lines, order_header
from basketry.sources.day_tables import read_days
from basketry.sources.tables import ORDER_FACTS, QUERY_LOG, SURVEY_ANSWERS
from basketry.streaming.sinks import read_batch_folders, replace_by_key, write_batch_folder

LATE_HOURS = 48


def order_versions(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Order version files under ``path`` as a stream, oldest file first, under the declared schema."""
    return spark.readStream.schema(ORDER_FACTS).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def survey_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(SURVEY_ANSWERS).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def query_log_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(QUERY_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _materialized(spark: SparkSession, batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a micro-batch once under ``folder`` and read it back, so a sink reading it often runs its plan once.

    A re-run of the same micro-batch overwrites the same folder. The rows come
    back in ``spark``, the session that reads the stream: the micro-batch's own
    session has no adaptive execution, without which every task of a sink
    writes a file for every day.
    """
    path = f"{folder.rstrip('/')}/batch_id={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


# State grows with all orders that ever arrived, so it is kept on the executors' disks under a fixed share of memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything that has arrived, in micro-batches, then stop.

    State store settings of the session win, and a checkpoint keeps the store it was begun with.
    """
    added = [key for key in STATE_STORE if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, STATE_STORE[key])
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key in added:
            spark.conf.unset(key)
    query.awaitTermination()
    return query


def newest_versions(versions: DataFrame) -> DataFrame:
    """For every order in a micro-batch, the newest version that ever arrived and, in ``days``, all days it was registered on.

    Both are kept in the state store, so a version that arrives after a newer
    one changes nothing, and a sink knows which days may hold older versions.
    """
    return (versions.groupBy("order_id")
            .agg(F.max_by(F.struct(*versions.columns), "ingested_at").alias("_v"), F.collect_set("registered_date").alias("days"))
            .select("_v.*", "days"))


def _days(batch: DataFrame) -> DataFrame:
    return batch.select(F.explode("days").alias("registered_date")).distinct()


# Current version of every order -------------------------------------------------------------

LATEST = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("registered_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("confirmed_order", T.LongType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("versions", T.LongType()),
])


def latest_order_state(versions: DataFrame) -> DataFrame:
    """Per order: values of the latest version, the count of distinct ``ingested_at`` seen and all its days.

    One state entry per order holds the set of its versions, so that exact
    repeats collapse; the latest is the greatest struct led by ``ingested_at``.
    """
    version = F.struct("ingested_at", "registered_date", "order_status", "confirmed_order", "total_amount")
    return (versions.groupBy("order_id").agg(F.collect_set(version).alias("_seen"))
            .withColumn("_v", F.array_max("_seen"))
            .select("order_id", "_v.registered_date", "_v.order_status", "_v.confirmed_order", "_v.total_amount", "_v.ingested_at",
                    F.size(F.array_distinct("_seen.ingested_at")).cast("bigint").alias("versions"),
                    F.array_compact(F.array_distinct("_seen.registered_date")).alias("days")))


def stream_latest_orders(versions: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` (partitioned by registered_date) equal to the latest version of every order."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = _materialized(versions.sparkSession, batch, f"{checkpoint}/_batches", batch_id)
        replace_by_key(table, rows.select("order_id"), rows.select(*LATEST.fieldNames()), ["order_id"], "registered_date", _days(rows))
    return _run(versions.sparkSession, latest_order_state(versions).writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


# Order-line table -------------------------------------------------------------------------------

def stream_order_lines(versions: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the line table equal to the lines of each order's latest version.

    The newest version so far replaces every stored line of its order, and a
    version without lines removes them.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = _materialized(versions.sparkSession, batch, f"{checkpoint}/_batches", batch_id)
        lines = explode_lines(rows, [rows[c] for c in rows.columns if c in LINES.names])
        replace_by_key(table, rows.select("order_id"), lines, ["order_id"], "registered_date", _days(rows))

    # the state store holds a version of every order, so it gets only what the line table needs
    needed = versions.select(*order_header(versions), "details", "ingested_at")
    return _run(versions.sparkSession, newest_versions(needed).writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("registered_date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("business_type_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("subtotal", T.DecimalType(18, 2)),
    T.StructField("total", T.DecimalType(18, 2)),
])


def latest_orders(spark: SparkSession, table: str) -> DataFrame:
    """What ``stream_latest_orders`` keeps."""
    return read_days(spark, table, LATEST, "registered_date")


def streamed_order_lines(spark: SparkSession, table: str) -> DataFrame:
    """What ``stream_order_lines`` keeps."""
    return read_days(spark, table, LINES, "registered_date")


# Daily confirmed value per country, with corrections ---------------------------------------------

def stream_daily_country_gmv(versions: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Confirmed orders and value per country and day, recomputed for the days a micro-batch touches.

    ``<table>/orders`` holds the current version of every order (partitioned
    by day); ``<table>/daily`` holds, for every country and day with orders,
    the confirmed count and value, zero included, so that a day whose last
    confirmed order is cancelled is rewritten rather than left behind.
    """
    orders_path, daily_path = f"{table}/orders", f"{table}/daily"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = _materialized(versions.sparkSession, batch, f"{checkpoint}/_batches", batch_id)
        days = _days(batch)
        touched = replace_by_key(orders_path, batch.select("order_id"), batch.drop("days", "ingested_at"), ["order_id"], "registered_date", days)
        confirmed = F.col("confirmed_order") == 1
        daily = touched.groupBy("country_code", "registered_date").agg(
            F.count(F.when(confirmed, F.lit(1))).cast("bigint").alias("confirmed_orders"),
            F.coalesce(F.sum(F.when(confirmed, F.col("total_amount"))),
                       F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("confirmed_value"))
        replace_by_key(daily_path, days, daily, ["registered_date"], "registered_date", days)

    # the state store holds a version of every order, so it gets only what the report needs
    needed = versions.select("order_id", "registered_date", F.col("country.country_code").alias("country_code"),
                             "confirmed_order", "total_amount", "ingested_at")
    return _run(versions.sparkSession, newest_versions(needed).writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


DAILY = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("registered_date", T.DateType()),
    T.StructField("confirmed_orders", T.LongType()),
    T.StructField("confirmed_value", T.DecimalType(28, 2)),
])


def daily_country_gmv(spark: SparkSession, table: str) -> DataFrame:
    """The stream's result: countries and days with at least one confirmed current order."""
    daily = read_days(spark, f"{table}/daily", DAILY, "registered_date")
    return (daily.where(F.col("confirmed_orders") > 0)
            .select("country_code", "registered_date", "confirmed_orders",
                    F.col("confirmed_value").cast("decimal(28,2)")))


# New orders per store and hour ----------------------------------------------------------------

def first_arrivals_in_time(versions: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """First arrival of each order, kept when it comes at most ``late_hours`` after its hour ends.

    The deduplication state of an order can be dropped once arrivals are more
    than ``late_hours`` + 1 hours past it: any later version is then past the
    deadline of every hour it could belong to and is filtered out anyway.
    """
    window_start = F.date_trunc("hour", F.col("registered_at"))
    deadline = window_start + F.expr(f"INTERVAL {late_hours + 1} HOURS")
    return (versions
            .select(F.col("order_id"), F.col("restaurant.id").alias("partner_id"),
                    window_start.alias("window_start"), "ingested_at")
            .where(F.col("ingested_at") <= deadline)
            .withWatermark("ingested_at", f"{late_hours + 1} hours")
            .dropDuplicatesWithinWatermark(["order_id"]))


def stream_store_hourly_orders(versions: DataFrame, table: str, checkpoint: str,
                               late_hours: int = LATE_HOURS) -> StreamingQuery:
    """Counted orders per store and hour, one folder of partial counts per micro-batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("partner_id", "window_start").agg(F.count(F.lit(1)).alias("orders"))
        write_batch_folder(counts, table, batch_id)
    return _run(versions.sparkSession, first_arrivals_in_time(versions, late_hours).writeStream.foreachBatch(write), checkpoint)


def store_hourly_orders(spark: SparkSession, table: str) -> DataFrame:
    parts = read_batch_folders(spark, table, "partner_id bigint, window_start timestamp, orders bigint")
    return parts.groupBy("partner_id", "window_start").agg(F.sum("orders").cast("bigint").alias("orders"))


# Running product ratings ------------------------------------------------------------------------

ANSWER_KEY = ["order_id", "id", "question_category"]
ANSWER_SCHEMA = "order_id string, id string, question_category string, rating int"


def stream_product_ratings(answers: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Validated star answers, each answer key once, one folder per micro-batch id.

    All option rows of one answer share ``answered_at`` and so arrive in the
    same micro-batch, where they are validated together.  Keys already stored
    by an earlier micro-batch are skipped; a re-run micro-batch looks only at
    folders of lower ids, so it writes the same rows again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ok = (quality.star_answer_validation(batch).where(F.col("status") == "ok")
              .select(*ANSWER_KEY, "rating"))
        earlier = read_batch_folders(spark, table, ANSWER_SCHEMA, before=batch_id)
        same = [ok[c].eqNullSafe(earlier[c]) for c in ANSWER_KEY]  # an answer may lack its product
        write_batch_folder(ok.join(earlier, same, "left_anti"), table, batch_id)
    return _run(answers.sparkSession, answers.writeStream.foreachBatch(write), checkpoint)


def product_ratings(spark: SparkSession, table: str) -> DataFrame:
    answers = read_batch_folders(spark, table, ANSWER_SCHEMA)
    return answers.groupBy("id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count(F.when(F.col("rating") == 5, F.lit(1))).alias("five_star"))


# Customer-care cases for low ratings -------------------------------------------------------------

CASES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("question_category", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("paid", T.DecimalType(28, 2)),
    T.StructField("registered_date", T.DateType()),
])


def rated_orders(answers: DataFrame, versions: DataFrame) -> DataFrame:
    """Every order that has both arrived and been rated: its newest version, all chosen star answers and all its days.

    Both streams meet in one state entry per order id (as text), so either may
    come first and a later version is matched with the answers already there.
    An entry holds only what a case needs. No entry can expire, since an order
    may be corrected at any time.
    """
    order = F.struct("order_id", "registered_date", F.col("user.id").alias("user_id"), F.col("restaurant.id").alias("partner_id"),
                     F.col("country.country_code").alias("country_code"),
                     F.transform("details", lambda d: F.struct(d["product"]["product_id"].alias("product_id"), d["quantity"].alias("quantity"),
                                                               d["total"].alias("total"))).alias("lines"))
    arrived = versions.select(F.col("order_id").cast("string").alias("_key"), order.alias("_order"), "ingested_at", "registered_date")
    chosen = (answers.where(F.col("option_selected") & F.col("question_category").startswith("stars-"))
              .select(F.col("order_id").alias("_key"), F.struct("id", "question_category", "option_id").alias("_answer")))
    return (arrived.unionByName(chosen, allowMissingColumns=True).groupBy("_key")
            .agg(F.max_by("_order", "ingested_at").alias("_order"), F.collect_set("_answer").alias("answers"),
                 F.collect_set("registered_date").alias("days"))
            .where(F.col("_order").isNotNull() & (F.size("answers") > 0))
            .select("_order.*", "answers", "days"))


def cases_of(rated: DataFrame, max_rating: int) -> DataFrame:
    """One case per product of an order and question with a valid rating of at most ``max_rating``."""
    chosen = rated.select("order_id", F.explode("answers").alias("_a")).select("order_id", "_a.*", F.lit(True).alias("option_selected"))
    low = quality.valid_ratings(chosen).where(F.col("rating") <= max_rating)
    header = ["order_id", "registered_date", "user_id", "partner_id", "country_code"]
    bought = (rated.select(*header, F.explode("lines").alias("_l")).groupBy(*header, "_l.product_id")
              .agg(F.sum("_l.quantity").alias("units"), F.sum("_l.total").alias("paid")))
    same = (low["order_id"] == bought["order_id"]) & (low["id"] == bought["product_id"].cast("string"))
    return bought.join(low, same).select(*[bought[c] if c in bought.columns else low[c] for c in CASES.fieldNames()])


def stream_low_rating_cases(answers: DataFrame, versions: DataFrame, table: str, checkpoint: str, max_rating: int = 2) -> StreamingQuery:
    """Open a case for every product rated ``max_rating`` stars or less, and keep it true to the order's newest version.

    A version that no longer holds the product removes the case, and so does a
    second, different star for the same question.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = _materialized(versions.sparkSession, batch, f"{checkpoint}/_batches", batch_id)
        replace_by_key(table, rows.select("order_id"), cases_of(rows, max_rating), ["order_id"], "registered_date", _days(rows))
    return _run(answers.sparkSession, rated_orders(answers, versions).writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def low_rating_cases(spark: SparkSession, table: str) -> DataFrame:
    """What ``stream_low_rating_cases`` keeps."""
    return read_days(spark, table, CASES, "registered_date").drop("registered_date")


# Watched-table alerts ---------------------------------------------------------------------------

def usage_alerts(log: DataFrame, pattern: str) -> DataFrame:
    """Distinct (person, day, query) of logged queries with table references whose text matches ``pattern``."""
    return (log.where(F.col("referenced_tables").isNotNull() & (F.size("referenced_tables") > 0)
                      & F.lower("query").like(pattern))
            .select("user_email", "execution_date", "query")
            .dropDuplicates(["user_email", "execution_date", "query"]))


def stream_table_usage_alerts(log: DataFrame, table: str, checkpoint: str, pattern: str) -> StreamingQuery:
    """Append each alert once to a Parquet table; the file sink's log makes the append exactly once."""
    return _run(log.sparkSession, usage_alerts(log, pattern).writeStream.outputMode("append").format("parquet")
                .option("path", table), checkpoint)
