"""Why sales move: customers won, kept and lost, and how ratings bear on coming back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.orders import current_orders

_FLOWS = ["new_spend", "returned_spend", "expansion", "contraction", "lost_spend"]
_USERS = ["new_users", "returned_users", "kept_users", "lost_users"]


def _buyers_orders(order_facts: DataFrame) -> DataFrame:
    """Current confirmed orders of known users."""
    return current_orders(order_facts).where((F.col("confirmed_order") == 1) & F.col("user.id").isNotNull())


def gmv_growth_accounting(order_facts: DataFrame) -> DataFrame:
    """Per country and month: opening and closing spend, and the spend that customers brought or took away between them.

    Users are new in their first month in a country, kept if they also ordered
    in the month before, returned otherwise, and lost in the month after their
    last one in a row. Every country has a row for each month from its first to
    the latest of any country. Amounts are in local currency; a NULL country is
    a country of its own, a NULL amount counts as 0.

    Orders are summed per user and month before anything is sorted, so the
    largest group that one task sees is one user's months.
    """
    spend = (_buyers_orders(order_facts)
             .groupBy(F.col("country.country_code").alias("country_code"), F.col("user.id").alias("user_id"),
                      F.trunc("registered_date", "month").alias("month"))
             .agg(F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))).alias("spend")))
    own = Window.partitionBy("country_code", "user_id").orderBy("month")
    after = F.add_months("month", 1)
    months = spend.select(
        "country_code", "month", "spend", after.alias("after"),
        F.lag("month").over(own).isNull().alias("new"),
        F.coalesce(F.lag("month").over(own) == F.add_months("month", -1), F.lit(False)).alias("kept"),
        (F.col("spend") - F.lag("spend").over(own)).alias("rise"),
        F.coalesce(F.lead("month").over(own) != after, F.lit(True)).alias("lost"))

    # a user's month counts in that month and, if the user then stays away, in the next one
    here, left = F.lit("here"), F.lit("left")
    events = months.select("country_code", "spend", "new", "kept", "rise", F.explode(F.when(
        F.col("lost"), F.array(F.struct(F.col("month").alias("month"), here.alias("event")), F.struct(F.col("after").alias("month"), left.alias("event"))))
        .otherwise(F.array(F.struct(F.col("month").alias("month"), here.alias("event"))))).alias("_e")).select("*", "_e.month", "_e.event")
    present, returned = F.col("event") == "here", ~F.col("new") & ~F.col("kept")

    def total(which, amount=F.col("spend")):
        return F.coalesce(F.sum(F.when(which, amount)), F.lit(0)).cast("decimal(38,2)")

    moves = events.groupBy("country_code", "month").agg(
        total(present & F.col("new")).alias("new_spend"), total(present & returned).alias("returned_spend"),
        total(present & F.col("kept") & (F.col("rise") > 0), F.col("rise")).alias("expansion"),
        total(present & F.col("kept") & (F.col("rise") < 0), -F.col("rise")).alias("contraction"),
        total(~present).alias("lost_spend"), total(present).alias("closing"),
        F.count_if(present & F.col("new")).alias("new_users"), F.count_if(present & returned).alias("returned_users"),
        F.count_if(present & F.col("kept")).alias("kept_users"), F.count_if(~present).alias("lost_users"))

    # from here on there is one row per country and month
    by_month = Window.partitionBy("country_code").orderBy("month")
    bought = F.col("new_users") + F.col("returned_users") + F.col("kept_users") > 0
    moves = moves.withColumn("_latest", F.max(F.when(bought, F.col("month"))).over(Window.partitionBy())).where("month <= _latest")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("_latest"))
    filled = (moves.withColumn("_until", until)
              .withColumn("_month", F.explode(F.sequence("month", "_until", F.expr("interval 1 month")))))
    same = F.col("_month") == F.col("month")
    filled = filled.select("country_code", F.col("_month").alias("month"),
                           *[F.when(same, F.col(c)).otherwise(F.lit(0)).cast("decimal(38,2)").alias(c) for c in [*_FLOWS, "closing"]],
                           *[F.when(same, F.col(c)).otherwise(F.lit(0)).alias(c) for c in _USERS])
    opening = F.coalesce(F.lag("closing").over(by_month), F.lit(0)).cast("decimal(38,2)")
    return filled.select("country_code", "month", opening.alias("opening"), *_FLOWS, "closing", *_USERS)


def _single_answers(survey_answers: DataFrame) -> DataFrame:
    """(order, question_category, answer) for every answer with exactly one distinct selected option."""
    chosen = F.when(F.col("option_selected"), F.col("option_id"))
    return (survey_answers.groupBy("order_id", "id", "question_category")
            .agg(F.min(chosen).alias("answer"), F.max(chosen).alias("_other"))
            .where(F.col("answer") == F.col("_other"))
            .select(F.col("order_id").alias("_answered"), "question_category", "answer").distinct())


def _latest_order_by(orders: DataFrame, key: list[str], name: str, days: int) -> DataFrame:
    """Per ``key`` and day: the latest time of an order dated at most ``days`` later.

    Orders are reduced to one row per key and day first, so that even a key
    with very many orders has no more rows to sort than the calendar has days.
    """
    daily = orders.groupBy(*key, "registered_date").agg(F.max("registered_at").alias("_at"))
    until = Window.partitionBy(*key).orderBy(F.unix_date("registered_date")).rangeBetween(Window.unboundedPreceding, days)
    return daily.select(*key, "registered_date", F.max("_at").over(until).alias(name))


def rating_reorder_rate(survey_answers: DataFrame, order_facts: DataFrame, days: int = 60) -> DataFrame:
    """Per kind of business, question and answer: orders so answered, and the share whose buyers came back within ``days``.

    Only orders old enough to have had ``days`` to come back are judged. An
    order with different answers for several products counts under each.
    """
    orders = _buyers_orders(order_facts).select(
        "order_id", F.col("user.id").alias("user_id"), F.col("restaurant.id").alias("partner_id"),
        F.col("business_type.business_type_name").alias("business_type_name"), "registered_at", "registered_date")
    newest = current_orders(order_facts).select(F.max("registered_date")).scalar()
    answers = _single_answers(survey_answers)
    judged = (orders.where(F.col("registered_date") <= F.date_sub(newest, days))
              .join(answers, F.col("order_id").cast("string") == F.col("_answered")))
    user, store = ["user_id"], ["user_id", "partner_id"]
    judged = (judged.join(_latest_order_by(orders, user, "_any", days), [*user, "registered_date"], "left")
              .join(_latest_order_by(orders, store, "_same", days), [*store, "registered_date"], "left"))
    counts = judged.groupBy("business_type_name", "question_category", "answer").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_any") > F.col("registered_at")).alias("came_back"),
        F.count_if(F.col("_same") > F.col("registered_at")).alias("same_store"))
    return counts.select("*", (F.col("came_back") / F.col("orders")).alias("came_back_rate"),
                         (F.col("same_store") / F.col("orders")).alias("same_store_rate"))
