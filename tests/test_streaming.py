"""Streaming jobs on made-up arrivals: corrections, late rows, repeats and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketry.sources.tables import ORDER_FACTS, QUERY_LOG, SURVEY_ANSWERS
from basketry.streaming import jobs


def _version(order_id, ingested, confirmed=1, amount="10.00", registered=dt.datetime(2025, 7, 1, 10, 30),
             partner=3, country="ar"):
    return (order_id, registered.date(), registered, (7,), (partner, "Store", ((1,),)), (country,), 2, ("Market",),
            confirmed, "CONFIRMED" if confirmed else "CANCELLED", Decimal(amount), Decimal("0.00"), Decimal(amount),
            1, [((11,), "Milk", 1, Decimal(amount), Decimal(amount))], ingested)


def _arrive(spark, folder, rows, schema=ORDER_FACTS):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def test_daily_value_applies_a_later_cancellation_after_restart(spark, scratch):
    root = f"{scratch}/stream-gmv"
    t = dt.datetime
    # Made-up arrivals: two confirmed orders, then a cancellation of one of them and a repeat of the other.
    _arrive(spark, f"{root}/in/a", [_version(1, t(2025, 7, 1, 11)), _version(2, t(2025, 7, 1, 12), amount="5.00")])

    def run():
        jobs.stream_daily_country_gmv(jobs.order_versions(spark, f"{root}/in/*"), f"{root}/out", f"{root}/cp")
    run()
    first = {(r.country_code, r.registered_date): (r.confirmed_orders, r.confirmed_value)
             for r in jobs.daily_country_gmv(spark, f"{root}/out").collect()}
    assert first == {("ar", dt.date(2025, 7, 1)): (2, Decimal("15.00"))}
    _arrive(spark, f"{root}/in/b", [_version(1, t(2025, 7, 2), confirmed=0), _version(2, t(2025, 7, 1, 12), amount="5.00")])
    run()
    second = {(r.country_code, r.registered_date): (r.confirmed_orders, r.confirmed_value)
              for r in jobs.daily_country_gmv(spark, f"{root}/out").collect()}
    assert second == {("ar", dt.date(2025, 7, 1)): (1, Decimal("5.00"))}
    _arrive(spark, f"{root}/in/c", [_version(2, t(2025, 7, 3), confirmed=0)])
    run()
    assert jobs.daily_country_gmv(spark, f"{root}/out").count() == 0


def test_older_version_arriving_later_changes_nothing_and_a_moved_order_leaves_its_day(spark, scratch):
    root = f"{scratch}/stream-moved"
    t = dt.datetime
    moved = _version(1, t(2025, 7, 3), amount="7.00", registered=t(2025, 7, 2, 9))
    # Made-up arrivals: order 1 moves to another day, then its first version arrives again; order 2 stays.
    first = _version(1, t(2025, 7, 1, 11))
    for name, rows in (("a", [first, _version(2, t(2025, 7, 1, 12), amount="5.00")]), ("b", [moved]), ("c", [first])):
        _arrive(spark, f"{root}/in/{name}", rows)
        source = lambda: jobs.order_versions(spark, f"{root}/in/*")
        jobs.stream_order_lines(source(), f"{root}/lines", f"{root}/cp-lines")
        jobs.stream_daily_country_gmv(source(), f"{root}/gmv", f"{root}/cp-gmv")
        jobs.stream_latest_orders(source(), f"{root}/latest", f"{root}/cp-latest")
    lines = {(r.order_id, r.registered_date): r.total for r in jobs.streamed_order_lines(spark, f"{root}/lines").collect()}
    assert lines == {(1, dt.date(2025, 7, 2)): Decimal("7.00"), (2, dt.date(2025, 7, 1)): Decimal("5.00")}
    daily = {r.registered_date: (r.confirmed_orders, r.confirmed_value) for r in jobs.daily_country_gmv(spark, f"{root}/gmv").collect()}
    assert daily == {dt.date(2025, 7, 1): (1, Decimal("5.00")), dt.date(2025, 7, 2): (1, Decimal("7.00"))}
    latest = {(r.order_id, r.registered_date, r.versions) for r in jobs.latest_orders(spark, f"{root}/latest").collect()}
    assert latest == {(1, dt.date(2025, 7, 2), 2), (2, dt.date(2025, 7, 1), 1)}


def test_hourly_orders_count_first_arrivals_within_48_hours(spark, scratch):
    root = f"{scratch}/stream-hourly"
    t = dt.datetime
    hour_end = t(2025, 7, 1, 11)
    # Made-up arrivals: order 1 on time and restated later, order 2 exactly at the
    # deadline, order 3 one second past it, order 4 in another store.
    _arrive(spark, f"{root}/in/a", [_version(1, t(2025, 7, 1, 10, 40)), _version(4, t(2025, 7, 1, 10, 45), partner=9)])
    _arrive(spark, f"{root}/in/b", [_version(1, t(2025, 7, 2, 9)), _version(2, hour_end + dt.timedelta(hours=48))])
    _arrive(spark, f"{root}/in/c", [_version(3, hour_end + dt.timedelta(hours=48, seconds=1))])
    jobs.stream_store_hourly_orders(jobs.order_versions(spark, f"{root}/in/*"), f"{root}/out", f"{root}/cp")
    got = {(r.partner_id, r.window_start): r.orders for r in jobs.store_hourly_orders(spark, f"{root}/out").collect()}
    assert got == {(3, t(2025, 7, 1, 10)): 2, (9, t(2025, 7, 1, 10)): 1}


def test_latest_orders_count_distinct_versions_once(spark, scratch):
    root = f"{scratch}/stream-latest"
    t = dt.datetime
    # Made-up arrivals: order 1 restated once and one version repeated in a later file.
    _arrive(spark, f"{root}/in/a", [_version(1, t(2025, 7, 1, 11)), _version(1, t(2025, 7, 1, 11))])

    def run():
        jobs.stream_latest_orders(jobs.order_versions(spark, f"{root}/in/*"), f"{root}/out", f"{root}/cp")
    run()
    _arrive(spark, f"{root}/in/b", [_version(1, t(2025, 7, 1, 11)), _version(1, t(2025, 7, 4), confirmed=0)])
    run()
    rows = jobs.latest_orders(spark, f"{root}/out").collect()
    assert [(r.order_id, r.order_status, r.versions) for r in rows] == [(1, "CANCELLED", 2)]


def test_product_ratings_count_a_repeated_answer_once(spark, scratch):
    root = f"{scratch}/stream-ratings"
    at = dt.datetime(2025, 7, 1, 12)
    # Made-up survey answers: a five-star answer sent twice, and one with two options selected.
    answer = [("o1", "p1", "stars-product", "5", True, at), ("o1", "p1", "stars-product", "4", False, at)]
    answer += [("o3", None, "stars-product", "2", True, at)]  # an answer without a product
    _arrive(spark, f"{root}/in/a", answer + [("o2", "p1", "stars-product", "3", True, at),
                                             ("o2", "p1", "stars-product", "4", True, at)], SURVEY_ANSWERS)
    _arrive(spark, f"{root}/in/b", answer, SURVEY_ANSWERS)
    jobs.stream_product_ratings(jobs.survey_stream(spark, f"{root}/in/*"), f"{root}/out", f"{root}/cp")
    rows = jobs.product_ratings(spark, f"{root}/out").collect()
    assert {(r.id, r.ratings, r.mean_rating, r.five_star) for r in rows} == {("p1", 1, 5.0, 1), (None, 1, 2.0, 0)}


def test_usage_alerts_emitted_once_across_restarts(spark, scratch):
    root = f"{scratch}/stream-alerts"
    day = dt.date(2025, 7, 1)
    # Made-up log rows: one matching query logged twice, one without table references, one other table.
    hit = ("ana@example.com", day, "SELECT * FROM Reports.Fresh_Badges", ["reports.fresh_badges"])
    _arrive(spark, f"{root}/in/a", [hit, ("ana@example.com", day, "select 1 from reports.fresh_badges", [])],
            QUERY_LOG)

    def run():
        jobs.stream_table_usage_alerts(jobs.query_log_stream(spark, f"{root}/in/*"), f"{root}/out", f"{root}/cp",
                                       "%reports.fresh_badges%")
    run()
    _arrive(spark, f"{root}/in/b", [hit, ("bo@example.com", day, "select * from reports.other", ["reports.other"])],
            QUERY_LOG)
    run()
    rows = spark.read.parquet(f"{root}/out").collect()
    assert [(r.user_email, r.query) for r in rows] == [("ana@example.com", "SELECT * FROM Reports.Fresh_Badges")]


def test_low_rating_cases_follow_the_order(spark, scratch):
    root = f"{scratch}/stream-cases"
    t = dt.datetime

    def answer(order_id, product, option, at, selected=True):
        return (str(order_id), product, "stars-product", option, selected, at)

    def step(name, answers, orders):
        _arrive(spark, f"{root}/answers/{name}", answers, SURVEY_ANSWERS)
        _arrive(spark, f"{root}/orders/{name}", orders)
        jobs.stream_low_rating_cases(jobs.survey_stream(spark, f"{root}/answers/*"), jobs.order_versions(spark, f"{root}/orders/*"),
                                     f"{root}/out", f"{root}/cp")
        return {(r.order_id, r.product_id): (r.rating, r.user_id, r.units, r.paid)
                for r in jobs.low_rating_cases(spark, f"{root}/out").collect()}

    # Made-up arrivals: order 1 is rated after it came, order 2 before; order 3 is rated well.
    noon = t(2025, 7, 1, 12)
    assert step("a", [answer(2, "11", "1", noon), answer(3, "11", "4", noon), answer(3, " 11", "1", noon)],
                [_version(1, noon), _version(3, noon)]) == {}
    both = {(1, 11): (2, 7, 1, Decimal("10.00")), (2, 11): (1, 7, 1, Decimal("5.00"))}
    assert step("b", [answer(1, "11", "2", noon), answer(1, "11", "5", noon, False)], [_version(2, noon, amount="5.00")]) == both
    # Order 1 moves to another day under another amount; order 2 loses its lines.
    moved = _version(1, t(2025, 7, 3), amount="7.00", registered=t(2025, 7, 2, 9))
    emptied = _version(2, t(2025, 7, 3))[:14] + ([], t(2025, 7, 3))
    assert step("c", [answer(9, None, "1", noon)], [moved, emptied]) == {(1, 11): (2, 7, 1, Decimal("7.00"))}
    # A second star for the same question makes the answer void.
    assert step("d", [answer(1, "11", "3", noon)], [_version(4, noon)]) == {}


def test_order_state_is_kept_on_disk_and_session_settings_stay(spark, scratch):
    root = f"{scratch}/stream-state"
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    _arrive(spark, f"{root}/in/a", [_version(1, dt.datetime(2025, 7, 1, 11))])
    query = jobs.stream_order_lines(jobs.order_versions(spark, f"{root}/in/*"), f"{root}/out", f"{root}/cp")
    [state] = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 1 and any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert spark.conf.get(provider) == before


def test_a_quiet_day_is_written_to_one_file(spark, scratch):
    root = f"{scratch}/stream-files"
    noon = dt.datetime(2025, 7, 1, 12)
    # Made-up arrivals: 40 orders of one day, each rated with one star.
    _arrive(spark, f"{root}/answers/a", [(str(n), "11", "stars-product", "1", True, noon) for n in range(40)], SURVEY_ANSWERS)
    _arrive(spark, f"{root}/orders/a", [_version(n, noon) for n in range(40)])
    jobs.stream_low_rating_cases(jobs.survey_stream(spark, f"{root}/answers/*"), jobs.order_versions(spark, f"{root}/orders/*"),
                                 f"{root}/out", f"{root}/cp")
    assert jobs.low_rating_cases(spark, f"{root}/out").count() == 40
    assert len(jobs.low_rating_cases(spark, f"{root}/out").inputFiles()) == 1


def test_latest_orders_keep_one_state_entry_per_order(spark, scratch):
    root = f"{scratch}/stream-latest-state"
    t = dt.datetime
    # Made-up arrivals: order 1 in two versions, one of them twice, and order 2.
    first = _version(1, t(2025, 7, 1, 11))
    _arrive(spark, f"{root}/in/a", [first, first, _version(1, t(2025, 7, 2)), _version(2, t(2025, 7, 1, 12))])
    query = jobs.stream_latest_orders(jobs.order_versions(spark, f"{root}/in/*"), f"{root}/out", f"{root}/cp")
    assert [state["numRowsTotal"] for state in query.lastProgress["stateOperators"]] == [2]
    assert {(r.order_id, r.versions) for r in jobs.latest_orders(spark, f"{root}/out").collect()} == {(1, 2), (2, 1)}
