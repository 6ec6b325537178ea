"""Loading and merging the stored order table: schema checks, quarantine, latest-version merges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.plans import loads, reference_sql
from basketry.sources import day_tables, order_table
from basketry.sources.tables import ORDER_FACTS
from conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_statement_and_quarantines(spark, scratch, folder):
    tables_dir = f"{data_root()}/{folder}"
    out = f"{scratch}/load-{folder}"
    loaded = loads.order_facts_load(spark, tables_dir, out)
    con = duck_for(tables_dir)
    assert_same_rows(loaded, con, reference_sql("order_facts_load"))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    want = con.execute('SELECT count(*) FROM order_facts WHERE "user".id IS NULL OR restaurant.id IS NULL').fetchone()[0]
    assert quarantined.count() == want
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"missing user.id",
                                                                                   "missing restaurant.id"}
    before = sorted(r.order_id for r in loaded.select("order_id").collect())
    again = loads.order_facts_load(spark, tables_dir, out)
    assert sorted(r.order_id for r in again.select("order_id").collect()) == before


def test_load_fails_on_a_file_that_does_not_fit(spark, scratch, tmp_path):
    # Made-up raw file whose order_id is stored as text.
    raw = tmp_path / "raw"
    raw.mkdir()
    pq.write_table(pa.table({"order_id": ["1"], "registered_date": [dt.date(2025, 1, 1)]}), raw / "part.parquet")
    with pytest.raises(order_table.SchemaMismatch):
        order_table.load_orders(spark, str(raw), f"{scratch}/bad/table", f"{scratch}/bad/quarantine")


def _order(order_id, ingested, status, day=dt.date(2025, 7, 1)):
    return (order_id, day, dt.datetime(2025, 7, 1, 10), (7,), (3, "Store", ((1,),)), ("ar",), 2, ("Market",), 1,
            status, Decimal("10.00"), Decimal("0.00"), Decimal("10.00"), 1,
            [((11,), "Milk", 1, Decimal("10.00"), Decimal("10.00"))], ingested)


def test_merge_keeps_latest_version_and_is_idempotent(spark, scratch):
    # Made-up versions: order 1 is restated, order 2 arrives with an older
    # version than stored, order 3 is new on another day, order 4 is untouched.
    t = dt.datetime
    table = spark.createDataFrame([_order(1, t(2025, 7, 1, 11), "pending"), _order(2, t(2025, 7, 2), "delivered"),
                                   _order(4, t(2025, 7, 1, 12), "delivered")], ORDER_FACTS)
    path = f"{scratch}/merge/table"
    order_table.write_order_table(table, path)
    batch = spark.createDataFrame([_order(1, t(2025, 7, 3), "delivered"), _order(1, t(2025, 7, 2), "shipped"),
                                   _order(2, t(2025, 7, 1, 9), "pending"),
                                   _order(3, t(2025, 7, 5), "delivered", dt.date(2025, 7, 5))], ORDER_FACTS)
    for _ in range(2):
        merged = loads.order_facts_merge(spark, path, batch)
        got = {r.order_id: (r.order_status, r.ingested_at) for r in merged.collect()}
        assert got == {1: ("delivered", t(2025, 7, 3)), 2: ("delivered", t(2025, 7, 2)),
                       3: ("delivered", t(2025, 7, 5)), 4: ("delivered", t(2025, 7, 1, 12))}
    assert merged.where(F.col("order_id") == 3).first().registered_date == dt.date(2025, 7, 5)


def test_merge_moves_an_order_to_another_day(spark, scratch):
    # Made-up versions: the only order of a day is restated on another day.
    t = dt.datetime
    path = f"{scratch}/moved/table"
    order_table.write_order_table(spark.createDataFrame(
        [_order(1, t(2025, 7, 1, 11), "pending"), _order(2, t(2025, 7, 2), "delivered", dt.date(2025, 7, 2))], ORDER_FACTS), path)
    batch = spark.createDataFrame([_order(1, t(2025, 7, 3), "delivered", dt.date(2025, 7, 2))], ORDER_FACTS)
    merged = loads.order_facts_merge(spark, path, batch)
    assert sorted((r.order_id, r.registered_date) for r in merged.collect()) == [
        (1, dt.date(2025, 7, 2)), (2, dt.date(2025, 7, 2))]


def test_load_fails_if_one_of_two_files_lacks_a_column(spark, scratch):
    raw = f"{scratch}/uneven"
    rows = spark.createDataFrame([_order(1, dt.datetime(2025, 7, 1), "pending")], ORDER_FACTS)
    rows.coalesce(1).write.parquet(raw)
    rows.drop("total_amount").coalesce(1).write.mode("append").parquet(raw)
    with pytest.raises(order_table.SchemaMismatch, match="total_amount: missing"):
        order_table.check_files_fit(spark, raw, ORDER_FACTS)


def test_a_merge_stopped_before_publishing_loses_nothing(spark, scratch, monkeypatch):
    # Made-up versions: order 2 arrives on the day of order 1; order 3 is on another day.
    t, path = dt.datetime, f"{scratch}/stopped/table"
    order_table.write_order_table(spark.createDataFrame(
        [_order(1, t(2025, 7, 1, 11), "pending"), _order(3, t(2025, 7, 2), "delivered", dt.date(2025, 7, 2))], ORDER_FACTS), path)
    batch = spark.createDataFrame([_order(2, t(2025, 7, 1, 12), "delivered")], ORDER_FACTS)
    ids = lambda: sorted(r.order_id for r in order_table.read_order_table(spark, path).collect())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(day_tables, "publish_days", stop)
        with pytest.raises(KeyboardInterrupt):
            loads.order_facts_merge(spark, path, batch)
    assert ids() == [1, 3]
    loads.order_facts_merge(spark, path, batch)
    assert ids() == [1, 2, 3]


def test_an_emptied_day_leaves_other_days_as_they_are(spark, scratch):
    t, path = dt.datetime, f"{scratch}/emptied/table"
    days = [dt.date(2025, 7, d) for d in (1, 2, 3)]
    order_table.write_order_table(spark.createDataFrame([_order(k, t(2025, 7, 1), "pending", d) for k, d in enumerate(days)], ORDER_FACTS), path)
    files = lambda d: order_table.read_order_table(spark, path, [d]).inputFiles()
    before = files(days[2])
    loads.order_facts_merge(spark, path, spark.createDataFrame([_order(0, t(2025, 7, 4), "delivered", days[1])], ORDER_FACTS))
    assert files(days[2]) == before and files(days[0]) == [] and order_table.read_order_table(spark, path, [days[1]]).count() == 2
    order_table.write_order_table(order_table.read_order_table(spark, path).limit(0), path)
    assert order_table.read_order_table(spark, path).isEmpty()
