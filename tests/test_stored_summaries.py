"""Jobs that keep a star schema, a daily summary and a full analysis run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescope import queries as q
from salescope.plans import accounts, daily_summary, ingest, report, sale_history, warehouse
from salescope.sources.snapshots import PendingSnapshot, SnapshotStore
from salescope.sources.tables import RetailTables
from tests.helpers import same_rows, shuffles


@pytest.fixture()
def written(monkeypatch) -> dict[str, int]:
    """How often the rows of each stored table were moved between tasks to write it."""
    moves, write = {}, PendingSnapshot.write

    def counting(run, part, df):
        moves[part] = shuffles(df)
        return write(run, part, df)

    monkeypatch.setattr(PendingSnapshot, "write", counting)
    return moves


def test_first_sale_history_moves_rows_once_per_table(spark, sf001, written):
    q.sale_version_history(spark, sf001)
    assert written[sale_history.ROWS] == 1
    assert written[sale_history.HISTORY] == 2  # the rows, and the corrections to sum them up


def test_first_summary_moves_rows_once_to_store_them(spark, sf001, written):
    q.daily_sales_summary_refresh(spark, sf001)
    assert written[daily_summary.ROWS] == 1
    assert written[daily_summary.CHANGES] <= 3  # to meet the corrections, themselves moved once, and to lie by day


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_daily_summary_for_any_split_and_order(spark, request, scratch, folder, monkeypatch):
    base = request.getfixturevalue(folder)
    t = RetailTables(spark, base)
    rows, feed = t.transactions, t.corrections
    whole = q.daily_sales_summary_refresh(spark, base)
    assert whole.count() > 0

    none = rows.limit(0)
    daily_summary.refresh_daily_summary(spark, none, feed.where("correction_id % 2 = 0"), scratch)  # before any sale
    daily_summary.refresh_daily_summary(spark, rows.where("batch_id % 3 = 1"), feed.limit(0), scratch)
    monkeypatch.setattr(PendingSnapshot, "commit", lambda self: 1 / 0)  # stopped just before its commit
    with pytest.raises(ZeroDivisionError):
        daily_summary.refresh_daily_summary(spark, rows, feed, scratch)
    monkeypatch.undo()
    daily_summary.refresh_daily_summary(spark, rows.where("batch_id % 3 <> 1"), feed.limit(0), scratch)
    got = daily_summary.refresh_daily_summary(spark, none, feed, scratch)
    assert same_rows(got.select(*whole.columns), whole)

    store = SnapshotStore(spark, scratch)
    version = store.latest()[0]
    daily_summary.refresh_daily_summary(spark, rows, feed, scratch)
    assert store.latest()[0] == version


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_sale_history_for_any_split_and_order(spark, request, scratch, folder):
    t = RetailTables(spark, request.getfixturevalue(folder))
    rows, feed = t.transactions, t.corrections
    whole = sale_history.build_sale_history(rows, feed)
    none = rows.limit(0)
    sale_history.load_sale_history(spark, none, feed.where("correction_id % 2 = 0"), scratch)  # before any sale
    sale_history.load_sale_history(spark, rows.where("batch_id % 3 = 1"), feed.limit(0), scratch)
    sale_history.load_sale_history(spark, rows.where("batch_id % 3 <> 1"), feed.limit(0), scratch)
    got = sale_history.load_sale_history(spark, none, feed, scratch)
    assert same_rows(got, whole)

    version = SnapshotStore(spark, scratch).latest()[0]
    assert same_rows(sale_history.load_sale_history(spark, rows, feed, scratch), whole)
    assert SnapshotStore(spark, scratch).latest()[0] == version


def test_a_refresh_renews_only_days_with_changes(spark, sf001, scratch):
    t = RetailTables(spark, sf001)
    daily_summary.refresh_daily_summary(spark, t.transactions, t.corrections, scratch)
    sale = ingest.clean_sales(t.transactions).join(t.corrections, "transaction_id", "left_anti").orderBy("transaction_id").first()
    moved = t.transactions.where(F.col("transaction_id") == sale.transaction_id).limit(1).withColumns(
        {
            "transaction_time": F.lit("2024-02-29 12:00:00").cast("timestamp_ntz"),
            "ingested_at": F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"),
        }
    )
    got = daily_summary.refresh_daily_summary(spark, moved, t.corrections.limit(0), scratch)
    renewed = SnapshotStore(spark, scratch).read(daily_summary.SUMMARY).select("sale_date").distinct().collect()
    assert {str(r.sale_date) for r in renewed} == {str(sale.transaction_time.date()), "2024-02-29"}
    other = q.daily_sales_summary_refresh(spark, sf001)
    assert got.agg(F.sum("transactions")).first() == other.agg(F.sum("transactions")).first()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_star_keys_stay_and_name_their_members(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    t = RetailTables(spark, base)
    sales, history = ingest.clean_sales(t.transactions), q.customer_history(spark, base)
    early = history.where("customer_id % 2 = 0")
    warehouse.load_star(spark, sales, early, t.catalog.where("product_id % 3 = 0"), scratch)
    first_keys = warehouse.star_table(spark, scratch, warehouse.CUSTOMERS)
    fact = warehouse.load_star(spark, sales, history, t.catalog, scratch)

    customers = warehouse.star_table(spark, scratch, warehouse.CUSTOMERS)
    products = warehouse.star_table(spark, scratch, warehouse.PRODUCTS)
    days = warehouse.star_table(spark, scratch, warehouse.CALENDAR)
    names = ["customer_key", "customer_id", "version"]
    assert first_keys.select(names).subtract(customers.select(names)).isEmpty()
    for table, key, members in ((customers, "customer_key", history), (products, "product_key", t.catalog)):
        assert table.count() == table.select(key).distinct().count() == members.count() + 1
        assert table.agg(F.min(key)).first()[0] == warehouse.UNKNOWN and table.where(f"{key} = 0").isEmpty()
        assert fact.join(table, key, "left_anti").isEmpty()
    assert fact.join(days, "date_key", "left_anti").isEmpty()

    columns = ["transaction_id", "customer_id", "product_id", "quantity", "total_price"]
    assert same_rows(fact.select(columns), sales.select(columns))
    named = fact.join(customers.select("customer_key", F.col("customer_id").alias("c"), "version", "valid_from", "valid_to"), "customer_key")
    named = named.join(sales.select("transaction_id", "transaction_time"), "transaction_id")
    known = named.where(F.col("customer_key") != warehouse.UNKNOWN)
    assert known.where("c <> customer_id or version <> customer_version or transaction_time < valid_from or transaction_time >= valid_to").isEmpty()
    want = accounts.segment_revenue_point_in_time(sales, history.withColumn("segment", F.lit("known"))).where("segment = 'known'").first()
    assert known.count() == want.transactions

    version = SnapshotStore(spark, scratch).latest()[0]
    warehouse.load_star(spark, sales, history, t.catalog, scratch)
    assert SnapshotStore(spark, scratch).latest()[0] == version


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_full_run_equals_each_analysis(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    got = q.full_analysis_run(spark, base, scratch)
    sales = ingest.clean_sales(RetailTables(spark, base).transactions)
    for name, (analysis, key) in report.FULL_RUN.items():
        part = got.where(F.col("analysis") == name)
        assert same_rows(part, report.unpivoted(analysis(sales), name, key)), name
    keys = ["analysis", "member", "region", "measure"]
    assert got.count() == got.select(keys).distinct().count()
    years = got.where("analysis = 'annual_trend'").select("member").distinct().collect()
    assert {r.member for r in years} == {"2020", "2021", "2022", "2023", "2024"}
    stored = SnapshotStore(spark, scratch).read("sales")
    assert stored.count() == sales.count() and not stored.is_cached
