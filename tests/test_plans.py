"""Plan shape: built-in expressions only, pruned scans, and the dedup shuffle
shared rather than repeated."""

from __future__ import annotations

import re

from salescope import queries as q
from salescope.plans import restatement
from salescope.sources.tables import RetailTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_analyses(spark, sf001):
    for name in ("category_performance", "customer_rfm", "cohort_retention", "enriched_transactions", "sales_report"):
        plan = _plan(getattr(q, name)(spark, sf001))
        assert not re.search(r"EvalPython|InPandas|PythonUDF", plan), name


def test_catalog_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.product_performance(spark, sf001))
    assert "product_catalog.parquet" in plan
    assert "product_name" not in plan and "list_price" not in plan


def test_quality_report_reads_raw_once(spark, sf001):
    plan = _plan(q.transaction_quality_report(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_sales_report_is_one_scan(spark, sf001):
    plan = _plan(q.sales_report(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(q.late_arrival_summary(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*transaction_time", plan)


def test_views_are_queryable_by_sql(spark, sf001):
    from salescope.plans import report
    from salescope.sources.tables import RetailTables

    tables = RetailTables(spark, sf001)
    names = report.register_sales_views(spark, q.load_clean_sales(spark, sf001), tables)
    assert "sales" in names and "product_performance" in names and "category_performance" in names
    for name in names:
        spark.sql(f"SELECT * FROM {name} LIMIT 1").collect()
    via_sql = spark.sql("SELECT count(*) FROM sales").first()[0]
    assert via_sql == q.load_clean_sales(spark, sf001).count()


def test_restatement_deals_sales_to_tasks_by_their_number(spark, sf001, monkeypatch):
    """Repeated rows change nothing, and no step gathers the sales in fewer tasks."""
    tables = RetailTables(spark, sf001)
    expected = restatement.month_close_restatement(tables.transactions, tables.corrections).collect()
    monkeypatch.setattr(restatement, "ROWS_PER_TASK", 100)
    twice = tables.transactions.union(tables.transactions)
    dealt = restatement.month_close_restatement(twice, tables.corrections)
    tasks = twice.where("transaction_id IS NOT NULL").count() // 100 + 1
    assert set(re.findall(r"hashpartitioning\(transaction_id#\d+L, (?:.*, )?(\d+)\)", _plan(dealt))) == {str(tasks)}
    assert sorted(dealt.collect()) == sorted(expected)
