"""Monthly customer features for training churn and tier models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import SALES_PERIOD_END, sale_date
from salescope.functions.money import net_amount
from salescope.plans.accounts import CUSTOMER_HISTORY_SCD2_SQL
from salescope.plans.ingest import ORDER_SQL, RAW_COLUMNS, failure_reason, version_order, with_clean_sales

FIRST_SNAPSHOT, LAST_SNAPSHOT = dt.date(2020, 2, 1), dt.date(2025, 1, 1)
WINDOW_DAYS = 180


def _month(time: Column) -> Column:
    """Months counted from year 0; a snapshot has the number of the month it opens."""
    return F.year(time) * 12 + F.month(time) - 1


def _days_later(time: Column, days: int) -> Column:
    return time + F.make_dt_interval(F.lit(days))


def customer_feature_snapshots(
    raw: DataFrame,
    history: DataFrame,
    first: dt.date = FIRST_SNAPSHOT,
    last: dt.date = LAST_SNAPSHOT,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Per month start and customer known by then: purchases so far and in the
    last ``days`` days, days since the latest one, the segment at that time,
    and whether the customer bought nothing in the ``days`` days that followed.

    Features use only rows that had arrived before the snapshot.  No fact is
    rebuilt per month: each version of a sale says from which snapshot to which
    it counted, which becomes a change at either end.  Changes are summed per
    customer and month first, so that even the busiest customer is a few rows,
    and then added up along the months.  ``churned`` is NULL where the days
    that follow go beyond the sales period.
    """
    low, high = (d.year * 12 + d.month - 1 for d in (first, last))
    zero = F.lit(0).cast("decimal(38,4)")
    replaced = Window.partitionBy("transaction_id").orderBy(*version_order(preferred_first=False))
    keyed = raw.select(*RAW_COLUMNS).where(F.col("transaction_id").isNotNull())
    good = keyed.withColumn("replaced_at", F.lead("ingested_at").over(replaced)).where(failure_reason().isNull())
    time = F.col("transaction_time")
    versions = good.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.coalesce(net_amount("quantity", "unit_price", "discount"), zero).alias("amount"),
        sale_date(time).alias("day"),
        F.greatest(_month(F.greatest(time, F.col("ingested_at"))) + 1, F.lit(low)).alias("begin"),
        F.least(F.coalesce(_month(F.col("replaced_at")), F.lit(high)), F.lit(high)).alias("end"),
        _month(_days_later(time, days)).alias("recent_end"),
        F.col("replaced_at").isNull().alias("kept"),
        F.greatest(_month(_days_later(time, -days)) + 1, F.lit(low)).alias("buys_from"),
        _month(time).alias("buys_to"),
    )

    def change(month: Column, condition: Column, sign: int = 0, recent: int = 0, buys: int = 0, day: Column | None = None) -> Column:
        """A change at a snapshot; ``day`` is the sale's, where it stays on the books."""
        return F.when(
            condition & (month <= high),
            F.struct(
                month.alias("month"),
                F.lit(sign).alias("sales"),
                (F.col("amount") * sign).cast("decimal(38,4)").alias("amount"),
                F.lit(recent).alias("recent_sales"),
                (F.col("amount") * recent).cast("decimal(38,4)").alias("recent_amount"),
                F.lit(buys).alias("buys"),
                (F.lit(None).cast("date") if day is None else day).alias("day"),
            ),
        )

    begin, end = F.col("begin"), F.col("end")
    recent_end = F.least("end", "recent_end")
    on_books, recent, kept = begin <= end, begin <= recent_end, F.col("kept")
    bought = kept & (F.col("buys_from") <= F.col("buys_to"))
    changes = F.array(
        change(begin, on_books, sign=1, day=F.when(kept, F.col("day"))),
        change(end + 1, on_books, sign=-1),
        change(begin, recent, recent=1),
        change(recent_end + 1, recent, recent=-1),
        change(F.col("buys_from"), bought, buys=1),
        change(F.col("buys_to") + 1, bought, buys=-1),
    )
    sums = ("sales", "amount", "recent_sales", "recent_amount", "buys")
    sold = versions.select("customer_id", F.inline(F.filter(changes, lambda c: c.isNotNull())))
    # A version that was replaced later gives its date to the snapshots that knew it, one by one.
    passing = versions.where(~kept & on_books).select("customer_id", F.explode(F.sequence(begin, end)).alias("month"), F.col("day").alias("passing_day"))
    starts = F.col("valid_from") - F.expr("INTERVAL 1 MICROSECOND")
    segments = history.select(
        "customer_id", F.greatest(_month(starts) + 1, F.lit(low)).alias("month"), F.struct("version", "segment").alias("held")
    ).where(F.col("month") <= high)

    events = sold.unionByName(passing, allowMissingColumns=True).unionByName(segments, allowMissingColumns=True)
    monthly = events.groupBy("customer_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums],
        *[F.max(c).alias(c) for c in ("day", "passing_day", "held")],
    )
    months = Window.partitionBy("customer_id").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = monthly.select(
        "customer_id",
        "month",
        "passing_day",
        *[F.sum(c).over(so_far).alias(c) for c in sums],
        *[F.max(c).over(so_far).alias(c) for c in ("day", "held")],
        F.coalesce(F.lead("month").over(months) - 1, F.lit(high)).alias("until"),
    ).where("sales > 0")
    filled = known.withColumn("at", F.explode(F.sequence("month", "until")))
    snapshot = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    latest = F.greatest("day", F.when(F.col("at") == F.col("month"), F.col("passing_day")))
    return filled.withColumn("snapshot_date", snapshot).select(
        "snapshot_date",
        "customer_id",
        F.col("held.segment").alias("segment"),
        F.col("sales").cast("bigint").alias("transactions"),
        F.col("amount").cast("double").alias("revenue"),
        F.col("recent_sales").cast("bigint").alias("recent_transactions"),
        F.col("recent_amount").cast("double").alias("recent_revenue"),
        F.datediff("snapshot_date", latest).cast("bigint").alias("days_since_last"),
        F.when(F.date_add("snapshot_date", days) <= F.lit(SALES_PERIOD_END.date()), F.col("buys") == 0).alias("churned"),
    )


# Equivalent SQL (DuckDB), checked by the tests: the fact built anew for every snapshot.
CUSTOMER_FEATURE_SNAPSHOTS_SQL = with_clean_sales(
    f""", history AS ({CUSTOMER_HISTORY_SCD2_SQL}),
cutoffs AS (SELECT unnest(generate_series(TIMESTAMP '2020-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS c),
known AS (
    SELECT * FROM cutoffs JOIN retail_transactions ON transaction_id IS NOT NULL AND ingested_at < c
    QUALIFY row_number() OVER (PARTITION BY c, transaction_id ORDER BY {ORDER_SQL}) = 1
), fact AS (
    SELECT c, customer_id, transaction_time AS t, transaction_time >= c - INTERVAL 180 DAY AS recent,
           CAST(CAST(quantity AS DECIMAL(18,0)) * unit_price * (CAST(1 AS DECIMAL(3,2)) - discount) AS DECIMAL(38,4)) AS a
    FROM known WHERE customer_id IS NOT NULL AND transaction_time >= TIMESTAMP '2020-01-01' AND transaction_time < c
        AND transaction_time < TIMESTAMP '2025-01-01' AND coalesce(quantity > 0, true)
        AND coalesce(unit_price >= 0, true) AND coalesce(discount BETWEEN 0 AND 1, true)
), features AS (
    SELECT c, customer_id, count(*) AS transactions, CAST(coalesce(sum(a), 0) AS DOUBLE) AS revenue,
           count(*) FILTER (WHERE recent) AS recent_transactions,
           CAST(coalesce(sum(a) FILTER (WHERE recent), 0) AS DOUBLE) AS recent_revenue,
           date_diff('day', CAST(max(t) AS DATE), CAST(c AS DATE)) AS days_since_last
    FROM fact GROUP BY c, customer_id
), buyers AS (
    SELECT DISTINCT c, customer_id FROM cutoffs JOIN clean_sales ON transaction_time >= c AND transaction_time < c + INTERVAL 180 DAY
)
SELECT CAST(f.c AS DATE) AS snapshot_date, f.customer_id, h.segment, transactions, revenue, recent_transactions, recent_revenue,
       days_since_last, CASE WHEN f.c + INTERVAL 180 DAY <= TIMESTAMP '2025-01-01' THEN b.customer_id IS NULL END AS churned
FROM features f LEFT JOIN buyers b ON b.c = f.c AND b.customer_id = f.customer_id
LEFT JOIN history h ON h.customer_id = f.customer_id AND h.valid_from <= f.c AND (h.valid_to IS NULL OR f.c < h.valid_to)"""
)
