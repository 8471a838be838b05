"""How the revenue of a closed month was restated by what arrived later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import month_start
from salescope.functions.money import net_amount
from salescope.plans.corrections import FIELDS, correction_effects
from salescope.plans.ingest import ORDER_SQL, RAW_COLUMNS, failure_reason, version_order

CLOSED, FINAL = "closed", "final"
ROWS_PER_TASK = 250_000


def month_close_restatement(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Revenue per month as known when the month closed and as known now, with
    the sales that were added, removed and changed in between.

    A version of a sale was on the books from its arrival until the next version's.
    So one pass over the versions tells both which one counted when its own
    month closed and which one counts now; no table is rebuilt per month.
    Corrections apply up to the month's close, or all of them.

    Sales are dealt out by their id once, to as many tasks as their number asks
    for, and stay there until they are summed, so a task's memory does not grow
    with the table.
    """
    landed = raw.select(*RAW_COLUMNS).where(F.col("transaction_id").isNotNull())
    keyed = landed.repartition(landed.count() // ROWS_PER_TASK + 1, "transaction_id")
    # Worst version first, so that the next row is the one that replaced it.
    replaced = Window.partitionBy("transaction_id").orderBy(*version_order(preferred_first=False))
    # A repeated row is replaced by its copy the moment it arrives, so only the last copy counts.
    last = F.lead(F.lit(True)).over(replaced).isNull()
    versions = keyed.withColumns({"replaced_at": F.lead("ingested_at").over(replaced), "last": last}).where(failure_reason().isNull())
    start = month_start("transaction_time")
    versions = versions.withColumn("month_start", start).withColumn("close", F.add_months(start, 1).cast("timestamp_ntz"))
    now = F.col("last")
    then = (F.col("ingested_at") < F.col("close")) & (now | (F.col("replaced_at") >= F.col("close")))
    views = F.filter(F.array(F.when(then, F.lit(CLOSED)), F.when(now, F.lit(FINAL))), lambda v: v.isNotNull())
    books = versions.select("transaction_id", "month_start", "close", *FIELDS, F.explode(views).alias("view"))

    keys = books.select("transaction_id", "month_start", "close", "view")
    in_time = (F.col("view") == FINAL) | (F.col("corrected_at") < F.col("close"))
    effects = correction_effects(corrections.join(keys, "transaction_id").where(in_time), ("transaction_id", "month_start", "view"))
    # One row per sale, with the effects in each month and view, joins without moving the sales.
    listed = effects.groupBy("transaction_id").agg(F.collect_list(F.struct(*effects.columns[1:])).alias("effects"))
    effect = F.get(F.filter("effects", lambda e: (e["month_start"] == F.col("month_start")) & (e["view"] == F.col("view"))), F.lit(0))
    corrected = books.join(listed, "transaction_id", "left").withColumn("effect", effect)
    corrected = corrected.where(F.coalesce("effect._deleted", F.lit(0)) == 0)
    amount = net_amount(*[F.coalesce(f"effect._new_{field}", field) for field in FIELDS])

    sides = corrected.select("transaction_id", "month_start", "view", amount.alias("amount"))
    sales = sides.groupBy("transaction_id", "month_start").agg(
        *[F.max((F.col("view") == v).cast("int")).alias(f"in_{v}") for v in (CLOSED, FINAL)],
        *[F.max(F.when(F.col("view") == v, F.col("amount"))).alias(v) for v in (CLOSED, FINAL)],
    )
    added, removed = F.col("in_closed") == 0, F.col("in_final") == 0
    changed = ~added & ~removed & ~F.col(CLOSED).eqNullSafe(F.col(FINAL))
    zero = F.lit(0).cast("decimal(38,4)")
    old, new = F.coalesce(CLOSED, zero), F.coalesce(FINAL, zero)

    def total(value, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, value)), zero).cast("double")

    return sales.groupBy("month_start").agg(
        total(old).alias("close_revenue"),
        total(new).alias("final_revenue"),
        F.count(F.when(added, 1)).alias("added_sales"),
        total(new, added).alias("added_revenue"),
        F.count(F.when(removed, 1)).alias("removed_sales"),
        total(old, removed).alias("removed_revenue"),
        F.count(F.when(changed, 1)).alias("changed_sales"),
        total(new - old, changed).alias("changed_revenue"),
    )


# Equivalent SQL (DuckDB), checked by the tests: both facts built anew for every month.
MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH cutoffs AS (
    SELECT CAST(m AS DATE) AS month_start, m + INTERVAL 1 MONTH AS c, v AS view
    FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)
    CROSS JOIN (VALUES ('closed'), ('final')) views(v)
), kept AS (
    SELECT * FROM cutoffs JOIN retail_transactions ON transaction_id IS NOT NULL AND (view = 'final' OR ingested_at < c)
    QUALIFY row_number() OVER (PARTITION BY month_start, view, transaction_id ORDER BY {ORDER_SQL}) = 1
), good AS (
    SELECT * FROM kept WHERE date_trunc('month', transaction_time) = month_start AND coalesce(quantity > 0, true)
        AND coalesce(unit_price >= 0, true) AND coalesce(discount BETWEEN 0 AND 1, true)
), eff AS (
    SELECT g.month_start, g.view, transaction_id, bool_or(op = 'delete') AS deleted,
           arg_max(x.quantity, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND x.quantity IS NOT NULL) AS q,
           arg_max(x.unit_price, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND x.unit_price IS NOT NULL) AS p,
           arg_max(x.discount, (corrected_at, correction_id)) FILTER (WHERE op = 'update' AND x.discount IS NOT NULL) AS d
    FROM good g JOIN transaction_corrections x USING (transaction_id) WHERE view = 'final' OR corrected_at < c GROUP BY ALL
), fact AS (
    SELECT month_start, view, transaction_id,
           CAST(CAST(coalesce(q, quantity) AS DECIMAL(18,0)) * coalesce(p, unit_price)
                * (CAST(1 AS DECIMAL(3,2)) - coalesce(d, discount)) AS DECIMAL(38,4)) AS a
    FROM good LEFT JOIN eff USING (month_start, view, transaction_id) WHERE NOT coalesce(deleted, false)
), sides AS (
    SELECT month_start, o.transaction_id IS NULL AS added, n.transaction_id IS NULL AS removed,
           o.a IS DISTINCT FROM n.a AS differs, coalesce(o.a, 0) AS o, coalesce(n.a, 0) AS n
    FROM (SELECT * FROM fact WHERE view = 'closed') o FULL JOIN (SELECT * FROM fact WHERE view = 'final') n
         USING (month_start, transaction_id)
)
SELECT month_start, CAST(sum(o) AS DOUBLE) AS close_revenue, CAST(sum(n) AS DOUBLE) AS final_revenue,
       count(*) FILTER (WHERE added) AS added_sales, CAST(coalesce(sum(n) FILTER (WHERE added), 0) AS DOUBLE) AS added_revenue,
       count(*) FILTER (WHERE removed) AS removed_sales,
       CAST(coalesce(sum(o) FILTER (WHERE removed), 0) AS DOUBLE) AS removed_revenue,
       count(*) FILTER (WHERE NOT added AND NOT removed AND differs) AS changed_sales,
       CAST(coalesce(sum(n - o) FILTER (WHERE NOT added AND NOT removed AND differs), 0) AS DOUBLE) AS changed_revenue
FROM sides GROUP BY month_start"""
