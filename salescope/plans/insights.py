"""Analyses that explain sales and help to plan: stock levels, unusual days,
what drives a year's change, and what the loyalty scheme is worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import sale_date
from salescope.functions.text import CANONICAL_REGIONS, canonical_text
from salescope.operators.ranking import running_total
from salescope.plans.customers import customer_lifetime_value
from salescope.plans.ingest import canonical_sql, with_clean_sales

LEAD_WEEKS = 2
SERVICE_FACTOR = 1.645  # standard deviations that cover demand in 95% of lead times


def stock_reorder_levels(sales: DataFrame, catalog: DataFrame, lead_weeks: float = LEAD_WEEKS) -> DataFrame:
    """Reorder level and revenue class of every product sold and still in the
    catalog.

    Demand is taken per week from the product's first sale to the last sale of
    all, weeks without sales included: their zeros add nothing to the sums, so
    they are only counted.  Class A makes the first 80% of revenue, B the next 15%.
    """
    lines = sales.select(
        "product_id",
        sale_date("transaction_time").alias("day"),
        F.coalesce("quantity", F.lit(0)).alias("units"),
        F.coalesce("total_price", F.lit(0).cast("decimal(38,4)")).alias("amount"),
    )
    last = F.max("last_day").over(Window.partitionBy())
    weekly = lines.groupBy("product_id", F.trunc("day", "week").alias("week")).agg(
        F.sum("units").cast("decimal(19,0)").alias("units"), F.sum("amount").alias("amount"), F.max("day").alias("last_day")
    )
    per_product = weekly.groupBy("product_id").agg(
        F.min("week").alias("first_week"),
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("units")).alias("squares"),
        F.sum("amount").cast("decimal(38,4)").alias("revenue"),
        F.max("last_day").alias("last_day"),
    )
    end = per_product.select(F.max("last_day").alias("end"))  # one row
    weeks = (F.datediff(F.trunc("end", "week"), "first_week") / 7 + 1).cast("bigint")
    stocked = catalog.select("product_id", "discontinued_on")
    current = (
        per_product.join(F.broadcast(end))
        .join(stocked, "product_id")
        .where(F.col("discontinued_on").isNull() | (F.col("discontinued_on") > F.col("end")))
        .withColumn("weeks", weeks)
    )
    ranked = running_total(current, [F.col("revenue").desc(), F.col("product_id")], "revenue", "before", "total")
    mean = F.col("units").cast("double") / F.col("weeks")
    variance = F.col("weeks") * F.col("squares") - F.col("units") * F.col("units")
    sd = F.sqrt(variance.cast("double")) / F.col("weeks")
    share = F.when(F.col("before") * 100 < F.col("total") * 80, "A").when(F.col("before") * 100 < F.col("total") * 95, "B")
    return ranked.select(
        "product_id",
        "weeks",
        mean.alias("mean_units"),
        sd.alias("sd_units"),
        (lead_weeks * mean + SERVICE_FACTOR * sd * F.sqrt(F.lit(float(lead_weeks)))).alias("reorder_level"),
        share.otherwise("C").alias("abc_class"),
    )


HISTORY_WEEKS = 8
ALERT_SPREADS = 6


def _middle_sum(values: Column) -> Column:
    """Sum of the two middle ones of HISTORY_WEEKS values: twice their median."""
    ordered = F.array_sort(values)
    return F.get(ordered, HISTORY_WEEKS // 2 - 1) + F.get(ordered, HISTORY_WEEKS // 2)


def revenue_anomaly_alerts(sales: DataFrame) -> DataFrame:
    """Days on which a category's revenue in a region lay more than
    ALERT_SPREADS spreads off what it was on that weekday in the weeks before.

    Expected revenue is the median of those weeks, the spread the median
    distance from it.  Days without sales count with zero.  Doubled amounts
    keep the medians exact until they are returned.
    """
    daily = sales.groupBy("category", "region", sale_date("transaction_time").alias("sale_date")).agg(
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(28,4)").alias("revenue")
    )
    span = daily.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    days = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    cells = daily.select(F.col("category").alias("c"), F.col("region").alias("r")).distinct()
    same = F.col("category").eqNullSafe(F.col("c")) & F.col("region").eqNullSafe(F.col("r")) & (F.col("sale_date") == F.col("day"))
    grid = cells.join(F.broadcast(days)).join(daily, same, "left")  # every date of the sales period, once per cell
    revenue = F.coalesce("revenue", F.lit(0).cast("decimal(28,4)"))
    weeks_before = Window.partitionBy("c", "r", F.dayofweek("day")).orderBy("day").rowsBetween(-HISTORY_WEEKS, -1)
    judged = grid.withColumn("revenue", revenue).withColumn("history", F.collect_list("revenue").over(weeks_before))
    judged = judged.where(F.size("history") == HISTORY_WEEKS).withColumn("twice_expected", _middle_sum(F.col("history")))
    distances = F.transform("history", lambda h: F.abs(2 * h - F.col("twice_expected")))
    judged = judged.withColumn("four_spreads", _middle_sum(distances))
    off = 2 * F.col("revenue") - F.col("twice_expected")
    alert = (F.col("four_spreads") > 0) & (2 * F.abs(off) > ALERT_SPREADS * F.col("four_spreads"))
    return judged.where(alert).select(
        F.col("day").alias("sale_date"),
        F.col("c").alias("category"),
        F.col("r").alias("region"),
        F.col("revenue").cast("double").alias("revenue"),
        (F.col("twice_expected").cast("double") / 2).alias("expected"),
        (F.col("four_spreads").cast("double") / 4).alias("spread"),
        F.when(off > 0, "high").otherwise("low").alias("direction"),
    )


def revenue_change_drivers(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each year's revenue change per category, split into products that are
    new, products that were dropped, volume and price.  The four add up to it."""
    priced = sales.where(F.col("total_price").isNotNull())
    yearly = priced.groupBy("product_id", "year").agg(
        F.sum("total_price").cast("double").alias("revenue"), F.sum("quantity").cast("double").alias("units")
    )
    prior = yearly.select("product_id", (F.col("year") + 1).alias("year"), F.col("revenue").alias("old"), F.col("units").alias("old_units"))
    years = yearly.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year")  # a row per year
    both = yearly.join(prior, ["product_id", "year"], "full").join(F.broadcast(compared), "year")

    new, dropped = F.col("old").isNull(), F.col("revenue").isNull()
    old_price, price = F.col("old") / F.col("old_units"), F.col("revenue") / F.col("units")
    effects = {
        "prior_revenue": F.col("old"),
        "revenue": F.col("revenue"),
        "new_products": F.when(new, F.col("revenue")),
        "dropped_products": F.when(dropped, -F.col("old")),
        "volume_effect": (F.col("units") - F.col("old_units")) * old_price,
        "price_effect": (price - old_price) * F.col("units"),
    }
    named = both.join(catalog.select("product_id", "category"), "product_id", "left")
    return named.groupBy("year", "category").agg(
        *[F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()]
    )


def loyalty_spend_uplift(accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """What members of the loyalty scheme spend beyond like customers outside
    it, per segment, with a standard error.

    Like customers share segment, home region and signup year.  A group counts
    with two members and two others at least, and weighs by its members.
    """
    spend = customer_lifetime_value(sales).select("customer_id", F.col("lifetime_value").alias("spend"))
    known = accounts.where(F.col("loyalty_member").isNotNull()).join(spend, "customer_id", "left")
    value = F.coalesce("spend", F.lit(0.0))
    member = F.col("loyalty_member")

    def of(condition: Column, name: str) -> list[Column]:
        v = F.when(condition, value)
        return [F.count(v).alias(f"n_{name}"), F.avg(v).alias(f"mean_{name}"), F.var_samp(v).alias(f"var_{name}")]

    region = canonical_text("home_region", CANONICAL_REGIONS).alias("region")
    groups = known.groupBy("segment", region, F.year("signup_time").alias("year")).agg(*of(member, "in"), *of(~member, "out"))
    groups = groups.where("n_in >= 2 and n_out >= 2")
    error = F.col("n_in") * F.col("n_in") * (F.col("var_in") / F.col("n_in") + F.col("var_out") / F.col("n_out"))
    totals = groups.groupBy("segment").agg(
        F.sum("n_in").alias("members"),
        F.sum("n_out").alias("non_members"),
        F.sum(F.col("mean_in") * F.col("n_in")).alias("_spent"),
        F.sum(F.col("mean_out") * F.col("n_in")).alias("_matched"),
        F.sum(error).alias("_error"),
    )
    member_spend, matched_spend = F.col("_spent") / F.col("members"), F.col("_matched") / F.col("members")
    return totals.select(
        "segment",
        "members",
        "non_members",
        member_spend.alias("member_spend"),
        matched_spend.alias("matched_spend"),
        (member_spend - matched_spend).alias("uplift"),
        (F.sqrt("_error") / F.col("members")).alias("std_error"),
    )


# Equivalent SQL (DuckDB), checked by the tests.
STOCK_REORDER_LEVELS_SQL = with_clean_sales(
    """, lines AS (
    SELECT product_id, CAST(transaction_time AS DATE) AS d, coalesce(quantity, 0) AS u, coalesce(total_price, 0) AS amount
    FROM clean_sales
), stocked AS (
    SELECT product_id FROM product_catalog
    WHERE discontinued_on IS NULL OR discontinued_on > (SELECT max(d) FROM lines)
), weeks AS (
    SELECT product_id, unnest(generate_series(date_trunc('week', min(d)), date_trunc('week', (SELECT max(d) FROM lines)), INTERVAL 7 DAY)) AS w
    FROM lines WHERE product_id IN (SELECT product_id FROM stocked) GROUP BY product_id
), demand AS (
    SELECT k.product_id, k.w, coalesce(sum(l.u), 0) AS u
    FROM weeks k LEFT JOIN lines l ON l.product_id = k.product_id AND date_trunc('week', l.d) = k.w GROUP BY ALL
), levels AS (
    SELECT product_id, count(*) AS weeks, avg(u) AS mean_units, stddev_pop(u) AS sd_units FROM demand GROUP BY product_id
), money AS (
    SELECT product_id, sum(amount) AS revenue FROM lines WHERE product_id IN (SELECT product_id FROM stocked) GROUP BY product_id
), ranked AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) - revenue AS before,
           sum(revenue) OVER () AS total FROM money
)
SELECT product_id, weeks, mean_units, sd_units, 2 * mean_units + 1.645 * sd_units * sqrt(2) AS reorder_level,
       CASE WHEN before < 0.80 * total THEN 'A' WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM levels JOIN ranked USING (product_id)"""
)

REVENUE_ANOMALY_ALERTS_SQL = with_clean_sales(
    """, daily AS (
    SELECT category, region, CAST(transaction_time AS DATE) AS d, coalesce(sum(total_price), 0) AS revenue
    FROM clean_sales GROUP BY ALL
), grid AS (
    SELECT c.category, c.region, CAST(days.d AS DATE) AS d, CAST(coalesce(x.revenue, 0) AS DECIMAL(28,6)) AS revenue
    FROM (SELECT DISTINCT category, region FROM daily) c
    CROSS JOIN (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM daily) days
    LEFT JOIN daily x ON x.category IS NOT DISTINCT FROM c.category AND x.region IS NOT DISTINCT FROM c.region AND x.d = days.d
), pairs AS (
    SELECT g.category, g.region, g.d, g.revenue, h.revenue AS old
    FROM grid g JOIN grid h ON h.category IS NOT DISTINCT FROM g.category AND h.region IS NOT DISTINCT FROM g.region
         AND g.d - h.d IN (7, 14, 21, 28, 35, 42, 49, 56)
), medians AS (
    SELECT *, median(old) OVER (PARTITION BY category, region, d) AS expected,
           count(*) OVER (PARTITION BY category, region, d) AS n FROM pairs
), tested AS (
    SELECT d AS sale_date, category, region, CAST(any_value(revenue) AS DOUBLE) AS revenue,
           CAST(any_value(expected) AS DOUBLE) AS expected, CAST(median(abs(old - expected)) AS DOUBLE) AS spread
    FROM medians WHERE n = 8 GROUP BY ALL
)
SELECT *, CASE WHEN revenue > expected THEN 'high' ELSE 'low' END AS direction
FROM tested WHERE spread > 0 AND abs(revenue - expected) > 6 * spread"""
)

REVENUE_CHANGE_DRIVERS_SQL = with_clean_sales(
    """, yearly AS (
    SELECT product_id, year, CAST(sum(total_price) AS DOUBLE) AS r, CAST(sum(quantity) AS DOUBLE) AS u
    FROM clean_sales WHERE total_price IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT DISTINCT a.year FROM yearly a JOIN yearly b ON b.year = a.year - 1
), both_years AS (
    SELECT y.year, p.product_id, a.r, a.u, b.r AS r0, b.u AS u0
    FROM compared y CROSS JOIN (SELECT DISTINCT product_id FROM yearly) p
    LEFT JOIN yearly a ON a.year = y.year AND a.product_id = p.product_id
    LEFT JOIN yearly b ON b.year = y.year - 1 AND b.product_id = p.product_id
    WHERE a.r IS NOT NULL OR b.r IS NOT NULL
)
SELECT year, category, coalesce(sum(r0), 0) AS prior_revenue, coalesce(sum(r), 0) AS revenue,
       coalesce(sum(r) FILTER (WHERE r0 IS NULL), 0) AS new_products,
       coalesce(sum(-r0) FILTER (WHERE r IS NULL), 0) AS dropped_products,
       coalesce(sum((u - u0) * r0 / u0), 0) AS volume_effect, coalesce(sum((r / u - r0 / u0) * u), 0) AS price_effect
FROM both_years LEFT JOIN product_catalog USING (product_id) GROUP BY year, category"""
)

LOYALTY_SPEND_UPLIFT_SQL = with_clean_sales(
    f""", spend AS (
    SELECT customer_id, CAST(sum(total_price) AS DOUBLE) AS s FROM clean_sales GROUP BY customer_id
), people AS (
    SELECT segment, {canonical_sql('home_region', CANONICAL_REGIONS)} AS area, year(signup_time) AS y, loyalty_member AS m,
           coalesce(s, 0) AS s
    FROM customer_accounts LEFT JOIN spend USING (customer_id) WHERE loyalty_member IS NOT NULL
), matched AS (
    SELECT segment, count(*) FILTER (WHERE m) AS n1, count(*) FILTER (WHERE NOT m) AS n0, sum(s) FILTER (WHERE m) AS total,
           avg(s) FILTER (WHERE NOT m) AS a0, var_samp(s) FILTER (WHERE m) AS v1, var_samp(s) FILTER (WHERE NOT m) AS v0
    FROM people GROUP BY segment, area, y HAVING n1 >= 2 AND n0 >= 2
)
SELECT segment, CAST(sum(n1) AS BIGINT) AS members, CAST(sum(n0) AS BIGINT) AS non_members,
       sum(total) / sum(n1) AS member_spend, sum(n1 * a0) / sum(n1) AS matched_spend,
       sum(total) / sum(n1) - sum(n1 * a0) / sum(n1) AS uplift, sqrt(sum(n1 * n1 * (v1 / n1 + v0 / n0))) / sum(n1) AS std_error
FROM matched GROUP BY segment"""
)
