"""How units sold respond to price."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TINY = 1e-9  # smaller results are rounding errors
LOG_PRICE, LOG_UNITS = -1, -2  # columns of the month equations beside those of the months


def _shared_months(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per category and pair of months, the products sold in both, each counted
    as one over its number of months."""
    for products in batches:
        for category, some in products.groupby("category", dropna=False):
            sizes = some["months"].map(len).to_numpy()
            months, column = np.unique(np.concatenate(some["months"].to_list()), return_inverse=True)
            sold = np.zeros((len(some), len(months)))
            sold[np.repeat(np.arange(len(some)), sizes), column] = np.repeat(sizes**-0.5, sizes)
            weights = sold.T @ sold
            a, b = np.nonzero(weights)
            name = None if pd.isna(category) else category
            yield pd.DataFrame({"category": pd.Series([name] * len(a), dtype=object), "month": months[a], "other": months[b], "value": -weights[a, b]})


def _month_effects(terms: pd.DataFrame) -> pd.DataFrame:
    """Solves one category's equations, a row and a column per month."""
    table = terms.pivot_table(index="month", columns="other", values="value", aggfunc="sum", fill_value=0.0)
    right = table[[LOG_PRICE, LOG_UNITS]].to_numpy()
    effects = np.linalg.lstsq(table[table.index].to_numpy(), right, rcond=1e-11)[0]
    return pd.DataFrame(
        {"category": terms["category"].iloc[0], "month": table.index, "price_effect": effects[:, 0], "units_effect": effects[:, 1]}
    )


def category_price_elasticity(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Percent change in units sold per percent change in price, per catalog
    category, with a standard error that allows for dependence within a product.

    Compares a product's months with each other, after taking out what a month
    did to all products of the category.  Product effects drop out as means per
    product.  Month effects solve a system with one equation per month, whose
    terms are summed in Spark, so only a table of months by months per
    category ever meets in one task.  Both results are NULL where prices never
    moved apart from those effects.
    """
    category = catalog.select("product_id", "category")
    priced = sales.where(F.col("total_price").isNotNull())
    month = (F.col("year") * 12 + F.col("month")).cast("int").alias("month")
    monthly = priced.groupBy("product_id", month).agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("amount"))
    units, amount = F.col("units").cast("double"), F.col("amount").cast("double")
    points = (
        monthly.where("amount > 0")
        .join(category, "product_id", "left")
        .select("category", "product_id", "month", F.log(amount / units).alias("price"), F.log(units).alias("units"))
    )

    product = Window.partitionBy("product_id")  # a row per month

    def centred(value):
        return value - F.avg(value).over(product)

    centred_points = points.select("category", "month", centred(F.col("price")).alias("price"), centred(F.col("units")).alias("units"))
    own = centred_points.groupBy("category", "month").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("price").alias("price"), F.sum("units").alias("units")
    )
    columns = [(F.col("month"), F.col("n")), (F.lit(LOG_PRICE), F.col("price")), (F.lit(LOG_UNITS), F.col("units"))]
    own = own.select("category", "month", F.inline(F.array(*[F.struct(o.alias("other"), v.alias("value")) for o, v in columns])))
    schema = "category string, month int, other int, value double"
    months = points.groupBy("category", "product_id").agg(F.collect_list("month").alias("months"))
    shared = months.select("category", "months").mapInPandas(_shared_months, schema)
    terms = own.unionByName(shared).groupBy("category", "month", "other").agg(F.sum("value").alias("value"))
    effects = terms.groupBy("category").applyInPandas(
        _month_effects, "category string, month int, price_effect double, units_effect double"
    )

    effects = effects.withColumnsRenamed({"category": "_category", "month": "_month"})
    matched = points.join(effects, F.col("category").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_month")))
    left = matched.select(
        "category",
        "product_id",
        centred(F.col("price") - F.col("price_effect")).alias("r"),
        centred(F.col("units") - F.col("units_effect")).alias("u"),
    ).withColumn("r", F.when(F.abs("r") < TINY, 0.0).otherwise(F.col("r")))
    per_product = left.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("r") * F.col("u")).alias("ru"), F.sum(F.col("r") * F.col("r")).alias("rr")
    )
    slope = per_product.groupBy(F.col("category").alias("_category")).agg(F.try_divide(F.sum("ru"), F.sum("rr")).alias("slope"))
    error = F.col("ru") - F.col("slope") * F.col("rr")
    fitted = per_product.join(slope, F.col("category").eqNullSafe(F.col("_category"))).groupBy("category", "slope")
    found = fitted.agg(F.sum("n").alias("product_months"), F.try_divide(F.sqrt(F.sum(error * error)), F.sum("rr")).alias("std_error"))

    def rounded(name):
        return F.when(F.abs(name) < TINY, 0.0).otherwise(F.col(name))

    return found.select("category", "product_months", rounded("slope").alias("elasticity"), rounded("std_error").alias("std_error"))
