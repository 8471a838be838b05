"""Predictive models on customer behaviour, trained with Spark MLlib.

Both models learn from the past of the same sales table: features are
computed as of a date, labels from what happened afterwards, and the fitted
model scores every customer as of the end of the sales period.  Features
come from per-(customer, day) rows, so the house account is one row per day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.banding import band
from salescope.operators.lineage import stored
from salescope.plans.customers import DEFAULT_TIER, NO_TIER, VALUE_TIERS, customer_days

TIER_FEATURES = (
    "log_revenue",
    "transactions",
    "active_days",
    "active_months",
    "days_since_last",
    "tier_rank",
    "loyalty",
    "tenure_days",
)


def _loyalty(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "customer_id",
        F.when(F.col("loyalty_member"), 1.0).when(~F.col("loyalty_member"), 0.0).otherwise(0.5).alias("loyalty"),
        "signup_time",
    )


def customer_year_features(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer and year with sales: behaviour that year and its tier."""
    days = customer_days(sales).withColumn("year", F.year("sale_date").cast("bigint"))
    per_year = days.groupBy("customer_id", "year").agg(
        F.sum("amount").alias("_amt"),
        F.sum("transactions").cast("double").alias("transactions"),
        F.count(F.lit(1)).cast("double").alias("active_days"),
        F.count_distinct(F.month("sale_date")).cast("double").alias("active_months"),
        F.max("sale_date").alias("_last"),
    )
    tier = band("_amt", VALUE_TIERS, DEFAULT_TIER)
    year_end = F.make_date(F.col("year").cast("int"), F.lit(12), F.lit(31))
    rank = F.when(tier == "VIP", 3.0).when(tier == "High", 2.0).when(tier == "Medium", 1.0).otherwise(0.0)
    feats = per_year.join(_loyalty(accounts), "customer_id", "left").select(
        "customer_id",
        "year",
        tier.alias("tier"),
        F.log1p(F.greatest(F.coalesce(F.col("_amt").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_revenue"),
        "transactions",
        "active_days",
        "active_months",
        F.datediff(year_end, F.col("_last")).cast("double").alias("days_since_last"),
        rank.alias("tier_rank"),
        F.coalesce(F.col("loyalty"), F.lit(0.5)).alias("loyalty"),
        F.coalesce(F.datediff(year_end, F.to_date("signup_time")), F.lit(0)).cast("double").alias("tenure_days"),
    )
    return feats


def tier_training_pairs(features: DataFrame) -> DataFrame:
    """(customer, year) rows labelled with the tier the next year ('None'
    without sales), for every year whose next year was observed."""
    years = features.select("year").distinct()
    observed_next = years.select((F.col("year") - 1).alias("year")).join(years, "year")
    nxt = features.select("customer_id", (F.col("year") - 1).alias("year"), F.col("tier").alias("next_tier"))
    labelled = features.join(F.broadcast(observed_next), "year").join(nxt, ["customer_id", "year"], "left")
    return labelled.withColumn("next_tier", F.coalesce("next_tier", F.lit(NO_TIER)))


def _tier_pipeline(seed: int) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="next_tier", outputCol="label", handleInvalid="keep"),
            VectorAssembler(inputCols=list(TIER_FEATURES), outputCol="features"),
            RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed, labelCol="label", featuresCol="features"),
        ]
    )


def _tier_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(rows)
    to_tier = IndexToString(inputCol="prediction", outputCol="predicted_tier", labels=labels)
    return to_tier.transform(scored).withColumn(
        "probability", F.array_max(vector_to_array(F.col("probability")))
    )


def next_year_tier_prediction(sales: DataFrame, accounts: DataFrame, seed: int = 42) -> DataFrame:
    """Predicted value tier next year for each customer who bought in the
    last observed year ('None' means predicted to buy nothing)."""
    features = customer_year_features(sales, accounts).persist()
    try:
        model = _tier_pipeline(seed).fit(tier_training_pairs(features))
    finally:
        features.unpersist()
    last = features.select(F.max("year")).scalar()
    current = features.where(F.col("year") == last)
    return _tier_predictions(model, current.withColumn("next_tier", F.lit(NO_TIER))).select(
        "customer_id",
        (F.col("year") + 1).alias("year"),
        F.col("tier").alias("current_tier"),
        "predicted_tier",
        "probability",
    )


def tier_holdout_accuracy(sales: DataFrame, accounts: DataFrame, seed: int = 42) -> tuple[float, float]:
    """Accuracy on the last observed year pair when trained on earlier pairs,
    and the accuracy of predicting 'same tier as this year'."""
    pairs = tier_training_pairs(customer_year_features(sales, accounts)).persist()
    last = pairs.select(F.max("year")).first()[0]
    model = _tier_pipeline(seed).fit(pairs.where(F.col("year") < last))
    test = _tier_predictions(model, pairs.where(F.col("year") == last))
    r = test.agg(
        F.avg((F.col("predicted_tier") == F.col("next_tier")).cast("double")).alias("acc"),
        F.avg((F.col("tier") == F.col("next_tier")).cast("double")).alias("same"),
    ).first()
    pairs.unpersist()
    return float(r.acc), float(r.same)


CHURN_FEATURES = ("log_recency", "log_frequency", "log_monetary", "log_tenure", "loyalty")


def behaviour_as_of(purchase_days: DataFrame, accounts: DataFrame, as_of: Column) -> DataFrame:
    """Per customer with a purchase on or before ``as_of``: RFM and tenure then.
    ``purchase_days`` are the sales' :func:`customer_days`."""
    per_customer = purchase_days.where(F.col("sale_date") <= as_of).groupBy("customer_id").agg(
        F.max("sale_date").alias("_last"),
        F.min("sale_date").alias("_first"),
        F.count(F.lit(1)).alias("_days"),
        F.sum("amount").alias("_amt"),
    )
    return per_customer.join(_loyalty(accounts), "customer_id", "left").select(
        "customer_id",
        F.datediff(as_of, F.col("_last")).cast("bigint").alias("recency_days"),
        F.col("_days").cast("bigint").alias("frequency"),
        F.col("_amt").cast("double").alias("monetary"),
        F.log1p(F.datediff(as_of, F.col("_last")).cast("double")).alias("log_recency"),
        F.log1p(F.col("_days").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.coalesce(F.col("_amt").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_monetary"),
        F.log1p(F.datediff(as_of, F.col("_first")).cast("double")).alias("log_tenure"),
        F.coalesce(F.col("loyalty"), F.lit(0.5)).alias("loyalty"),
    )


def churn_labels(purchase_days: DataFrame, accounts: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Behaviour as of ``as_of`` and label 1 when no purchase follows within ``days``."""
    feats = behaviour_as_of(purchase_days, accounts, as_of)
    after = (
        purchase_days.where((F.col("sale_date") > as_of) & (F.col("sale_date") <= F.date_add(as_of, days)))
        .select("customer_id")
        .distinct()
        .withColumn("_bought", F.lit(1))
    )
    return feats.join(after, "customer_id", "left").withColumn(
        "label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0)
    )


def _churn_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


def _reference_date(purchase_days: DataFrame) -> Column:
    return purchase_days.select(F.max("sale_date")).scalar()


def customer_churn_model(sales: DataFrame, accounts: DataFrame, days: int = 180) -> DataFrame:
    """Probability that each customer makes no purchase in the ``days`` after
    the end of the sales period.  Trained on the window that ends there:
    behaviour ``days`` earlier, labelled by what followed."""
    # Training reads its input several times, and the scores read it again.
    purchase_days = stored(customer_days(sales))
    ref = _reference_date(purchase_days)
    model = _churn_pipeline().fit(stored(churn_labels(purchase_days, accounts, F.date_sub(ref, days), days)))
    now = behaviour_as_of(purchase_days, accounts, ref)
    scored = model.transform(now)
    return scored.select(
        "customer_id",
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
        "recency_days",
        "frequency",
        "monetary",
    )


def churn_holdout_auc(sales: DataFrame, accounts: DataFrame, days: int = 180) -> float:
    """Area under the ROC curve when trained one window earlier and tested on
    the window that ends at the end of the sales period."""
    purchase_days = stored(customer_days(sales))
    ref = _reference_date(purchase_days)
    train = churn_labels(purchase_days, accounts, F.date_sub(ref, 2 * days), days)
    test = churn_labels(purchase_days, accounts, F.date_sub(ref, days), days)
    model = _churn_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


__all__ = [
    "customer_churn_model",
    "churn_holdout_auc",
    "next_year_tier_prediction",
    "tier_holdout_accuracy",
]
