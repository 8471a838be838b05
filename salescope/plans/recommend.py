"""Product recommendations from implicit purchase feedback (ALS).

Interactions are purchases per (customer, product), summed with partial
aggregation.  ALS needs integer ids, so customers and products get dense
indices from a distributed ranking (no label list on the driver).  Customers
and products are then scored in blocks: each task multiplies the factors of one
block of customers with those of one block of products, leaves out what each
customer has bought and passes on only the best ``k``.  So every customer gets an
exact top-k of unbought products, at the same cost however much they bought.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.lineage import cut_lineage
from salescope.operators.ranking import global_positions

USER_BLOCK = 8_192
ITEM_BLOCK = 32_768
SCORED_AT_ONCE = 256  # users, against a whole block of items
GROUP = 32  # items whose best score stands for them when the worse ones are left out


def purchase_interactions(sales: DataFrame) -> DataFrame:
    """Purchases per (customer, product); NULL customers are left out."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).cast("float").alias("strength"))
    )


def best_unbought(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of ``items`` (item, features) for each of ``users`` (user,
    features, bought), without those bought; of equal scores, the smaller item."""
    items = items.sort_by("item")
    ids = items["item"].to_numpy()
    factors = [t["features"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (users, items)]
    found = [pa.table({"user": pa.array([], pa.int32()), "item": pa.array([], pa.int32()), "score": pa.array([], pa.float32())})]
    for start in range(0, users.num_rows if len(ids) else 0, SCORED_AT_ONCE):
        some = users.slice(start, SCORED_AT_ONCE)
        scores = factors[0][start : start + SCORED_AT_ONCE] @ factors[1].T
        bought = some["bought"].combine_chunks()
        row, item = np.repeat(np.arange(len(bought)), bought.value_lengths().to_numpy()), bought.flatten().to_numpy()
        here = (item >= ids[0]) & (item <= ids[-1])
        scores[row[here], np.searchsorted(ids, item[here])] = -np.inf
        # The k-th best of the groups' maxima is a bound that at least k scores reach.
        groups = len(ids) // GROUP
        best = scores[:, : groups * GROUP].reshape(len(scores), GROUP, groups).max(axis=1)
        least = np.partition(best, -k, axis=1)[:, -k, None] if k <= groups else -np.inf
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
        score = scores[row, column]
        order = np.lexsort((column, -score, row))
        place = np.arange(len(row)) - np.searchsorted(row, row)  # rows come in ascending order, sorted or not
        chosen = order[place < k]
        found.append(pa.table({"user": some["user"].to_numpy()[row[chosen]], "item": ids[column[chosen]], "score": score[chosen]}))
    return pa.concat_tables(found)


def top_unbought(
    users: DataFrame, items: DataFrame, k: int, user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK
) -> DataFrame:
    """user, item, score and rank of the ``k`` best items that each user has not
    bought.  ``users`` (user, features, bought) and ``items`` (item, features) have
    ids counted from 0."""
    blocks = [
        (frame.agg(F.max(key)).first()[0] or 0) // size + 1
        for frame, key, size in ((users, "user", user_block), (items, "item", item_block))
    ]

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    pair = ["_users", "_items"]
    left = users.withColumn("_users", F.expr(f"cast(user div {user_block} as int)")).withColumn("_items", every(blocks[1]))
    right = items.withColumn("_items", F.expr(f"cast(item div {item_block} as int)")).withColumn("_users", every(blocks[0]))
    sides = [side.repartition(blocks[0] * blocks[1], *pair).groupBy(*pair) for side in (left, right)]
    best = sides[0].cogroup(sides[1]).applyInArrow(lambda u, i: best_unbought(u, i, k), "user int, item int, score float")
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def product_recommendations(
    sales: DataFrame, k: int = 10, rank: int = 16, max_iter: int = 10, seed: int = 42
) -> DataFrame:
    """Top ``k`` products each customer has not bought, by ALS score.
    Columns: customer_id, rank, product_id, score."""
    # Indexing users and items and training all read the interactions, so
    # they are computed once and checkpointed.
    interactions = cut_lineage(purchase_interactions(sales))
    users = global_positions(
        interactions.select("customer_id").distinct(), [F.col("customer_id").asc()], "_u"
    ).select("customer_id", (F.col("_u") - 1).cast("int").alias("user"))
    items = global_positions(
        interactions.select("product_id").distinct(), [F.col("product_id").asc()], "_i"
    ).select("product_id", (F.col("_i") - 1).cast("int").alias("item"))
    data = (
        interactions.join(users, "customer_id")
        .join(items, "product_id")
        .select("user", "item", "strength")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        als = ALS(
            userCol="user",
            itemCol="item",
            ratingCol="strength",
            implicitPrefs=True,
            rank=rank,
            maxIter=max_iter,
            regParam=0.1,
            alpha=10.0,
            seed=seed,
            coldStartStrategy="drop",
        )
        model = als.fit(data)
        bought = data.groupBy("user").agg(F.collect_list("item").alias("bought"))
        top = top_unbought(
            model.userFactors.withColumnRenamed("id", "user").join(bought, "user"),
            model.itemFactors.withColumnRenamed("id", "item"),
            k,
        )
        result = top.join(users, "user").join(items, "item").select(
            "customer_id", "rank", "product_id", F.col("score").cast("double").alias("score")
        )
        return result
    finally:
        data.unpersist()
