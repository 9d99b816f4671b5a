"""Product recommendations for the newsletter."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.times import local_time
from mailroster.operators.joins import lookup, filter_by_keys
from mailroster.operators.ordering import build_ordered_rows
from mailroster.operators.orders import filter_account_purchases, order_lines
from mailroster.operators.preferences import recommend_top_items
from mailroster.operators.subscriptions import get_subscribed_customers
from mailroster.plans.models.repurchase import get_holdout_start
from mailroster.session import materialize, get_shuffle_partitions
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder

_MIN_BLOCKS = 10
_RATINGS_PER_BLOCK = 2_000_000


def recommend_products(
    interactions: DataFrame, customers: DataFrame, slots: int, rank: int = 16
) -> DataFrame:
    """Rank unpurchased products for each of ``customers``, given distinct ``(customers_id, product)`` rows.

    Implicit-feedback ALS is trained on all purchases, with ``rank`` latent factors per customer and
    product. ``score`` is the predicted preference.
    """
    if filter_by_keys(interactions, customers).isEmpty():
        return interactions.selectExpr("*", "0D AS score", "0 AS slot").limit(0)
    users = _build_index(interactions, "customers_id", "user")
    items = _build_index(interactions, "product", "item").drop("count")
    indexed = lookup(
        lookup(interactions, users, "customers_id", "inner"), items, "product", "inner"
    )
    ratings = materialize(indexed.selectExpr("user", "item", "1F AS rating"))
    als = ALS(rank=rank, maxIter=8, regParam=0.1, alpha=5.0, implicitPrefs=True, seed=0)
    model = als.setNumBlocks(_get_num_blocks(ratings)).fit(ratings)

    user_factors = model.userFactors.toDF("user", "features")
    target_users = materialize(
        filter_by_keys(users, customers).join(user_factors, "user")
    )
    top_items = recommend_top_items(
        target_users,
        materialize(model.itemFactors.toDF("item", "features")),
        ratings,
        slots,
    )
    recommendations = top_items.join(users, "user")
    return lookup(recommendations, items, "item").selectExpr(
        "customers_id", "product", "double(rating) AS score", "slot"
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
    slots: int = 5,
) -> DataFrame:
    """Recommend new products to subscribers with a purchase history, training on all customers' purchases.

    The last six months are held out for evaluation. Writes the ``recommendations`` table.
    """
    shop = read_shop(spark, data_dir)
    purchases = filter_account_purchases(shop.orders, config.canceled_status)
    train_purchases = purchases.filter(
        col("date_purchased") < local_time(get_holdout_start(config))
    )
    interactions = (
        order_lines(train_purchases, shop.lines)
        .selectExpr("customers_id", "products_id AS product")
        .dropna()
        .distinct()
    )
    subscribers = get_subscribed_customers(shop.subscriptions).select("customers_id")
    recommendations = recommend_products(materialize(interactions), subscribers, slots)
    recommendations = recommendations.selectExpr(
        "customers_id", "slot", "product AS products_id", "score"
    )
    return (
        OutputFolder(spark, out_dir).table("recommendations").replace(recommendations)
    )


def _get_num_blocks(ratings: DataFrame) -> int:
    """Return the number of ALS blocks. All blocks exchange factors, so extra blocks only add shuffle overhead."""
    spark = ratings.sparkSession
    num_blocks = max(
        _MIN_BLOCKS,
        spark.sparkContext.defaultParallelism,
        ratings.count() // _RATINGS_PER_BLOCK,
    )
    return min(num_blocks, get_shuffle_partitions(spark))


def _build_index(interactions: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Return each distinct ``id_col`` value with its ``count`` and an index, since ALS only accepts 32-bit ids."""
    indexed = (
        build_ordered_rows(interactions.groupBy(id_col).count(), [], [id_col])
        .with_position(index_col)
        .rows()
    )
    return materialize(indexed.withColumn(index_col, col(index_col).cast("int")))
