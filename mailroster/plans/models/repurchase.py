"""Propensity model for repeat purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, log1p

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.times import local_time, add_months
from mailroster.operators.orders import (
    filter_account_purchases,
    aggregate_order_totals,
    total_spend,
)
from mailroster.operators.propensity import fit_propensity_model, with_score
from mailroster.sources.models import save_model
from mailroster.sources.tables import Shop, read_shop
from mailroster.sources.versioned import OutputFolder

HORIZON_MONTHS = 6

# Each feature is log1p of one of these aggregates over a customer's purchases, where ``age`` is
# the number of days since the purchase. The spend feature is computed separately.
_FEATURE_AGGREGATES = {
    "recency": "min(age)",
    "tenure": "max(age)",
    "frequency": "count(*)",
    "last_quarter": "count_if(age <= 91)",
    "last_year": "count_if(age <= 365)",
}
FEATURES = (*_FEATURE_AGGREGATES, "spend")


def get_holdout_start(config: SyncConfig) -> date:
    """Return the start of the last six full months before the run. Models are trained only on earlier data."""
    return add_months(config.run_date.replace(day=1), -HORIZON_MONTHS)


def build_buyer_features(shop: Shop, config: SyncConfig, cutoff: date) -> DataFrame:
    """Compute ``past_orders`` and the model features for each buyer from purchases before ``cutoff``."""
    past_purchases = filter_account_purchases(
        shop.orders, config.canceled_status
    ).filter(col("date_purchased") < local_time(cutoff))
    return (
        past_purchases.withColumn(
            "age", expr(f"datediff(DATE '{cutoff}', date(date_purchased))")
        )
        .join(aggregate_order_totals(shop.lines), "orders_id", "left")
        .groupBy("customers_id")
        .agg(
            expr("count(*) AS past_orders"),
            *(
                expr(f"log1p({agg_expr}) AS {name}")
                for name, agg_expr in _FEATURE_AGGREGATES.items()
            ),
            log1p(greatest(total_spend(), lit(0))).alias("spend"),
        )
    )


def repurchase_propensity(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each buyer's probability of ordering again within six months, along with the actual outcome.

    Buyers are scored as of the start of the six-month holdout period, so the scores can be evaluated. The
    model is trained on outcomes from the preceding six months and saved as ``repurchase_model``.
    """
    shop = read_shop(spark, data_dir)
    cutoff = get_holdout_start(config)
    model = fit_propensity_model(
        _build_labeled_examples(shop, config, add_months(cutoff, -HORIZON_MONTHS)),
        FEATURES,
        "repurchased",
    )
    save_model(OutputFolder(spark, out_dir), "repurchase_model", model)
    return with_score(_build_labeled_examples(shop, config, cutoff), model).select(
        "customers_id", "past_orders", "repurchased", "score"
    )


def _build_labeled_examples(shop: Shop, config: SyncConfig, cutoff: date) -> DataFrame:
    purchased_at = col("date_purchased")
    in_label_window = (purchased_at >= local_time(cutoff)) & (
        purchased_at < local_time(add_months(cutoff, HORIZON_MONTHS))
    )
    labels = filter_account_purchases(shop.orders, config.canceled_status).filter(
        in_label_window
    )
    labels = labels.selectExpr("customers_id", "true AS repurchased").distinct()
    return (
        build_buyer_features(shop, config, cutoff)
        .join(labels, "customers_id", "left")
        .fillna(False, "repurchased")
    )
