"""Propensity model for newsletter sign-up confirmation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from mailroster.config import CONFIRMED, DEMO, UNSUBSCRIBED, SyncConfig
from mailroster.functions.customers import is_guest
from mailroster.functions.text import is_blank
from mailroster.functions.times import local_time
from mailroster.operators.joins import lookup
from mailroster.operators.propensity import fit_propensity_model, with_score
from mailroster.operators.subscriptions import with_normalized_address
from mailroster.plans.models.repurchase import get_holdout_start
from mailroster.sources.models import save_model
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder

FEATURES = ("domain_odds", "domain_rarity", "guest", "nameless")

# Pseudo-count of addresses used to smooth each domain's confirmation rate toward the overall rate.
_PRIOR_WEIGHT = 5


def get_first_signups(subscriptions: DataFrame) -> DataFrame:
    """Return each address's attributes at its first dated subscription, and whether it was ever ``confirmed``."""
    is_name_blank = is_blank("customers_firstname") & is_blank("customers_lastname")
    signup = struct(
        "date_added",
        is_guest().cast("int").alias("guest"),
        is_name_blank.cast("int").alias("nameless"),
    )
    return (
        with_normalized_address(subscriptions)
        .filter("date_added IS NOT NULL")
        .groupBy("address")
        .agg(
            F.min(signup).alias("first"),
            expr(
                f"count_if(mail_status IN ({CONFIRMED}, {UNSUBSCRIBED})) > 0 AS confirmed"
            ),
        )
        .selectExpr(
            "address",
            "confirmed",
            "first.*",
            r"regexp_extract(address, r'@[^@]*\z', 0) AS domain",
        )
    )


def with_signup_features(
    signups: DataFrame, domain_stats: DataFrame, counted: bool = False
) -> DataFrame:
    """Add features derived from the confirmation statistics of each sign-up's email domain.

    Set ``counted`` if ``domain_stats`` includes these sign-ups. The features then use leave-one-out
    encoding to prevent target leakage.
    """
    overall_rate = domain_stats.selectExpr(
        "(zeroifnull(sum(successes)) + 1) / (zeroifnull(sum(tries)) + 2)"
    ).first()[0]
    enriched = lookup(signups, domain_stats, "domain").fillna(0, ["tries", "successes"])
    if counted:
        enriched = enriched.withColumns(
            {
                "tries": expr("tries - 1"),
                "successes": expr("successes - int(confirmed)"),
            }
        )
    prior_successes = _PRIOR_WEIGHT * overall_rate
    prior_failures = _PRIOR_WEIGHT * (1 - overall_rate)
    return enriched.selectExpr(
        "*",
        f"ln((successes + {prior_successes}D) / (tries - successes + {prior_failures}D)) AS domain_odds",
        "1 / sqrt(1 + tries) AS domain_rarity",
    )


def confirmation_propensity(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each recent sign-up's confirmation probability, to detect junk addresses and target reminders.

    The model is trained on earlier sign-ups only and saved as ``confirmation_model``. The per-domain
    statistics needed for scoring are written to the ``domain_records`` table.
    """
    out = OutputFolder(spark, out_dir)
    subscriptions = read_shop(spark, data_dir).subscriptions
    is_recent = col("date_added") >= local_time(get_holdout_start(config))
    train_signups = get_first_signups(subscriptions.filter(~is_recent))
    domain_stats = train_signups.groupBy("domain").agg(
        expr("count(*) AS tries"), expr("count_if(confirmed) AS successes")
    )
    domain_stats = out.table("domain_records").replace(domain_stats)
    model = fit_propensity_model(
        with_signup_features(train_signups, domain_stats, counted=True),
        FEATURES,
        "confirmed",
    )
    save_model(out, "confirmation_model", model)
    holdout_signups = with_signup_features(
        get_first_signups(subscriptions).filter(is_recent), domain_stats
    )
    return with_score(holdout_signups, model).select("address", "confirmed", "score")
