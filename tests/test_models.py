"""Tests that evaluate models against simple baselines on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from mailroster.config import DEMO
from mailroster.operators.preferences import recommend_top_items
from mailroster.operators.propensity import with_score
from mailroster.plans.models.clusters import cluster_buyers
from mailroster.plans.models.confirmation import (
    confirmation_propensity,
    with_signup_features,
    get_first_signups,
)
from mailroster.plans.models.recommendations import product_recommendations
from mailroster.plans.models.repurchase import (
    build_buyer_features,
    repurchase_propensity,
)
from mailroster.sources.models import load_model
from mailroster.sources.tables import read_shop
from mailroster.sqltext import load_sql
from tests.messy_shop import generate_messy_tables
from tests.support import (
    create_df,
    get_sample_data_dir,
    fetch_sql_rows,
    collect_sorted,
    write_tables,
)

CUTOFF = datetime(2023, 5, 1)
PURCHASES_SQL = "FROM shop_orders WHERE customers_id <> 0 AND orders_status <> 8 AND date_purchased IS NOT NULL"


@pytest.fixture(scope="module")
def large():
    return get_sample_data_dir("sf0.1")


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_repurchase_model_beats_recency_and_constant_baselines(spark, large, out):
    ground_truth = fetch_sql_rows(
        large,
        f"""SELECT customers_id, count(*) FILTER (date_purchased < '{CUTOFF}') AS past,
                   bool_or(date_purchased >= '{CUTOFF}' AND date_purchased < '2023-11-01'),
                   max(date_purchased) FILTER (date_purchased < '{CUTOFF}')
            {PURCHASES_SQL} GROUP BY 1 HAVING past > 0""",
    )
    rows = collect_sorted(repurchase_propensity(spark, large, out_dir=out.path))
    assert [row[:3] for row in rows] == [truth[:3] for truth in ground_truth]
    labels = np.array([row[2] for row in rows])
    scores = np.array([row[3] for row in rows])
    assert area_under_curve(scores, labels) > area_under_curve(
        [truth[3] for truth in ground_truth], labels
    )
    assert np.mean((scores - labels) ** 2) < 0.9 * labels.var()

    features_df = build_buyer_features(read_shop(spark, large), DEMO, CUTOFF.date())
    rescored = collect_sorted(
        with_score(features_df, load_model(out, "repurchase_model")).select(
            "customers_id", "score"
        )
    )
    assert [score for _, score in rescored] == pytest.approx(scores)


def test_confirmation_model_beats_domain_rate_baseline(spark, large, out):
    ground_truth = fetch_sql_rows(
        large,
        f"""SELECT lower(trim(customers_email_address, ' ')) AS address, count(*) FILTER (mail_status IN (1, 2)) > 0,
                   count(*) FILTER (mail_status IN (1, 2) AND date_added < '{CUTOFF}') > 0, min(date_added) < '{CUTOFF}'
            FROM shop_newsletter_recipients WHERE address <> '' AND date_added IS NOT NULL GROUP BY 1""",
    )
    labels_by_domain = defaultdict(list)
    for address, _, confirmed_before_cutoff, signed_up_before_cutoff in ground_truth:
        if signed_up_before_cutoff:
            labels_by_domain[address.rpartition("@")[2]].append(confirmed_before_cutoff)
    overall_rate = np.mean(
        [label for labels in labels_by_domain.values() for label in labels]
    )
    domain_rates = {
        domain: np.mean(labels) for domain, labels in labels_by_domain.items()
    }

    rows = collect_sorted(confirmation_propensity(spark, large, out_dir=out.path))
    assert [row[:2] for row in rows] == [
        truth[:2] for truth in ground_truth if not truth[3]
    ]
    addresses, labels, scores = zip(*rows, strict=True)
    baseline_scores = [
        domain_rates.get(address.rpartition("@")[2], overall_rate)
        for address in addresses
    ]
    assert area_under_curve(scores, labels) > area_under_curve(baseline_scores, labels)

    features_df = with_signup_features(
        get_first_signups(read_shop(spark, large).subscriptions),
        out.table("domain_records").read(),
    )
    rescored = dict(
        collect_sorted(
            with_score(features_df, load_model(out, "confirmation_model")).select(
                "address", "score"
            )
        )
    )
    assert [rescored[address] for address in addresses] == pytest.approx(scores)


def bought(data_dir, comparison_op):
    rows = fetch_sql_rows(
        data_dir,
        f"""SELECT customers_id, list(products_id) FROM ({PURCHASES_SQL}) JOIN shop_orders_products USING (orders_id)
            WHERE products_id IS NOT NULL AND date_purchased {comparison_op} '{CUTOFF}' GROUP BY 1""",
    )
    return {customer: set(products) for customer, products in rows}


def get_validated_recommendations(spark, data_dir):
    purchased = bought(data_dir, "<")
    catalog = set().union(*purchased.values())
    recommendations = defaultdict(list)
    for customer, *recommendation in collect_sorted(
        product_recommendations(spark, data_dir)
    ):
        recommendations[customer].append(recommendation)
    subscribers = {
        row[0] for row in fetch_sql_rows(data_dir, load_sql("confirmed_subscribers"))
    }
    assert recommendations.keys() == {
        customer
        for customer in subscribers & purchased.keys()
        if purchased[customer] != catalog
    }
    for customer, ranked in recommendations.items():
        ranks, products, scores = map(list, zip(*ranked, strict=True))
        assert ranks == list(
            range(1, min(5, len(catalog) - len(purchased[customer])) + 1)
        )
        assert len(set(products) & catalog - purchased[customer]) == len(products)
        assert scores == sorted(scores, reverse=True)
    return {
        customer: {product for _, product, _ in ranked}
        for customer, ranked in recommendations.items()
    }


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, large):
    recommendations = get_validated_recommendations(spark, large)
    purchased = bought(large, "<")
    holdout = bought(large, ">=")
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    eval_customers = recommendations.keys() & holdout.keys()
    hits = sum(
        not holdout[customer].isdisjoint(recommendations[customer])
        for customer in eval_customers
    )
    baseline_hits = 0
    for customer in eval_customers:
        candidates = (
            product for product in best_sellers if product not in purchased[customer]
        )
        baseline_hits += not holdout[customer].isdisjoint(islice(candidates, 5))
    assert len(eval_customers) >= 1000 and hits > 1.1 * baseline_hits


def test_returns_fewer_recommendations_only_when_catalog_is_exhausted(spark, tmp_path):
    tables = generate_messy_tables(seed=1)
    order = {
        "orders_id": 900,
        "customers_id": 900,
        "date_purchased": datetime(2022, 1, 1),
        "orders_status": 3,
    }
    tables["shop_orders"].append(order)
    tables["shop_orders_products"] += [
        {"orders_id": 900, "products_id": product} for product in range(12)
    ]
    tables["shop_newsletter_recipients"].append({"customers_id": 900, "mail_status": 1})
    assert get_validated_recommendations(spark, write_tables(tmp_path, **tables))[
        900
    ] == {12, 13}


@pytest.mark.parametrize("block_size", [7, 1000])
def test_top_unpurchased_items_are_exact_for_any_history_size(spark, block_size):
    rng = np.random.default_rng(0)
    user_factors, item_factors = (
        rng.integers(-3, 4, (count, 4)).astype(float) for count in (6, 20)
    )
    purchased = [
        set(rng.permutation(20)[:count].tolist()) for count in (0, 1, 9, 15, 18, 20)
    ]
    top_items_df = recommend_top_items(
        create_df(
            spark, "user int, features array<float>", enumerate(user_factors.tolist())
        ),
        create_df(
            spark, "item int, features array<float>", enumerate(item_factors.tolist())
        ),
        create_df(
            spark,
            "user int, item int",
            [(user, item) for user, items in enumerate(purchased) for item in items],
        ),
        5,
        block_size,
    )
    expected = []
    for user, ratings in enumerate(user_factors @ item_factors.T):
        ranked = sorted(
            set(range(20)) - purchased[user], key=lambda item: (-ratings[item], item)
        )
        expected += [
            (user, rank, item, ratings[item]) for rank, item in enumerate(ranked[:5], 1)
        ]
    assert (
        collect_sorted(top_items_df.select("user", "slot", "item", "rating"))
        == expected
    )


def compute_best_kmeans_cost(points, num_clusters, restarts):
    """Return the lowest within-cluster sum of squares across random restarts of k-means."""
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(restarts):
        centroids = rng.choice(np.unique(points, axis=0), num_clusters, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def test_segmentation_cost_is_close_to_reference_kmeans(spark, sample, out):
    result_df = cluster_buyers(spark, sample, out_dir=out.path)
    rows = collect_sorted(result_df)
    assert [row[:4] for row in rows] == fetch_sql_rows(
        sample, load_sql("purchase_metrics")
    )
    points = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    points, segments = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row[4] for row in rows]
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.98
    )
    assert (
        (points - centroids[segments]) ** 2
    ).sum() <= 1.1 * compute_best_kmeans_cost(points, 5, restarts=30)

    predictions_df = load_model(out, "segment_model").transform(
        result_df.drop("segment")
    )
    assert collect_sorted(predictions_df.select(result_df.columns)) == rows


def test_near_identical_buyers_populate_all_segments(spark, tmp_path):
    orders = [
        {
            "orders_id": n,
            "customers_id": n,
            "date_purchased": CUTOFF,
            "orders_status": 3,
        }
        for n in range(1, 221)
    ]
    lines = [(n, 1, "Tea", Decimal(10_000 + n) / 100, 1) for n in range(1, 201)]
    result_df = cluster_buyers(
        spark, write_tables(tmp_path, shop_orders=orders, shop_orders_products=lines)
    )
    sizes = sorted(
        size for _, size in collect_sorted(result_df.groupBy("segment").count())
    )
    assert (
        len(sizes) == 5
        and sizes[0] == 20
        and sum(size**3 for size in sizes[1:]) <= 1.25 * 4 * 50**3
    )


def test_fewer_buyers_than_segments(spark, tmp_path):
    order = {
        "orders_id": 1,
        "customers_id": 1,
        "date_purchased": CUTOFF,
        "orders_status": 3,
    }
    assert collect_sorted(
        cluster_buyers(spark, write_tables(tmp_path, shop_orders=[order]))
    ) == [(1, 197, 1, 0, 0)]


@pytest.mark.parametrize(
    "job, table, status",
    [
        (repurchase_propensity, "shop_orders", 8),
        (product_recommendations, "shop_orders", 8),
        (confirmation_propensity, "shop_newsletter_recipients", 0),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_scores(
    spark, messy, tmp_path, job, table, status
):
    tables = generate_messy_tables(seed=1)
    tables[table] = [
        (*row[:-1], status) if row[-2] and row[-2] >= CUTOFF else row
        for row in tables[table]
    ]
    before, after = (
        collect_sorted(job(spark, data_dir))
        for data_dir in (messy, write_tables(tmp_path, **tables))
    )
    assert before and [row[0] for row in after] == [row[0] for row in before]
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])
