"""Find each product's top co-occurring products, using exact counts over only the pairs that share a basket.

Pairs are generated from each basket's product array and pre-aggregated before the shuffle, which reduces skew
from best-sellers. Large baskets are first split into blocks, and the block pairs are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, expr

from mailroster.operators.joins import lookup, filter_by_keys
from mailroster.operators.ordering import top_n_per_key
from mailroster.session import materialize, get_shuffle_partitions

_PRODUCTS_PER_BLOCK = 128


def top_cooccurring_products(
    basket_items: DataFrame, limit: int, min_support: int = 2
) -> DataFrame:
    """For each product, return up to ``limit`` others that share at least ``min_support`` baskets with it.

    ``basket_items`` must have distinct ``(basket, product)`` rows and is read more than once. The result has
    ``product``, ``other``, the co-occurrence count ``together``, its ``rank`` (ties go to the lower ``other``),
    and the basket count of each product: ``product_baskets`` and ``other_baskets``.
    """
    frequent_products = materialize(
        basket_items.groupBy("product").count().filter(f"count >= {min_support:d}")
    )
    pairs = _build_pair_tiles(
        filter_by_keys(basket_items, frequent_products.select("product"))
    )
    pairs = (
        pairs.selectExpr("explode(products) AS a", "others")
        .selectExpr("a", "explode(others) AS b")
        .filter("a < b")
    )
    pair_counts = (
        pairs.groupBy("a", "b")
        .agg(expr("count(*) AS together"))
        .filter(f"together >= {min_support:d}")
    )
    symmetric_pairs = pair_counts.selectExpr(
        "stack(2, a, b, b, a) AS (product, other)", "together"
    )
    top_pairs = top_n_per_key(
        symmetric_pairs, ["product"], [desc("together"), "other"], limit, "rank"
    )
    top_pairs = top_pairs.join(
        frequent_products.toDF("product", "product_baskets"), "product"
    )
    top_pairs = lookup(
        top_pairs, frequent_products.toDF("other", "other_baskets"), "other", "inner"
    )
    return top_pairs.select(
        "product", "rank", "other", "together", "product_baskets", "other_baskets"
    )


def _build_pair_tiles(basket_items: DataFrame) -> DataFrame:
    """Return bounded ``products`` and ``others`` arrays whose cross products cover each basket's ordered pairs once."""
    basket_sizes = basket_items.groupBy("basket").count().filter("count > 1")
    with_block_counts = lookup(
        basket_items,
        basket_sizes.selectExpr(
            "basket", f"ceil(count / {_PRODUCTS_PER_BLOCK}) AS blocks"
        ),
        "basket",
        "inner",
    )
    by_block = with_block_counts.groupBy(
        "basket", "blocks", expr("pmod(xxhash64(product), blocks) AS block")
    )
    blocks = materialize(by_block.agg(collect_list("product").alias("products")))

    tile_keys = ["basket", "row", "column"]
    replicated = blocks.filter("blocks > 1").selectExpr(
        "basket", "block", "explode(sequence(0, blocks - 1))", "products"
    )
    row_blocks, column_blocks = (
        side.repartition(get_shuffle_partitions(basket_items.sparkSession), *tile_keys)
        for side in (
            replicated.toDF(*tile_keys, "products"),
            replicated.toDF("basket", "column", "row", "others"),
        )
    )
    block_pairs = (
        row_blocks.hint("merge")
        .join(column_blocks, tile_keys)
        .select("products", "others")
    )
    return block_pairs.union(blocks.filter("blocks = 1").select("products", "products"))
