"""Market basket analysis: products frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.sources.scratch import materialize

BASKET_FIELDS = ["transaction_id", "product_id"]
PAIR_KEYS = ["product_a", "product_b"]


def _generate_basket_pairs(items: DataFrame, block_products: int) -> DataFrame:
    """Generate product pairs per basket, processing large baskets by block pair to limit skew."""
    num_blocks = F.ceil(F.count("*") / block_products).alias("blocks")
    large_baskets = materialize(
        items.groupBy("transaction_id").agg(num_blocks).filter("blocks > 1"), "baskets"
    )
    block = F.col("block")
    other_block = F.col("other")
    product = F.col("product_id")
    return (
        items.join(large_baskets, "transaction_id", "left")
        .fillna(1, ["blocks"])
        .withColumn("block", F.pmod(F.xxhash64(product), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .groupBy("transaction_id", "low", "high")
        .agg(
            F.collect_list(F.when(block <= other_block, product)).alias("lows"),
            F.collect_list(F.when(block >= other_block, product)).alias("highs"),
        )
        .withColumn("a", F.explode("lows"))
        .withColumn("b", F.explode("highs"))
        .filter("low < high or a < b")
        .select(
            F.least("a", "b").alias("product_a"),
            F.greatest("a", "b").alias("product_b"),
        )
    )


def find_frequent_product_pairs(
    purchases: DataFrame, *, block_products: int = 512
) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets, with basket counts and `lift`.

    A basket is the set of distinct products in a transaction; rows missing either ID are skipped.
    Basket counts are reported for the pair and for each product. Lift is the ratio of observed
    co-occurrences to those expected if the products were bought independently.

    Every qualifying pair also occurs outside the largest basket, so that basket is excluded from
    pair generation and counted through a lookup. Products in only one basket are also pruned.
    """
    valid_purchases = purchases.filter("transaction_id != '' and product_id != ''")
    items = materialize(
        valid_purchases.select(BASKET_FIELDS).distinct(), "basket-items"
    )
    basket_sizes = items.groupBy("transaction_id").count()
    basket_count, largest_basket_id = basket_sizes.agg(
        F.count("*"), F.max_by("transaction_id", "count")
    ).first()
    in_largest_basket = F.col("transaction_id") == F.lit(largest_basket_id)
    product_stats = items.groupBy("product_id").agg(
        F.count("*").alias("baskets"), F.bool_or(in_largest_basket).alias("largest")
    )
    frequent_products = materialize(
        product_stats.filter("baskets > 1"), "basket-products"
    )

    candidate_items = items.filter(~in_largest_basket).join(
        frequent_products, "product_id", "left_semi"
    )
    pairs = (
        _generate_basket_pairs(candidate_items, block_products)
        .groupBy(PAIR_KEYS)
        .count()
    )
    for side in "ab":
        side_stats = frequent_products.toDF(
            f"product_{side}", f"baskets_{side}", f"largest_{side}"
        )
        pairs = pairs.join(side_stats, f"product_{side}")
    pair_count = F.col("count") + (F.col("largest_a") & F.col("largest_b")).cast("long")
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = pair_count.cast("double") * basket_count / lift_denominator
    return pairs.filter(pair_count > 1).select(
        *PAIR_KEYS,
        pair_count.alias("baskets"),
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )
