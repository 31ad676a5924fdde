"""Market basket analysis: products that are frequently bought together."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    product,
    size,
    sort_array,
)

from tillhouse.operators.frames import empty_dataframe
from tillhouse.scratch import materialize

_SET_SCHEMA = "products array<string>, set_size int, order_count bigint, support double, lift double"


def frequent_product_sets(
    lines: DataFrame, support_denominator: int = 500, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more products, with their support and lift.

    A basket is the set of distinct products in an order. An itemset is frequent if its support is at least
    `1 / support_denominator` and it occurs in at least `min_baskets` baskets. Lift is its support divided by the
    support expected if its products were bought independently.

    Itemsets are mined with FP-growth, which avoids enumerating each basket's subsets. Infrequent products are pruned
    first, since they cannot be in a frequent itemset. At most `support_denominator` times the mean basket size
    remain, however large a single order is.
    """
    basket_items = materialize(
        lines.select("order_id", "product_name").distinct(), "basket-contents"
    )
    basket_count = basket_items.agg(count_distinct("order_id")).first()[0]
    threshold = max(min_baskets, -(-basket_count // support_denominator))
    frequent_products = materialize(
        basket_items.groupBy("product_name").count().filter(col("count") >= threshold),
        "products",
    )
    baskets = materialize(
        basket_items.join(frequent_products, "product_name", "left_semi")
        .groupBy("order_id")
        .agg(collect_list("product_name").alias("items"))
        .filter(size("items") > 1)
        .select("items"),
        "baskets",
    )
    candidate_count = baskets.count()
    if candidate_count < threshold:
        return empty_dataframe(lines.sparkSession, _SET_SCHEMA)

    # FP-growth rounds minSupport up to a whole basket count. Subtracting 0.5 makes that count exactly `threshold`.
    itemsets = (
        FPGrowth(minSupport=(threshold - 0.5) / candidate_count)
        .fit(baskets)
        .freqItemsets
    )
    support = col("order_count") / basket_count
    return (
        itemsets.filter(size("items") > 1)
        .select(sort_array("items").alias("products"), col("freq").alias("order_count"))
        .withColumn("product_name", explode("products"))
        .join(frequent_products, "product_name")
        .groupBy("products", size("products").alias("set_size"), "order_count")
        .agg(
            support.alias("support"),
            (support / product(col("count") / basket_count)).alias("lift"),
        )
    )
