"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so five copies of one 60-item basket would produce 2^60 itemsets.
PrefixSpan supports a limit and finds the same itemsets when each basket is a single-element sequence.
"""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.sizing import spread
from dealhouse.session import materialize

# A projected database (the baskets sharing a frequent itemset) is mined in a single task only below this item count.
MAX_ITEMS_PER_TASK = 1_000_000


def frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_count: int, max_size: int
) -> DataFrame:
    """Return the sorted ``items`` and ``baskets`` count of each itemset found in at least ``min_count`` baskets.

    ``df`` has one row per basket and item. Infrequent items are dropped before grouping, which bounds
    basket size, and baskets left with a single item are not passed to PrefixSpan.
    """
    item_counts = df.groupBy(item_col).agg(F.count("*").alias("baskets"))
    frequent_items = materialize(item_counts.filter(F.col("baskets") >= min_count))
    singletons = frequent_items.select(F.array(item_col).alias("items"), "baskets")
    multi_item_baskets = materialize(
        spread(df.join(frequent_items, item_col, "semi"), basket_col)
        .groupBy(basket_col)
        .agg(F.collect_list(item_col).alias("items"))
        .filter(F.size("items") > 1)
        .select(F.array("items").alias("sequence"))
    )
    basket_count = multi_item_baskets.count()
    if basket_count < min_count:
        return singletons
    # PrefixSpan rounds fractional support up to a count; subtracting 0.5 guards against floating-point error.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / basket_count,
        maxPatternLength=max_size,
        maxLocalProjDBSize=MAX_ITEMS_PER_TASK,
    )
    itemsets = prefix_span.findFrequentSequentialPatterns(multi_item_baskets).select(
        F.sort_array(F.flatten("sequence")).alias("items"),
        F.col("freq").alias("baskets"),
    )
    return singletons.union(materialize(itemsets.filter(F.size("items") > 1)))
