"""Product recommendations based on association rules and popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    arrays_zip,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnull,
    least,
    lit,
    rint,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from starloom.functions.amounts import total
from starloom.operators.frames import explode_sequence
from starloom.operators.gathering import repartition_by_keys
from starloom.operators.latest import top_per_key
from starloom.operators.lookup import lookup
from starloom.operators.numbering import number_rows
from starloom.reports.products import order_baskets
from starloom.session import run_concurrently
from starloom.sources.scratch import materialise, materialise_all

NUM_RECOMMENDATIONS = 10
MIN_RULE_ORDERS = 3
MIN_CONFIDENCE = 0.01
# Added to the antecedent's order count to reduce the confidence of rules with low support.
CONFIDENCE_DAMPING = 5
# Candidates are shuffled in packs of up to this size, with one integer array for each of these columns.
PACK_SIZE = 128
PACKED_COLUMNS = ("code", "buyers", "shared")


def recommend(
    history: DataFrame,
    offers: int = NUM_RECOMMENDATIONS,
    min_orders: int = MIN_RULE_ORDERS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the top-scoring products that each buyer in the purchase ``history`` has not yet bought.

    A product's score is the summed confidence of all rules from the buyer's products to it, plus its
    share of all purchases. If no rule applies, only popularity counts. So for a buyer with n products,
    scoring the rule consequents and the n + ``offers`` most popular products gives the exact top results.

    Args:
        min_orders: minimum support count for the rule "orders with A also contain B". With 1, every product
            pair in even the largest order becomes a rule.
        min_confidence: minimum fraction of the orders with A that also contain B. It limits the number of rules
            from a best seller, each of which is joined to all of its buyers. Use 0 to keep all rules.
    """
    history = materialise(
        history.select("customer_id", "sls_ord_num", "sls_prd_key").dropna()
    )
    purchased = materialise(
        history.select(
            "customer_id", col("sls_prd_key").alias("product_number")
        ).distinct()
    )
    rules, popularity = run_concurrently(
        history.sparkSession,
        [
            lambda: _mine_association_rules(history, min_orders, min_confidence),
            lambda: _rank_by_popularity(purchased),
        ],
    )
    confidence = col("shared") / (col("orders") + CONFIDENCE_DAMPING)
    # Round so that equal scores tie regardless of floating-point summation order.
    score = (
        rint((total(confidence) + F.max("buyers") / max(purchased.count(), 1)) * 1e12)
        / 1e12
    )
    scored = (
        _generate_candidates(purchased, materialise(rules), popularity, offers)
        .groupBy("customer_id", "code")
        .agg(score.alias("score"), F.max(isnull("buyers")).alias("owned"))
        .filter("NOT owned")
    )
    ranked = materialise(
        top_per_key(
            scored, ["customer_id"], [desc("score"), asc("code")], offers, "offer_rank"
        )
    )
    decoded = lookup(
        ranked, popularity.select("code", "product_number"), "code", few_matches=True
    )
    return decoded.select("customer_id", "offer_rank", "product_number", "score")


def _generate_candidates(
    purchased: DataFrame, rules: DataFrame, popularity: DataFrame, offers: int
) -> DataFrame:
    """Generate each buyer's candidates from rule consequents and popular products, partitioned by buyer.

    Candidates far outnumber purchases, so they are exploded only after the shuffle. Purchased products are
    included with null ``buyers``, which lets the scoring aggregation exclude them.
    """
    consequents = lookup(
        rules, popularity.drop("place"), "product_number", few_matches=True
    )
    numbered = consequents.withColumn(
        "place", row_number().over(Window.partitionBy("cause").orderBy("code"))
    )
    antecedents = popularity.select("product_number", "code", "buyers").toDF(
        "cause", "owned", "owners"
    )
    packed_rules, rank_limits = materialise_all(
        antecedents.join(
            _pack_into_arrays(numbered, "cause", "orders").drop("pack"), "cause", "left"
        ),
        purchased.groupBy("customer_id").agg((count("*") + offers).alias("depth")),
    )
    rule_candidates = lookup(
        purchased.toDF("customer_id", "cause"), packed_rules, "cause"
    ).drop("cause", "owners")
    (rule_row_count,) = packed_rules.agg(
        total((zeroifnull(array_size("code")) + 1).cast("long") * col("owners"))
    ).first()

    max_rank, popular_row_count = rank_limits.agg(
        zeroifnull(F.max("depth")), total("depth")
    ).first()
    popular_packs = materialise(
        _pack_into_arrays(
            popularity.filter(col("place") <= max_rank).withColumn("shared", lit(0))
        )
    )
    customer_packs = explode_sequence(
        rank_limits.withColumn("packs", ceil(col("depth") / PACK_SIZE)), "packs", "pack"
    )
    slice_length = least(
        col("depth") - (col("pack") - 1) * PACK_SIZE, lit(PACK_SIZE)
    ).cast("int")
    popular_candidates = lookup(
        customer_packs, popular_packs, "pack", few_matches=True
    ).select(
        "customer_id",
        *(F.slice(name, 1, slice_length).alias(name) for name in PACKED_COLUMNS),
    )

    repartitioned = repartition_by_keys(
        rule_candidates.unionByName(popular_candidates, allowMissingColumns=True),
        ["customer_id"],
        rule_row_count + popular_row_count,
    )
    # A product without rules has null arrays, and arrays_zip returns null if any input is null.
    arrays = {name: coalesce(name, array()) for name in PACKED_COLUMNS}
    arrays["code"] = array_append(arrays["code"], col("owned"))
    exploded = repartitioned.withColumns(arrays).select(
        "customer_id", "orders", inline(arrays_zip(*PACKED_COLUMNS))
    )
    return exploded.dropna(subset="code")


def _pack_into_arrays(ranked: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's ``PACKED_COLUMNS`` into arrays sorted by ``place``, in packs numbered from 1."""
    entries = sort_array(collect_list(struct("place", *PACKED_COLUMNS))).alias(
        "entries"
    )
    packs = ranked.groupBy(*keys, ceil(col("place") / PACK_SIZE).alias("pack")).agg(
        entries
    )
    return packs.select(
        *keys, "pack", *(col("entries")[name].alias(name) for name in PACKED_COLUMNS)
    )


def _mine_association_rules(
    history: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """Mine association rules from an antecedent (``cause``) to a consequent (``product_number``).

    ``orders`` counts the orders that contain the antecedent, and ``shared`` those that contain both products.
    """
    baskets = order_baskets(history)
    pairs = materialise(baskets.frequent_pairs(min_orders))
    directed_pairs = pairs.union(pairs.select("item_b", "item_a", "baskets")).toDF(
        "cause", "product_number", "shared"
    )
    confidence = col("shared") / (col("orders") + CONFIDENCE_DAMPING)
    with_counts = lookup(
        directed_pairs, baskets.items.toDF("cause", "orders"), "cause", few_matches=True
    )
    rules = with_counts.filter(confidence >= min_confidence)
    return rules.select("cause", "product_number", col("shared").cast("int"), "orders")


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    """Return each product's count of ``buyers``, its rank (``place``) and an integer ``code`` in product number order."""
    buyer_counts = purchased.groupBy("product_number").agg(
        count("*").cast("int").alias("buyers")
    )
    encoded = number_rows(buyer_counts, ["product_number"], "code").withColumn(
        "descending", -col("buyers")
    )
    ranked = number_rows(encoded, ["descending", "code"], "place")
    return ranked.select("product_number", col("code").cast("int"), "buyers", "place")
