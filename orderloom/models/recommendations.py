"""Recommendations of items that a buyer hasn't purchased yet."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    signum,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.mining.baskets import get_basket_items
from orderloom.models import DEFAULT_CUTOFF
from orderloom.operators.ordered import number_rows
from orderloom.sources.frames import create_empty_df
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse

# Prior weight, in buyers, that smooths a cluster's item scores toward the global purchase rate.
PRIOR_BUYERS = 20

# Offsets added to the items-per-buyer and buyers-per-item counts when down-weighting heavy buyers and popular items.
DAMPING_ITEMS = 10
DAMPING_BUYERS = 50

FACTORS = [f"factor_{i}" for i in range(16)]
SUBSPACE_ITERATIONS = 2

RANKS_PER_BLOCK = 1000


def recommend_items(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    places: int = 10,
    tastes: int = 24,
) -> DataFrame:
    """Recommend the top `places` items not yet purchased as of `cutoff` to each buyer with an earlier purchase.

    Buyers are grouped into up to `tastes` clusters by purchase history. An item's `score` is the smoothed share of
    the cluster's buyers who purchased it. Items are ranked once per cluster, which avoids scoring each buyer
    against the whole catalog.
    """
    warehouse = open_warehouse(spark, data_dir)
    past_orders = warehouse.orders.filter(col("created_at") < cutoff)
    purchases = get_basket_items(warehouse.lines).join(past_orders, "order_id")
    user_items = materialize(purchases.select("user_id", "item_id").distinct())
    if user_items.isEmpty():
        return create_empty_df(
            spark,
            {
                "user_id": "bigint",
                "place": "int",
                "item_id": "bigint",
                "score": "double",
            },
        )

    items = materialize(user_items.groupBy("item_id").agg(F.count("*").alias("buyers")))
    buyers = materialize(_assign_buyer_clusters(user_items, items, tastes))
    rankings = _rank_items(user_items, items, buyers, places)

    position = row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    return (
        _get_candidate_ranks(buyers, places)
        .join(rankings, ["taste", "rank"])
        .join(user_items, ["user_id", "item_id"], "left_anti")
        .select("user_id", position.alias("place"), "item_id", "score")
        .filter(col("place") <= places)
    )


def _get_candidate_ranks(buyers: DataFrame, top_k: int) -> DataFrame:
    """Generate enough candidate ranks per buyer to leave `top_k` after excluding all their purchased items.

    Ranks are generated in blocks so that a buyer who purchased much of the catalog doesn't skew a single task.
    """
    max_rank = col("items_bought") + top_k
    block_start = col("first")
    blocks = buyers.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(RANKS_PER_BLOCK)))
    )
    blocks = blocks.repartition(
        buyers.sparkSession.sparkContext.defaultParallelism, "user_id", block_start
    )
    return blocks.withColumn(
        "rank",
        explode(
            sequence(block_start, least(block_start + RANKS_PER_BLOCK - 1, max_rank))
        ),
    )


def compute_buyer_factors(interactions: DataFrame) -> DataFrame:
    """Compute latent `FACTORS` per `user_id` from the top singular vectors of the (user_id, item_id, weight) matrix.

    Uses randomized subspace iteration, with each matrix multiplication expressed as a join and a grouped sum.
    IDs therefore need no indexing, and popular items are partially aggregated in every task that holds their rows.
    """

    def multiply(vectors: DataFrame, join_key: str, group_key: str) -> DataFrame:
        weighted_sums = (
            F.sum(col("weight") * col(name)).alias(name) for name in FACTORS
        )
        return materialize(
            interactions.join(vectors, join_key).groupBy(group_key).agg(*weighted_sums)
        )

    random_signs = (
        signum(xxhash64("item_id", lit(name))).alias(name) for name in FACTORS
    )
    item_factors = materialize(
        interactions.select("item_id").distinct().select("item_id", *random_signs)
    )
    for _ in range(SUBSPACE_ITERATIONS):
        item_factors = _orthonormalize(
            multiply(multiply(item_factors, "item_id", "user_id"), "user_id", "item_id")
        )
    return multiply(item_factors, "item_id", "user_id")


def _orthonormalize(vectors: DataFrame) -> DataFrame:
    """Orthonormalize the factor columns. Columns in excess of the matrix rank are set to 0."""
    by_factor = vectors.select(posexplode(array(*FACTORS)), *FACTORS).groupBy("pos")
    gram_rows = by_factor.agg(
        *(F.sum(col("col") * col(name)) for name in FACTORS)
    ).collect()
    eigenvalues, eigenvectors = np.linalg.eigh(np.array(sorted(gram_rows))[:, 1:])
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-9 * eigenvalues[-1], eigenvalues, np.inf)
    )
    exprs = (
        " + ".join(f"{coef}D * {name}" for coef, name in zip(coefs, FACTORS))
        for coefs in whitening.T.tolist()
    )
    return vectors.withColumns(dict(zip(FACTORS, map(expr, exprs))))


def _assign_buyer_clusters(
    user_items: DataFrame, items: DataFrame, num_clusters: int
) -> DataFrame:
    """Cluster buyers by L2-normalized latent factors. Return `items_bought` and the cluster ID (`taste`) per buyer."""
    buyers = materialize(
        user_items.groupBy("user_id").agg(F.count("*").alias("items_bought"))
    )
    weight = 1 / sqrt(
        (col("items_bought") + DAMPING_ITEMS) * (col("buyers") + DAMPING_BUYERS)
    )
    interactions = (
        user_items.join(buyers, "user_id")
        .join(items, "item_id")
        .select("user_id", "item_id", weight.alias("weight"))
    )
    factors = compute_buyer_factors(materialize(interactions)).select(
        "user_id", array_to_vector(array(*FACTORS)).alias("factors")
    )
    normalized = materialize(
        Normalizer(inputCol="factors", outputCol="features")
        .transform(factors)
        .drop("factors")
    )
    if normalized.select("features").distinct().count() > 1:
        clusters = (
            KMeans(k=num_clusters, seed=0, maxIter=15, predictionCol="taste")
            .fit(normalized)
            .transform(normalized)
        )
    else:
        clusters = normalized.withColumn("taste", lit(0))
    return buyers.join(clusters, "user_id").select("user_id", "items_bought", "taste")


def _rank_items(
    user_items: DataFrame, items: DataFrame, buyers: DataFrame, top_k: int
) -> DataFrame:
    """Compute the `score` and `rank` of candidate items within each cluster.

    Candidates include the items purchased in the cluster and the `top_k` most popular items not purchased in it.
    The global popularity rank of the latter is at most the cluster's distinct item count plus `top_k`.
    """
    cluster_items = materialize(
        user_items.join(buyers, "user_id")
        .groupBy("taste", "item_id")
        .agg(F.count("*").alias("fans"))
    )
    ranked_items = number_rows(items, [], [desc("buyers"), "item_id"], "popularity")
    # Safe to collect: two counts per cluster, and only a few dozen clusters.
    cluster_sizes, item_counts = (
        dict(df.groupBy("taste").count().collect()) for df in (buyers, cluster_items)
    )
    eligible_clusters = [
        when(col("popularity") <= count + top_k, cluster)
        for cluster, count in item_counts.items()
    ]
    fallback_items = ranked_items.select(
        explode(array_compact(array(*eligible_clusters))).alias("taste"), "item_id"
    )

    cluster_size = get(
        lit(
            [cluster_sizes.get(cluster, 0) for cluster in range(max(cluster_sizes) + 1)]
        ),
        "taste",
    )
    score = (
        zeroifnull("fans") + PRIOR_BUYERS * col("buyers") / sum(cluster_sizes.values())
    ) / (cluster_size + PRIOR_BUYERS)
    scored = cluster_items.join(
        fallback_items, ["taste", "item_id"], "full_outer"
    ).join(items, "item_id")
    scored = scored.select("taste", "item_id", score.alias("score"))
    return number_rows(scored, ["taste"], [desc("score"), "item_id"], "rank")
