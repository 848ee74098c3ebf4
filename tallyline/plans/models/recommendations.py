"""Product recommendations based on client view history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tallyline.functions.web import SITE_HOST, is_internal_referer, referring_page
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ordered import Ordered
from tallyline.operators.ranking import get_top_k_per_group
from tallyline.plans.clients.journeys import product_views
from tallyline.sources.tables import read_table

# Catch-all category containing every product. It is not a path, so it cannot collide with a listing page.
_ALL_CATEGORIES = "*"
# Candidate ranks are split into chunks of this size to spread clients with many views across partitions.
_RANKS_PER_ROW = 1000


def recommend(
    views: DataFrame,
    k: int = 10,
    listing_prefix: str = "/category/",
    site_host: str = SITE_HOST,
) -> DataFrame:
    """Return the ``k`` unseen products that each IP address in ``views`` is most likely to view.

    A product's category (``shelf``) is the listing page that referred the most viewers. The model assumes
    a client picks a category in proportion to the products they viewed in it, with a prior of one view
    across all products, and then picks a product by popularity.

    The best candidates in a category are therefore its most popular unseen products, which rank within
    its top ``k`` plus the number already viewed. Scoring only these gives the exact top ``k``.
    """
    referer = col("referer")
    page = referring_page(referer, site_host)
    listing = when(
        is_internal_referer(referer, site_host) & page.startswith(listing_prefix), page
    )
    interactions = checkpoint(
        views.groupBy("ip", "product").agg(F.min(listing).alias("listing"))
    )
    listing_sort_key = when(
        col("listing").isNotNull(), struct(-col("count"), "listing")
    )
    products = checkpoint(
        interactions.groupBy("product", "listing")
        .count()
        .groupBy("product")
        .agg(
            F.sum("count").alias("viewers"),
            F.min(listing_sort_key)["listing"].alias("shelf"),
        )
    )

    exploded_categories = explode(array_compact(array(lit(_ALL_CATEGORIES), "shelf")))
    ranked_products = Ordered.by(
        products.withColumn("shelf", exploded_categories),
        ["shelf"],
        [desc("viewers"), "product"],
    ).scan(running={"place": lit(1)}, overall={"shelf_viewers": col("viewers")})
    max_rank = col("viewed") + k
    client_categories = checkpoint(
        join_lookup_table(interactions, products, "product", count="viewers")
        .withColumn("shelf", exploded_categories)
        .groupBy("ip", "shelf")
        .agg(count("*").alias("viewed"))
        .withColumn("start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .repartition("ip", "shelf", "start")
    )
    ranks = sequence("start", least(col("start") + _RANKS_PER_ROW - 1, max_rank))
    candidates = client_categories.withColumn("place", explode(ranks))

    category_weight = when(
        col("shelf") != _ALL_CATEGORIES, col("viewed") / col("shelf_viewers")
    )
    score = col("viewers") * (
        coalesce(category_weight, lit(0.0)) + 1 / max(interactions.count(), 1)
    )
    unseen_candidates = (
        join_lookup_table(candidates, ranked_products.rows, ["shelf", "place"], "inner")
        .select("ip", "product", score.alias("score"))
        .unionByName(interactions.select("ip", "product"), allowMissingColumns=True)
        .groupBy("ip", "product")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("was_seen"),
        )
        .where(~col("was_seen"))
    )
    recommendations = get_top_k_per_group(
        unseen_candidates, ["ip"], [desc("score"), "product"], k
    )
    return recommendations.select("ip", "position", "product")


def product_recommendations(
    requests: DataFrame, holdout_days: int = 7, k: int = 10
) -> DataFrame:
    """Run :func:`recommend`, holding out the last ``holdout_days`` of views for evaluation."""
    views = product_views(requests)
    last_day = lit(views.agg(to_date(F.max("ts"))).first()[0]).cast("date")
    holdout_start = date_sub(last_day, holdout_days - 1).cast("timestamp_ntz")
    return recommend(views.where(col("ts") < holdout_start), k)


def query_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_recommendations(read_table(spark, data_dir, "requests"))
