"""Supervised and unsupervised bot detection based on client behaviour."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    max_by,
    struct,
    try_divide,
    when,
)

from tallyline.functions.text import is_missing_field
from tallyline.functions.web import (
    RESOURCE_PREFIXES,
    classify_user_agent,
    is_internal_referer,
    starts_with_any,
    url_path,
)
from tallyline.operators.lineage import checkpoint
from tallyline.operators.quantiles import mean_rank, add_rank_ranges
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import scratch_path

logger = logging.getLogger(__name__)

# Each feature is the share of an IP address's requests that match a condition.
SHARE_FEATURES = (
    "resources",
    "no_referer",
    "internal_referer",
    "missing",
    "refused",
    "posts",
    "logins",
    "crawler_agent",
    "tool_agent",
    "night",
)
# One in this many labels is held out from training for evaluation.
HOLDOUT_MODULUS = 5

_MODEL_NAME = "bot_model"
_SHARE_BINS = 5


def client_features(requests: DataFrame) -> DataFrame:
    """Compute the request count, active hours and :data:`SHARE_FEATURES` for each IP address.

    All features derive from sums or bit masks, so one aggregation suffices regardless of request volume.
    """
    url = col("url")
    referer = col("referer")
    status = col("status")
    agent_type = col("kind")
    hour = F.hour("ts")
    conditions = {
        "resources": starts_with_any(url, RESOURCE_PREFIXES),
        "no_referer": is_missing_field(referer),
        "internal_referer": is_internal_referer(referer),
        "missing": status == 404,
        "refused": status.isin(400, 401, 403, 405, 429),
        "posts": col("method") == "POST",
        "logins": url_path(url) == "/login",
        "crawler_agent": agent_type == "crawler",
        "tool_agent": agent_type.isin("none", "other"),
        "night": hour < 6,
    }
    active_hours_mask = bit_or(call_function("shiftleft", lit(1), hour))
    return (
        requests.where(col("ip").isNotNull())
        .withColumn("kind", classify_user_agent(col("user_agent")))
        .groupBy("ip")
        .agg(
            count("*").alias("requests"),
            coalesce(bit_count(active_hours_mask), lit(0)).alias("active_hours"),
            *(
                (count_if(conditions[name]) / count("*")).alias(name)
                for name in SHARE_FEATURES
            ),
        )
    )


def _add_model_inputs(features: DataFrame) -> DataFrame:
    """Add share features weighted by request count, so that a single 404 does not look like a scanner."""
    evidence = col("requests") / (col("requests") + 5)
    weighted_shares = {
        f"{name}_weighted": col(name) * evidence for name in SHARE_FEATURES
    }
    return features.withColumns(
        weighted_shares | {"volume": log1p("requests"), "evidence": evidence}
    )


_INPUT_COLUMNS = [
    "volume",
    "evidence",
    "active_hours",
    *SHARE_FEATURES,
    *(f"{name}_weighted" for name in SHARE_FEATURES),
]


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label for each IP address, assigned to the ``train`` or ``test`` split."""
    split = when(F.max("label_id") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    return (
        labels.where(col("is_bot").isNotNull())
        .groupBy("ip")
        .agg(max_by("is_bot", "label_id").alias("is_bot"), split.alias("split"))
    )


def train_bot_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to :func:`client_features` rows labelled with ``is_bot``."""
    train_df = _add_model_inputs(examples).select(
        *_INPUT_COLUMNS, col("is_bot").cast("double").alias("label")
    )
    # One all-zero example per class acts as a weak prior, which keeps the fit well defined when
    # a class has no labels yet.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0)] * len(_INPUT_COLUMNS), "id"
    )
    classifier = LogisticRegression(regParam=0.01, tol=1e-4)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=_INPUT_COLUMNS, outputCol="features"),
            classifier,
        ]
    )
    return pipeline.fit(train_df.union(prior_df))


def score_clients(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``bot_score``, the predicted probability that the IP address is a bot."""
    score = vector_to_array("probability")[1].alias("bot_score")
    return model.transform(_add_model_inputs(features)).select(*features.columns, score)


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC, counting ties as half, or None if either class is absent."""
    histogram = scored.groupBy("bot_score").agg(
        count("*").alias("clients"), count_if("is_bot").alias("bots")
    )
    positives = F.sum("bots").cast("double")
    negatives = F.sum(col("clients") - col("bots"))
    u_statistic = F.sum(mean_rank() * col("bots")) - positives * (positives + 1) / 2
    ranked = add_rank_ranges(histogram, [], "bot_score", "clients")
    return ranked.agg(try_divide(u_statistic, positives * negatives)).first()[0]


def run_bot_training(
    requests: DataFrame, labels: DataFrame, model_dir: str
) -> DataFrame:
    """Train the model, save it in ``model_dir``, log its holdout ROC AUC and score all clients."""
    clients = checkpoint(
        client_features(requests)
        .join(get_latest_labels(labels), "ip", "left")
        .fillna({"split": "unlabelled"})
    )
    model = train_bot_model(clients.where(col("split") == "train"))
    model.write().overwrite().save(f"{model_dir}/{_MODEL_NAME}")
    scored = score_clients(clients, model)
    roc_auc = compute_roc_auc(scored.where(col("split") == "test"))
    logger.info(
        "Saved the model in %s; its held-out area under the curve is %s",
        model_dir,
        roc_auc,
    )
    return scored.select("ip", "split", "bot_score")


def run_bot_scoring(requests: DataFrame, model_dir: str) -> DataFrame:
    """Score every IP address with a model saved by :func:`run_bot_training`."""
    model = PipelineModel.load(f"{model_dir}/{_MODEL_NAME}")
    return score_clients(client_features(requests), model).select("ip", "bot_score")


def client_anomaly_scores(requests: DataFrame) -> DataFrame:
    """Compute an unsupervised anomaly score and the top contributing feature for each IP address.

    This is a histogram-based outlier score (Goldstein and Dengel, 2012). Each feature contributes
    the log ratio of the most common bin's count to the count of the address's own bin, among
    addresses with similar request volume. A score of 0 means every feature is in its most common bin.
    """
    # Peer groups bucket request counts by powers of four, with one group for 64 requests or more.
    volume_bucket = floor(log(4.0, "requests"))
    peer_group = least(volume_bucket, lit(3))

    def build_observation(feature: str, group: Column, bin_index: Column) -> Column:
        return struct(
            lit(feature).alias("trait"), group.alias("peers"), bin_index.alias("bin")
        )

    observations = [
        build_observation(name, peer_group, ceil(col(name) * _SHARE_BINS))
        for name in SHARE_FEATURES
    ]
    observations.append(
        build_observation("volume", lit(0), greatest(volume_bucket, lit(2)))
    )
    binned = checkpoint(client_features(requests)).select(
        "ip", "requests", inline(array(*observations))
    )
    # Small enough to broadcast: features x peer groups x bins is a few hundred rows.
    bin_keys = ["trait", "peers", "bin"]
    max_count = F.max("count").over(Window.partitionBy("trait", "peers"))
    model = (
        binned.groupBy(*bin_keys)
        .count()
        .select(*bin_keys, log(max_count / col("count")).alias("surprise"))
    )
    top_feature = F.max(struct("surprise", "trait"))
    return (
        binned.join(broadcast(model), bin_keys)
        .groupBy("ip", "requests")
        .agg(
            F.sum("surprise").alias("anomaly_score"),
            when(top_feature["surprise"] > 0, top_feature["trait"]).alias("unusual_in"),
        )
    )


def query_bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, labels = (
        read_table(spark, data_dir, name) for name in ("requests", "client_labels")
    )
    return run_bot_training(requests, labels, scratch_path(spark, "bot-model"))


def query_client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_anomaly_scores(read_table(spark, data_dir, "requests"))
