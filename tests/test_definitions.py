"""Check that every query with a SQL definition returns the same result as that definition."""

import re

import pytest

from tallyline.cli import discover_queries
from tallyline.definitions import load_sql_definition
from tests.comparison import assert_matches_sql
from tests.helpers import get_query_plan, settings

QUERIES = discover_queries()
# Approximations, samples and models have no single correct result, so they are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_heavy_urls",
    "approx_section_overlap",
    "approx_size_quantiles",
    "approx_unique_clients",
    "bot_classifier",
    "client_anomaly_scores",
    "client_sample",
    "frequent_journeys",
    "page_rank",
    "product_recommendations",
    "similar_tracks",
    "streams_model",
    "track_clusters",
    "track_feature_repair",
    "traffic_forecast",
    "url_template_mining",
}
ORDERED_QUERIES = {
    "bpm_distribution",
    "csv_sink",
    "hourly_traffic",
    "method_distribution",
    "status_distribution",
    "top_artists",
    "top_club_tracks",
    "top_ips",
    "top_tracks",
    "top_urls",
    "yearly_trends",
}
QUERIES_WITH_SQL = sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL)


def assert_query_matches_definition(spark, name, data_dir):
    sql = load_sql_definition("top_tracks" if name == "csv_sink" else name)
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )
    assert_matches_sql(result, data_dir, sql, ordered=name in ORDERED_QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_data_without_ansi_mode(spark, sample_dir, name):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_query_matches_definition(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_cases_on_large_data_code_paths(spark, odd_dir, as_if_large, name):
    assert_query_matches_definition(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_empty_tables(spark, empty_dir, name):
    assert_query_matches_definition(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name", ["client_peak_rates", "products_viewed_together", "track_history"]
)
def test_results_are_recomputed_after_shuffle_and_cache_loss(
    spark, odd_dir, as_if_large, name
):
    result = QUERIES[name](spark, odd_dir)
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result, odd_dir, load_sql_definition(name))
