"""Test the ML models against brute-force reference results or on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyline.definitions import load_sql_definition
from tallyline.plans.models import bots, forecast, recommendations, sound, templates
from tallyline.plans.traffic.links import query_page_rank
from tallyline.sources.tables import read_table
from tests.comparison import assert_same_rows, fetch
from tests.helpers import make_request, collect_rows, table, tracks

VALID_AUDIO_FEATURES_PREDICATE = "bpm BETWEEN 1 AND 300 AND " + " AND ".join(
    f"{name}_percent BETWEEN 0 AND 100"
    for name in ("danceability", "energy", "valence")
)
AUDIO_FEATURE_COLUMNS_SQL = ", ".join(sound.AUDIO_FEATURES)


def test_page_rank_matches_power_iteration(spark, any_dir):
    clicks = fetch(any_dir, load_sql_definition("clicks"))
    scores = dict(collect_rows(query_page_rank(spark, any_dir)))
    pages = {
        page: n
        for n, page in enumerate({page for click in clicks for page in click[:2]})
    }
    assert scores.keys() == pages.keys()
    if not pages:
        return
    src, dst, weight = np.array(
        [(pages[a], pages[b], count) for a, b, count in clicks]
    ).T
    damped_weight = 0.85 * weight / np.bincount(src, weight)[src]
    ranks = np.full(len(pages), 1 / len(pages))
    for _ in range(200):
        contributions = np.bincount(dst, ranks[src] * damped_weight, len(pages))
        ranks = contributions + (1 - contributions.sum()) / len(pages)
    assert np.allclose([scores[page] for page in pages], ranks, rtol=1e-3, atol=0)
    assert sum(scores.values()) == pytest.approx(1)


def test_similar_tracks_has_high_nearest_neighbor_recall(spark, any_dir):
    predicate = (
        f"{VALID_AUDIO_FEATURES_PREDICATE} AND acousticness_percent BETWEEN 0 AND 100"
    )
    rows = fetch(
        any_dir,
        f"SELECT track_id, {AUDIO_FEATURE_COLUMNS_SQL}, acousticness_percent FROM tracks WHERE {predicate}",
    )
    track_index = {row[0]: n for n, row in enumerate(rows)}
    points = np.array([(bpm / 2, *percents) for _, bpm, *percents in rows])
    neighbors = defaultdict(list)
    for track, _, neighbor, distance in sorted(
        collect_rows(sound.query_similar_tracks(spark, any_dir))
    ):
        neighbors[track].append((distance, neighbor))
    assert neighbors.keys() == track_index.keys()

    in_top_k = []
    for track in random.Random(0).sample(sorted(neighbors), min(len(neighbors), 1000)):
        distances = np.linalg.norm(points - points[track_index[track]], axis=1)
        assert (
            neighbors[track] == sorted(set(neighbors[track]))
            and len(neighbors[track]) == 5
        )
        for distance, neighbor in neighbors[track]:
            assert neighbor != track and distance == pytest.approx(
                distances[track_index[neighbor]], rel=1e-9
            )
            in_top_k.append(distance <= np.partition(distances, 5)[5] + 1e-9)
    assert sum(in_top_k) >= 0.9 * len(in_top_k)


def test_neighbors_and_clusters_with_fewer_tracks_than_k(spark):
    features = dict.fromkeys((*sound.AUDIO_FEATURES, "acousticness_percent"), 50)
    catalog = tracks(
        spark, features, features, features | {"bpm": 56}, features | {"bpm": 0}
    )
    assert_same_rows(
        sound.similar_tracks(catalog).collect(),
        [
            (1, 1, 2, 0.0),
            (1, 2, 3, 3.0),
            (2, 1, 1, 0.0),
            (2, 2, 3, 3.0),
            (3, 1, 1, 3.0),
            (3, 2, 2, 3.0),
        ],
    )
    assert_same_rows(
        collect_rows(sound.track_clusters(catalog), "track_id", "cluster", "distance"),
        [(1, 0, 0.0), (2, 0, 0.0), (3, 1, 0.0)],
    )


def test_tracks_are_assigned_to_nearest_cluster_center(spark, any_dir, large_dir):
    rows = fetch(
        any_dir,
        f"SELECT track_id, {AUDIO_FEATURE_COLUMNS_SQL} FROM tracks WHERE {VALID_AUDIO_FEATURES_PREDICATE} ORDER BY 1",
    )
    actual = sorted(collect_rows(sound.query_track_clusters(spark, any_dir)))
    assert [row[0] for row in actual] == [row[0] for row in rows]
    if not rows:
        return
    points = np.array(rows)[:, 1:]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    _, clusters, assigned_centers, distances = map(np.array, zip(*actual))
    centers = np.array(
        [assigned_centers[clusters == cluster_id][0] for cluster_id in range(6)]
    )
    assert np.array_equal(assigned_centers, centers[clusters])
    assert np.allclose(
        [points[clusters == n].mean(axis=0) for n in range(6)], centers, atol=0.02
    )
    center_distances = np.linalg.norm(points[:, None] - centers, axis=2)
    assert np.allclose(distances, center_distances[np.arange(len(points)), clusters])
    assert np.allclose(distances, center_distances.min(axis=1))
    if any_dir == large_dir:
        assert (distances**2).sum() <= 0.3 * (points**2).sum()


def test_streams_model_matches_least_squares(spark, any_dir):
    columns = f"1, ln(1 + in_playlists), released_year, {AUDIO_FEATURE_COLUMNS_SQL}, ln(1 + streams)"
    rows = fetch(
        any_dir,
        f"SELECT {columns} FROM tracks WHERE streams >= 0 AND in_playlists >= 0",
    )
    data = np.array([row for row in rows if None not in row], dtype=float).reshape(
        -1, 8
    )
    terms, coefficients, counts, r_squared = zip(
        *collect_rows(sound.query_streams_model(spark, any_dir))
    )
    assert terms == (
        "intercept",
        "log_playlists",
        "released_year",
        *sound.AUDIO_FEATURES,
    )
    assert set(counts) == {len(data)}
    if len(data):
        features, target = data[:, :-1], data[:, -1]
        scale = np.abs(features).max(axis=0)
        expected_coefficients = np.linalg.lstsq(features / scale, target)[0] / scale
        assert np.allclose(coefficients, expected_coefficients, rtol=1e-6, atol=0)
        assert np.allclose(
            r_squared,
            1 - (target - features @ expected_coefficients).var() / target.var(),
        )


def test_bot_model_holdout_auc_and_save_load_round_trip(
    spark, large_dir, tmp_path, caplog
):
    requests, labels = (
        read_table(spark, large_dir, name) for name in ("requests", "client_labels")
    )
    with caplog.at_level("INFO", "tallyline"):
        predictions = collect_rows(
            bots.run_bot_training(requests, labels, str(tmp_path / "model"))
        )
    labels_sql = (
        "SELECT ip, max(label_id), arg_max(is_bot, label_id) FROM client_labels"
    )
    latest_labels = fetch(
        large_dir, f"{labels_sql} WHERE is_bot IS NOT NULL GROUP BY ip"
    )
    splits = {
        ip: "train" if label_id % 5 else "test" for ip, label_id, _ in latest_labels
    }
    assert all(split == splits.get(ip, "unlabelled") for ip, split, _ in predictions)

    scores = {ip: score for ip, _, score in predictions}
    holdout = [
        (scores[ip], is_bot)
        for ip, _, is_bot in latest_labels
        if splits[ip] == "test" and ip in scores
    ]
    bot_scores, non_bot_scores = (
        [s for s, is_bot in holdout if is_bot == label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(bot_scores, non_bot_scores)).mean() + 1) / 2
    assert auc >= 0.85
    assert float(caplog.text.split()[-1]) == pytest.approx(auc)
    assert_same_rows(
        bots.run_bot_scoring(requests, str(tmp_path / "model")).collect(),
        scores.items(),
    )


def test_holdout_labels_do_not_leak_into_bot_scores(spark, odd_dir, tmp_path):
    def train_and_score(is_bot):
        rows = [
            (1, "10.1.2.3", True),
            (2, "", False),
            (4, "0.0.0.0", is_bot),
            (5, "0.0.0.0", is_bot),
        ]
        labels = spark.createDataFrame(
            rows, "label_id bigint, ip string, is_bot boolean"
        )
        requests = read_table(spark, odd_dir, "requests")
        return bots.run_bot_training(
            requests, labels, str(tmp_path / "model")
        ).collect()

    assert_same_rows(train_and_score(True), train_and_score(False))


def test_bot_scores_without_labels(spark, odd_dir, empty_dir, tmp_path):
    requests = read_table(spark, odd_dir, "requests")
    labels = read_table(spark, empty_dir, "client_labels")
    predictions = collect_rows(
        bots.run_bot_training(requests, labels, str(tmp_path / "model"))
    )
    assert (
        len(predictions)
        == fetch(odd_dir, "SELECT count(DISTINCT ip) FROM requests")[0][0]
    )
    assert all(
        split == "unlabelled" and 0 <= score <= 1 for _, split, score in predictions
    )


def test_anomaly_scores_detect_known_bots_without_labels(spark, large_dir):
    labels = bots.get_latest_labels(read_table(spark, large_dir, "client_labels"))
    scored_df = bots.query_client_anomaly_scores(spark, large_dir).join(labels, "ip")
    assert (
        bots.compute_roc_auc(scored_df.withColumnRenamed("anomaly_score", "bot_score"))
        > 0.8
    )


def test_scanner_is_flagged_for_high_404_rate(spark):
    rows = [make_request(n, 40000, ip=f"visitor {n % 30}") for n in range(150)]
    rows += [make_request(200 + n, 40000, ip="scanner", status=404) for n in range(5)]
    scores = bots.client_anomaly_scores(
        table(spark, "requests", [*rows, make_request(300, 0, ip=None)])
    )
    anomalies = collect_rows(scores.where(col("anomaly_score") > 0), "ip", "unusual_in")
    assert anomalies == [("scanner", "missing")] and scores.count() == 31


def test_forecast_covers_last_week_and_is_no_worse_than_baseline(
    spark, any_dir, large_dir
):
    hourly_sql = "SELECT date_trunc('hour', ts), count(*) FROM requests WHERE ts IS NOT NULL GROUP BY 1"
    counts = dict(fetch(any_dir, hourly_sql))
    predictions = sorted(collect_rows(forecast.query_traffic_forecast(spark, any_dir)))
    if not counts:
        assert not predictions
        return
    hours = [
        max(counts).replace(hour=0) + timedelta(days=-6, hours=n) for n in range(168)
    ]
    assert [row[:2] for row in predictions] == [
        (hour, counts.get(hour, 0)) for hour in hours
    ]
    assert all(0 <= predicted < np.inf for *_, predicted in predictions)
    if any_dir == large_dir:
        train_counts = {
            hour: count for hour, count in counts.items() if hour < hours[0]
        }
        train_days = len({hour.date() for hour in train_counts})
        baseline = (
            np.bincount(
                [hour.hour for hour in train_counts], list(train_counts.values())
            )
            / train_days
        )
        error = sum(abs(predicted - actual) for _, actual, predicted in predictions)
        assert error <= sum(
            abs(baseline[hour.hour] - actual) for hour, actual, _ in predictions
        )


def test_holdout_week_does_not_leak_into_forecast(spark):
    def run_forecast(spike_size):
        rows = [make_request(n, n * 7000) for n in range(200)]
        rows += [
            make_request(1000 + n, 199 * 7000 - 3 * 86400) for n in range(spike_size)
        ]
        return collect_rows(
            forecast.traffic_forecast(table(spark, "requests", rows)),
            "hour_start",
            "forecast",
        )

    assert_same_rows(run_forecast(0), run_forecast(500))


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, any_dir, large_dir
):
    views = fetch(
        any_dir,
        f"SELECT ip, product, day FROM ({load_sql_definition('product_views')})",
    )
    last_day = max((day for *_, day in views), default=None)
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    for ip, product, day in views:
        (holdout_views if (last_day - day).days < 7 else train_views)[ip].add(product)
    viewer_counts = Counter(
        product for products in train_views.values() for product in products
    )
    popular = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    recommended = defaultdict(dict)
    for ip, position, product in recommendations.query_product_recommendations(
        spark, any_dir
    ).collect():
        recommended[ip][position] = product

    assert recommended.keys() <= train_views.keys()
    hits = baseline_hits = 0
    for ip, seen in train_views.items():
        baseline = [
            product for product in popular[: len(seen) + 10] if product not in seen
        ][:10]
        products = {
            recommended[ip].pop(position + 1) for position in range(len(baseline))
        }
        assert not recommended[ip] and len(products) == len(baseline)
        assert all(
            product in viewer_counts and product not in seen for product in products
        )
        hits += bool(holdout_views[ip].intersection(products))
        baseline_hits += bool(holdout_views[ip].intersection(baseline))
    if any_dir == large_dir:
        assert hits >= 1.25 * baseline_hits > 0


def test_templates_distinguish_literals_from_variables(spark):
    urls = [
        f"/media/{n}/{size}.jpg?w={n}" for n in range(20) for size in ("card", "large")
    ]
    urls += [f"/blog/post-{letter}" for letter in "abcdefghijklmnop"]
    urls += [
        f"/list?{query}" for query in ("sort=price&page=1", "page=2&sort=price")
    ] * 3
    rows = [
        make_request(n, 0, url=url) for n, url in enumerate([*urls, "/", "/", None])
    ]
    templates_df = templates.url_template_mining(table(spark, "requests", rows))
    assert_same_rows(
        collect_rows(templates_df, "template", "requests", "urls"),
        [
            ("/", 2, 1),
            ("/blog/{text}", 16, 16),
            ("/list?page={number}&sort=price", 6, 2),
            ("/media/{number}/card.jpg?w={number}", 20, 20),
            ("/media/{number}/large.jpg?w={number}", 20, 20),
        ],
    )


def test_frequent_segments_stay_literal_despite_typos(spark):
    urls = [f"/help/{name}" for name in ("returns", "shipping", "contact")] * 100
    urls += [f"/help/retrun{letter}" for letter in "abcdefghijkl"]
    urls += [
        *["/blog/popular"] * 10,
        *(f"/blog/post{a}{b}" for a in "abcdef" for b in "abcdef"),
    ]
    templates_df = templates.url_template_mining(
        table(spark, "requests", [make_request(0, 0, url=url) for url in urls])
    )
    literals = {f"/help/{name}": 100 for name in ("returns", "shipping", "contact")}
    assert dict(collect_rows(templates_df, "template", "requests")) == literals | {
        "/help/{text}": 12,
        "/blog/{text}": 46,
    }


def test_templates_account_for_every_request(spark, any_dir):
    actual = collect_rows(
        templates.query_url_template_mining(spark, any_dir), "requests", "urls"
    )
    totals = (sum(row[0] for row in actual), sum(row[1] for row in actual))
    assert [totals] == fetch(
        any_dir, "SELECT count(url), count(DISTINCT url) FROM requests"
    )
    assert len(actual) < 200
