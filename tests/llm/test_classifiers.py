"""Tests for the linear-chain CRF quality model and the language identification network."""

import math
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from tallyline.llm import quality_crf
from tallyline.llm.corpus import read_corpus
from tallyline.llm.language_id import (
    WINDOW_BYTES,
    fit_network,
    identify_language,
    query_language_id,
    train_language_network,
)
from tallyline.llm.quality_crf import (
    LineChains,
    QualityModel,
    query_quality_crf,
    score_quality,
    train_quality_model,
)
from tallyline.llm.texts import Texts
from tallyline.llm.training import balanced_sample
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    peak_memory,
    prose,
    make_documents_df,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    split_words,
)


def share(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def test_balanced_sample_limits_size_and_keeps_rare_label(spark):
    docs = documents(spark, ["text"] * 1000)
    labels = spark.range(2000).selectExpr(
        "id AS doc_id", "IF(id % 50 = 0, 'rare', 'usual') AS label"
    )
    counts = dict(
        collect_rows(balanced_sample(docs, labels, 30).groupBy("label").count())
    )
    assert sum(counts.values()) == 30 and counts["rare"] >= 8


def test_crf_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    doc_indices = np.array([0, 0, 0, 0, 2, 5, 5])
    observed_labels = np.array([1, 0, 0, 1, 1, 1, 1])
    chains = LineChains(doc_indices, rng.normal(size=(7, 2)))
    model = QualityModel(rng.normal(size=9), rng.normal(size=(2, 2)))

    def count_features(labels: np.ndarray) -> np.ndarray:
        transitions = [
            2 * labels[i - 1] + labels[i]
            for i in range(1, 7)
            if doc_indices[i] == doc_indices[i - 1]
        ]
        return np.concatenate(
            [labels @ chains.features, np.bincount(transitions, minlength=4)]
        )

    label_sequences = np.array(list(product([0, 1], repeat=7)))
    feature_counts = np.array(list(map(count_features, label_sequences)))
    potentials = np.exp(
        feature_counts @ np.concatenate([model.weights, model.transitions.ravel()])
    )
    marginals = model.marginals(doc_indices, model.evidence(chains.features[:, :2]))
    assert marginals == pytest.approx(potentials @ label_sequences / potentials.sum())
    gradients = np.concatenate(
        [gradient.ravel() for gradient in model.gradients(chains, observed_labels)]
    )
    assert gradients == pytest.approx(
        potentials @ feature_counts / potentials.sum() - count_features(observed_labels)
    )


def line_features(line: str, previous_lines: list[str]) -> list[float]:
    words = split_words(line)
    chars = "".join(words)
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)

    def sqrt_char_ratio(charset: str) -> float:
        return math.sqrt(sum(char in charset for char in chars) / len(chars))

    def count_letters(text: str) -> int:
        return sum(char.isalpha() or not char.isascii() for char in text)

    return [
        math.log(len(words)) / 4,
        math.log(len(chars) / len(words)) / 2,
        *map(sqrt_char_ratio, ("#*$%&|<>", "0123456789", "!", ".,")),
        sum("A" <= char <= "Z" for char in chars) / max(count_letters(chars), 1),
        sum(not count_letters(word) for word in words) / len(words),
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        )
        / len(words),
        1 - len(set(words)) / len(words),
        line in previous_lines,
        1,
    ]


def reference_score(text: str | None, model: QualityModel) -> float:
    """Compute the quality score with a line-by-line forward-backward pass in probability space."""
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    features = [
        [0] * 13,
        *(line_features(line, lines[:i]) for i, line in enumerate(lines)),
        [0] * 13,
    ]
    emissions = [
        np.exp([0, model.weights @ (row + prev_row + next_row)])
        for prev_row, row, next_row in zip(features, features[1:], features[2:])
    ]
    transitions = np.exp(model.transitions)
    forward = [np.ones(2)]
    backward = [np.ones(2)]
    for forward_emission, backward_emission in zip(emissions, reversed(emissions)):
        forward.append(
            forward[-1]
            * forward_emission
            @ transitions
            / (forward[-1] @ forward_emission)
        )
        backward.append(
            transitions
            @ (backward[-1] * backward_emission)
            / (backward[-1] @ backward_emission)
        )
    beliefs = [
        alpha * emission * beta
        for alpha, emission, beta in zip(forward, emissions, reversed(backward[:-1]))
    ]
    lengths = [len("".join(split_words(line))) for line in lines]
    return sum(
        length * belief[1] / belief.sum() for length, belief in zip(lengths, beliefs)
    ) / max(sum(lengths), 1)


@pytest.fixture
def random_model() -> QualityModel:
    rng = np.random.default_rng(4)
    return QualityModel(rng.normal(size=39) / 2, rng.normal(size=(2, 2)) * 2)


@pytest.mark.parametrize("block_lines", [7, 1 << 14])
def test_quality_scores_match_reference_for_any_block_size(
    spark, monkeypatch, random_model, block_lines
):
    monkeypatch.setattr(quality_crf, "_BLOCK_LINES", block_lines)
    lines = [
        "",
        "BUY 4 NOW!!",
        "### 12, 13",
        *(prose(seed, seed, "ab") for seed in range(1, 9)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(lines[i * i % 11] for i in range(size))
            for size in (8, 15, 16, 200)
        ),
    ]
    scores = collect_by_id(
        score_quality(documents(spark, texts), random_model), "score"
    )
    assert scores == pytest.approx(
        {
            doc_id: reference_score(text, random_model)
            for doc_id, text in enumerate(texts)
        }
    )


def test_quality_scoring_memory_is_bounded_for_many_short_lines(random_model):
    with peak_memory() as get_peak_bytes:
        lines = quality_crf._Lines.of(
            Texts.of(pa.array(["a\n" * 500_000])), random_model.evidence
        )
        marginals = random_model.marginals(lines.owners, lines.values)
        assert get_peak_bytes() < 80e6
    # Edge effects vanish 500 lines from either end, and block boundaries have no effect at all.
    assert np.ptp(marginals[500:-500]) < 1e-9
    assert np.append(marginals[:500], marginals[-500:]).mean() == pytest.approx(
        reference_score("a\n" * 1000, random_model)
    )


def test_quality_threshold_is_inclusive(spark):
    predictions = (
        quality_crf.is_good(lit(score)) for score in (math.nextafter(0.3, 0), 0.3)
    )
    assert collect_rows(spark.range(1).select(*predictions)) == [(0, 1)]


def test_quality_accuracy_on_held_out_documents(spark, large_dir):
    scored = query_quality_crf(spark, large_dir).join(
        read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    accuracy_by_label = (
        scored.where("held_out")
        .groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
    )
    assert dict(collect_rows(accuracy_by_label)) == {
        0: pytest.approx(1, abs=0.05),
        1: pytest.approx(1, abs=0.01),
    }


def test_quality_score_weights_lines_by_length_and_handles_edge_cases(spark):
    def make_noisy_line(seed: int, num_words: int) -> str:
        return prose(seed, num_words).replace(" ", "### ")

    texts = [
        "\n".join(
            (make_noisy_line if doc_id % 2 else prose)(doc_id * 9 + i, 9 + i * 9)
            for i in range(4)
        )
        for doc_id in range(80)
    ]
    label_rows = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(79)),
        (79, None),
        (None, 1),
        (0, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = train_quality_model(
        with_conflicting_columns(with_duplicate_and_null_ids(documents(spark, texts))),
        labels,
        max_lines=300,
    )
    mixed_quality_text = f"{prose(1, 45)}\n{prose(2, 45)}\n\n{make_noisy_line(3, 20)}"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, mixed_quality_text]), "score"
    )
    result = collect_by_id(score_quality(docs, model), "score", "bad_lines")
    assert [result[doc_id] for doc_id in range(3)] == [(0, [])] * 3 and result[
        10
    ] == result[11]
    assert result[12] == (pytest.approx(0.74, abs=0.05), [3])
    assert all(0 <= score <= 1 for score, _ in result.values())


def test_quality_without_training_data(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert (
        collect_rows(
            score_quality(make_documents_df(spark, [(None, "a b")] * 2), model), "score"
        )
        == [(0.5,)] * 2
    )
    assert score_quality(documents(spark, []), model).isEmpty()


def test_network_gradients_match_finite_differences():
    windows = np.random.default_rng(2).integers(97, 123, (6, WINDOW_BYTES), np.uint8)
    targets = np.arange(6) % 3
    network = fit_network(windows, ["a", "b", "c"] * 2, filters=4, steps=0)
    for weights, gradient in zip(
        [*network.filters, network.dense, network.bias],
        network.gradients(windows, targets),
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3):
            weights[index] += delta
            losses.append(
                -np.log(network.probabilities(windows)[np.arange(6), targets]).mean()
            )
        weights[index] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[index], rel=0.05, abs=2e-4
        )


def reference_language_prediction(text: str, network) -> tuple[str, float]:
    """Compute the expected language and score by looping over every window, filter and position."""
    data = (ascii_lower(text) + "\n").encode()
    weighted_probs = 0
    total_letters = 0
    for start in range(0, len(data), WINDOW_BYTES):
        window, pooled = (
            data[start : start + WINDOW_BYTES].ljust(WINDOW_BYTES, b"\xff"),
            [],
        )
        for kernel in network.filters:
            positions = range(WINDOW_BYTES - len(kernel) + 1)
            activations = [
                sum(
                    weights[window[position + offset]]
                    for offset, weights in enumerate(kernel)
                )
                for position in positions
            ]
            pooled += [max(0, *channel) for channel in zip(*activations)]
        exp_logits = np.exp(pooled @ network.dense + network.bias)
        letter_count = sum(97 <= byte <= 122 or 128 <= byte < 255 for byte in window)
        weighted_probs = weighted_probs + letter_count * exp_logits / exp_logits.sum()
        total_letters = total_letters + letter_count
    return network.languages[weighted_probs.argmax()], pytest.approx(
        weighted_probs.max() / total_letters, rel=1e-5
    )


def test_language_id_matches_reference_and_picks_first_language_on_tie(spark):
    windows = np.random.default_rng(2).integers(97, 123, (6, WINDOW_BYTES), np.uint8)
    network = fit_network(windows, ["c", "b", "a"] * 2, filters=4, steps=20)
    texts = [
        "x",
        "Two  Words",
        EDGE_CASE_TEXTS[6],
        "y" * (WINDOW_BYTES - 1),
        "z" * WINDOW_BYTES,
        prose(1, 200),
    ]
    docs = documents(spark, texts)
    result = collect_by_id(identify_language(docs, network), "lang_pred", "score")
    assert result == {
        doc_id: reference_language_prediction(text, network)
        for doc_id, text in enumerate(texts)
    }
    uniform_network = replace(network, dense=network.dense * 0, bias=network.bias * 0)
    assert set(collect_rows(identify_language(docs, uniform_network), "lang_pred")) == {
        ("a",)
    }


def test_language_id_memory_is_bounded_for_long_text():
    windows = np.random.default_rng(3).integers(97, 123, (8, WINDOW_BYTES), np.uint8)
    network = fit_network(windows, ["a", "b"] * 4, filters=16, steps=5)
    window = prose(1, 100)[:WINDOW_BYTES].encode()
    short_text, long_text = (
        Texts.of(pa.array([(window * repeats)[:-1]])) for repeats in (1000, 80_000)
    )
    with peak_memory() as get_peak_bytes:
        result = network.identify(long_text)
        assert get_peak_bytes() < 5 * len(long_text.data)
    assert result["score"] == pytest.approx(
        network.identify(short_text)["score"], abs=1e-3
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    result = query_language_id(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )
    assert share(result.where("held_out"), "lang = lang_pred") > 0.98


def test_language_id_uses_full_text_and_handles_edge_cases(spark):
    alphabets = {"north": "aeinorstl", "south": "uókwzyñ", None: "aeuó"}
    rows = [
        (doc_id, prose(doc_id, 50, alphabets[lang]), lang)
        for doc_id, lang in enumerate([*alphabets] * 20)
    ]
    rows += [(None, "x", "west"), (90, None, "east"), rows[0]]
    training_docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    network = train_language_network(training_docs, steps=100)
    assert network.languages == ["north", "south"]
    mixed_language_text = f"{prose(1, 100)} {prose(2, 300, alphabets['south'])}"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, mixed_language_text, "中文"]),
        "score",
        "lang_pred",
    )
    result = collect_by_id(identify_language(docs, network), "lang_pred", "score")
    assert {
        doc_id for doc_id, prediction in result.items() if prediction == ("und", 0)
    } == {0, 1, 2, 5}
    assert result[9] == ("north", pytest.approx(1, abs=0.05))
    assert result[12] == ("south", pytest.approx(0.77, abs=0.07))


def test_language_id_without_training_data(spark):
    network = train_language_network(documents(spark, []).withColumn("lang", lit("en")))
    result = identify_language(make_documents_df(spark, [(None, "words")] * 2), network)
    assert collect_rows(result, "lang_pred", "score") == [("und", 0)] * 2
    assert identify_language(documents(spark, []), network).isEmpty()
