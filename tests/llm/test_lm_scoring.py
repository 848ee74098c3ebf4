import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import lm_scoring
from tallyline.llm.lm_scoring import (
    LanguageModel,
    query_ppm_scores,
    score_documents,
    train_language_model,
)
from tallyline.llm.ppm import build_trie, log10_probabilities, extract_ngrams
from tallyline.llm.texts import Texts, Words
from tests.comparison import assert_same_rows
from tests.helpers import collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    split_lowercase_words,
    peak_memory,
    prose,
    make_documents_df,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)

RESULT_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


class ReferenceModel:
    """Pure-Python byte-level PPM model (escape method D, with exclusion) and a unigram word baseline."""

    def __init__(self, texts: list[str | None], order: int):
        self._order = order
        self._trie = defaultdict(Counter)
        self.tokens = Counter(
            token for text in texts for token in [*split_lowercase_words(text), None]
        )
        for (context, byte), count in Counter(
            ngram for text in texts for ngram in self._grams(text)
        ).items():
            for start in range(order + 1):
                self._trie[context[start:]][byte] += count

    def _grams(self, text: str | None) -> list[tuple[bytes, int]]:
        data = (
            "\n" * self._order + " ".join(split_lowercase_words(text)) + "\n"
        ).encode()
        return [
            (data[i - self._order : i], data[i]) for i in range(self._order, len(data))
        ]

    def _probability(self, context: bytes, byte: int) -> float:
        probability, excluded = 1.0, set()
        for start in range(self._order + 1):
            symbol_counts = {
                symbol: count
                for symbol, count in self._trie[context[start:]].items()
                if symbol not in excluded
            }
            if byte in symbol_counts:
                return (
                    probability
                    * (symbol_counts[byte] - 0.5)
                    / sum(symbol_counts.values())
                )
            if symbol_counts:
                probability *= len(symbol_counts) / 2 / sum(symbol_counts.values())
            excluded |= symbol_counts.keys()
        return probability / (256 - len(excluded))

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        token_counts = [
            self.tokens[token] for token in [*split_lowercase_words(text), None]
        ]
        smoothed_total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        ngram_counts = Counter(self._grams(text)).items()
        score = math.fsum(
            count * math.log10(self._probability(*ngram))
            for ngram, count in ngram_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), base_score, score


def test_next_byte_probabilities_sum_to_one():
    ngrams, _ = extract_ngrams(
        Words(Texts.of(pa.array([prose(1, 300), "", "ünder"]))), 3
    )
    trie = build_trie(*np.unique(ngrams, return_counts=True), 3)
    for context in [*(ngrams[:20] >> 8), 0x7A7A61, 0]:
        assert (
            10 ** log10_probabilities(trie, context << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_broadcast"), [(5, 3000), (1, 64 << 20)])
def test_edge_case_scores_match_reference_model(
    spark, as_if_large, monkeypatch, order, max_broadcast
):
    monkeypatch.setattr(lm_scoring, "_TALLY_ROWS", 100)
    monkeypatch.setattr(lm_scoring, "_GRAMS_PER_SHARD", 650)
    monkeypatch.setattr("tallyline.llm.texts.CHUNK_BYTES", 1000)
    monkeypatch.setattr("tallyline.llm.texts.BLOCK_WORDS", 150)
    train_texts = [
        *EDGE_CASE_TEXTS[:9],
        "w" * 50,
        *(prose(seed, 200) for seed in range(20)),
    ]
    model = train_language_model(
        with_conflicting_columns(documents(spark, train_texts), "word", "gram"), order
    )
    texts = [*EDGE_CASE_TEXTS, "unseen QUARTZ " * 30, "w" * 50]
    result = score_documents(
        with_conflicting_columns(
            with_duplicate_and_null_ids(documents(spark, texts)), "score"
        ),
        model,
        max_broadcast,
    )
    reference = ReferenceModel(train_texts, order)
    assert_same_rows(
        collect_rows(result, *RESULT_COLUMNS),
        [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize("order", [4, 5])
def test_skewed_context_is_split_across_shards_without_changing_probabilities(
    spark, monkeypatch, order
):
    monkeypatch.setattr(lm_scoring, "_GRAMS_PER_SHARD", 100)
    rng = np.random.default_rng(order)

    def generate_skewed_ngrams(alphabet_size: int) -> np.ndarray:
        data = rng.integers(ord("a"), ord("a") + alphabet_size, (3000, order + 1))
        data[::3, -4:-1] = list(b"the")
        return data @ 256 ** np.arange(order, -1, -1)

    # The query n-grams use a larger alphabet so that some hit trie branches not seen in training.
    train_counts = np.unique(generate_skewed_ngrams(20), return_counts=True)
    query_counts = np.unique(generate_skewed_ngrams(24), return_counts=True)
    ngram_dfs = [
        spark.createDataFrame(pa.table(list(columns), names=["gram", "count"]))
        for columns in (train_counts, query_counts)
    ]
    predictions_df = LanguageModel(order, ngram_dfs[0], None, 0, 0, 0).predict(
        ngram_dfs[1]
    )
    expected = log10_probabilities(build_trie(*train_counts, order), query_counts[0])
    assert_same_rows(
        collect_rows(predictions_df),
        list(zip(*(column.tolist() for column in (*query_counts, expected)))),
    )
    assert (
        max(
            Counter(
                collect_rows(lm_scoring._partition_by_shard(*ngram_dfs), "shard")
            ).values()
        )
        < 150
    )


@pytest.mark.parametrize(
    "text", ["a b c d e f g h", " \n A  bc d é f g hij k l  \n", "one", "  "]
)
def test_splitting_into_blocks_preserves_tokens_and_ngrams(monkeypatch, text):
    def extract_tokens_and_ngrams() -> tuple[list, list]:
        passages = list(lm_scoring._iter_passages(Texts.of(pa.array([text])), 5))
        assert all(
            [len(passage.tokens), len(passage.grams)]
            == [*passage.n_tokens, *passage.n_bytes]
            for passage in passages
        )
        tokens = [
            token
            for passage in passages
            for token in passage.vocabulary.take(passage.tokens).to_pylist()
        ]
        return tokens, [ngram for passage in passages for ngram in passage.grams]

    expected = extract_tokens_and_ngrams()
    monkeypatch.setattr("tallyline.llm.texts.BLOCK_WORDS", 4)
    assert extract_tokens_and_ngrams() == expected


def test_peak_memory_is_bounded_for_20_mb_text():
    texts = Texts.of(pa.array([" ".join([LONG_TEXT] * 18)]))
    with peak_memory() as get_peak_bytes:
        assert (
            sum(len(passage.grams) for passage in lm_scoring._iter_passages(texts, 5))
            == len(texts.data)
            > 20e6
        )
        assert get_peak_bytes() < 120e6


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    texts = [prose(seed, 40) for seed in range(60)]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(60)]
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is None or not held_out[doc_id]], 5
    )
    assert_same_rows(
        collect_rows(
            query_ppm_scores(spark, str(tmp_path)),
            *RESULT_COLUMNS,
            "held_out",
            "train_tokens"
        ),
        [
            (
                doc_id,
                *reference.scores(text),
                held_out[doc_id],
                reference.tokens.total(),
            )
            for doc_id, text in enumerate(texts)
        ],
    )


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    assert collect_by_id(
        score_documents(documents(spark, ["ab"]), model), "bits_per_byte"
    ) == {0: pytest.approx(8)}
