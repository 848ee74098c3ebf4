import random
import re
from collections import defaultdict

import pytest

from tallyline.llm import line_dedup
from tallyline.llm.corpus import read_corpus
from tallyline.llm.line_dedup import dedup_lines, query_line_dedup, repeated_lines
from tests.helpers import counting_work, get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    prose,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    split_words,
)


def repeats(
    texts: list[str | None], threshold_percent: int = 80, shingle_size: int = 5
) -> set[tuple[int, int]]:
    """Return (doc_id, line_no) for lines whose Jaccard similarity to an earlier line meets the threshold."""
    duplicates = set()
    inverted_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            words = split_words(line.lower())
            shingles = frozenset(
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            )
            candidates = {
                candidate
                for shingle in shingles
                for candidate in inverted_index[shingle]
            }
            if words and any(
                100 * len(shingles & candidate)
                >= threshold_percent * len(shingles | candidate)
                for candidate in candidates
            ):
                duplicates.add((doc_id, line_no))
            for shingle in shingles:
                inverted_index[shingle].append(shingles)
    return duplicates


def run_line_dedup(texts: list[str | None]) -> list[tuple]:
    """Return (deduplicated text, non-blank input line count, removed line count) for each text."""
    duplicates, results = repeats(texts), []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        ]
        n_nonblank_lines = sum(bool(split_words(line)) for line in lines)
        results.append(
            (
                text and "\n".join(retained_lines),
                n_nonblank_lines,
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.fixture
def verified_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification round."""
    counts, original_verify = [], line_dedup._verified

    def verify_spy(candidates, *args):
        counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    return counts


@pytest.mark.parametrize(
    ("percent", "width", "rare"), [(80, 5, 1024), (80, 5, 8), (60, 1, 40)]
)
def test_near_duplicate_clusters_match_brute_force(
    spark, as_if_large, monkeypatch, percent, width, rare
):
    monkeypatch.setattr(line_dedup, "_RARE", rare)
    rng, lines = random.Random(5), []
    for _ in range(500):
        n_words = rng.choice([3, 8, 13, 30, 49, 100])
        line = " ".join(prose(n_words, n_words).split(" ")[rng.randint(0, 2) :])
        for _ in range(rng.randint(0, 4)):
            line = edited(line, rng.randrange(n_words), f"edit{rng.randrange(30)}")
        lines.append(line)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    expected = repeats(texts, percent, width)
    duplicates_df = repeated_lines(documents(spark, texts), percent / 100, width)
    assert sorted(collect_rows(duplicates_df)) == sorted(expected)
    assert 100 < len(expected) < 480


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark, as_if_large):
    line = prose(9, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        line,
        f"new\n{line.rsplit(' ', 2)[0]}\n\n{line.rsplit(' ', 5)[0]}",
        "TWO\twords\r",
    ]
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(documents(spark, texts)), "n_lines", "tokens"
    )
    result = dedup_lines(docs)
    duplicates = repeats(texts)
    assert {(13, 1), (14, 0)} <= duplicates and (13, 3) not in duplicates
    assert collect_by_id(result, "text", "n_lines", "n_removed_lines") == dict(
        enumerate(run_line_dedup(texts))
    )
    assert result.columns == [
        *docs.drop("n_lines").columns,
        "n_lines",
        "n_removed_lines",
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(result))


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(sorted(collect_by_id(read_corpus(spark, sample_dir), "text").items()))
    result = collect_by_id(
        query_line_dedup(spark, sample_dir), "text", "n_lines", "n_removed_lines"
    )
    assert result == dict(zip(texts, run_line_dedup(list(texts.values()))))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, verified_pairs
):
    texts = [edited(prose(1, 120), i % 120, f"edit{i}") for i in range(1500)]
    assert sorted(collect_rows(repeated_lines(documents(spark, texts)))) == [
        (doc_id, 0) for doc_id in range(1, 1500)
    ]
    assert sum(verified_pairs) < 40 * len(texts)


def test_lines_with_common_phrases_produce_few_candidate_pairs(spark, verified_pairs):
    rng = random.Random(7)
    phrases = [prose(seed, 8) for seed in range(20)]
    phrase_samples = [rng.sample(range(20), 6) for _ in range(8000)]
    texts = [" ".join(phrases[i] for i in phrase_ids) for phrase_ids in phrase_samples]
    # A match can miss at most 4 of 44 shingles. Each phrase has 4 internal shingles and shares 4 with each neighbor.
    doc_ids_by_phrase_set = defaultdict(list)
    for doc_id, phrase_ids in enumerate(phrase_samples):
        doc_ids_by_phrase_set[frozenset(phrase_ids)].append(doc_id)
    expected = [
        (doc_ids[i], 0)
        for doc_ids in doc_ids_by_phrase_set.values()
        for i, _ in repeats([texts[doc_id] for doc_id in doc_ids])
    ]
    assert sorted(collect_rows(repeated_lines(documents(spark, texts)))) == sorted(
        expected
    )
    assert expected and sum(verified_pairs) < len(texts)


def test_unchanged_documents_are_not_shuffled(spark, as_if_large):
    result = dedup_lines(documents(spark, [prose(i % 1000, 10) for i in range(1005)]))
    with counting_work(spark) as metrics:
        assert sum(row.n_removed_lines for row in result.collect()) == 5
    assert metrics.shuffled_records < 50


def test_word_matching_uses_every_byte_and_is_case_insensitive(spark):
    word = "abcdefgh" * 3 + "ij"
    single_byte_edits = [f"{word[:i]}z{word[i + 1 :]}" for i in range(len(word))]
    distinct_words = [
        word[:8],
        word[:9],
        f"{word}\x00",
        "aaaaaaaabbbbbbbbcccccccc",
        "aaaaaaaaccccccccbbbbbbbb",
        "école",
    ]
    texts = [word, *single_byte_edits, *distinct_words, word.upper(), " ÉCOLE\r"]
    duplicates_df = repeated_lines(documents(spark, texts))
    assert sorted(collect_rows(duplicates_df)) == [
        (len(texts) - 2, 0),
        (len(texts) - 1, 0),
    ]


def test_lines_with_repeated_shingles_match_brute_force(spark):
    rng, lines = random.Random(11), []
    for i in range(150):
        repeated_prefix = f"{prose(1000 + i, rng.randint(1, 8))} " * rng.randint(5, 40)
        suffix_words = prose(2000 + i, rng.randint(20, 40)).split(" ")
        lines += [
            repeated_prefix + " ".join(suffix_words),
            repeated_prefix + " ".join(suffix_words[: -rng.randint(1, 12)]),
        ]
    expected = repeats(lines)
    assert sorted(collect_rows(repeated_lines(documents(spark, lines)))) == sorted(
        expected
    )
    assert 30 < len(expected) < 140


def test_dissimilar_lines_are_filtered_before_join(spark, monkeypatch):
    joined_line_ids = []
    original_token_sets = line_dedup._token_sets

    def token_sets_spy(lines_df, line_ids_df, *args):
        joined_line_ids.extend(collect_rows(line_ids_df, "doc_id", "line_no"))
        return original_token_sets(lines_df, line_ids_df, *args)

    monkeypatch.setattr(line_dedup, "_token_sets", token_sets_spy)
    texts = [prose(seed, 60) for seed in range(200)]
    texts += [texts[3], edited(texts[7], 59, "edit")]
    assert sorted(collect_rows(repeated_lines(documents(spark, texts)))) == [
        (200, 0),
        (201, 0),
    ]
    assert sorted(joined_line_ids) == [(7, 0), (201, 0)]


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
