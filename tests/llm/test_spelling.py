import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from tallyline.llm.automata import Acceptor, find_one_edit_pairs
from tallyline.llm.spelling import (
    group_variants,
    find_similar_word_pairs,
    partition_words_by_prefix,
    find_spelling_variants,
)
from tests.comparison import assert_same_rows
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    make_documents_df,
    with_conflicting_columns,
)


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def all_near_pairs(words) -> list[tuple[str, str]]:
    return [pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)]


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected rows by brute-force comparison of all word pairs."""
    neighbours = {word: [] for word in counts}
    for left, right in all_near_pairs(counts):
        neighbours[left].append(right)
        neighbours[right].append(left)
    top_neighbours = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    ]


def random_words(
    seed: int, alphabet: str, num_samples: int, max_length: int
) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(num_samples)
        }
    )


def vocabulary(spark, rows):
    return spark.createDataFrame(list(rows), "word string, n bigint")


@pytest.mark.parametrize("seed", range(20))
def test_acceptor_is_minimal_and_finds_each_one_edit_pair_once(seed):
    words = random_words(seed, ["ab", "abc", "a\x00é中😀"][seed % 3], 1 + seed * 15, 7)
    acceptor = Acceptor(words)
    prefixes = {word[:i] for word in words for i in range(len(word) + 1)}
    suffix_sets = {
        frozenset(w.removeprefix(prefix) for w in words if w.startswith(prefix))
        for prefix in prefixes
    }
    assert acceptor.size == len(suffix_sets) + 1
    pairs = [
        tuple(sorted((words[i], words[j]))) for i, j in find_one_edit_pairs(acceptor)
    ]
    assert sorted(pairs) == all_near_pairs(words)


def test_partition_size_is_bounded_for_long_common_prefix(spark, as_if_large):
    words = [
        *random_words(1, "abé😀", 150, 5),
        *("inter" + "".join(suffix) for suffix in product("abc", repeat=5)),
    ]
    counts_df = vocabulary(spark, ((word, 1) for word in words))
    partition_sizes_df = (
        partition_words_by_prefix(counts_df, 40).groupBy("opening", "width").count()
    )
    assert max(collect_rows(partition_sizes_df, "count"))[0] <= 40
    pairs = [
        tuple(sorted(pair))
        for pair in collect_rows(
            find_similar_word_pairs(counts_df, 40), "word", "near_word"
        )
    ]
    assert sorted(pairs) == all_near_pairs(words)


def test_variants_with_ties_and_long_chains_match_brute_force(spark):
    rng = random.Random(2)
    counts = {
        word: rng.choice([1, 2, 3, 4, 8, 20])
        for word in random_words(2, "abcÉ", 500, 6)
    }
    counts |= {"x" * size: 2**size for size in range(10, 22)} | {
        "y" * 3000: 4,
        "y" * 2999: 2,
        "y" * 3001: 3,
    }
    edge_case_rows = [
        ("zebra", 2),
        ("zebra", 3),
        (None, 5),
        ("zebras", None),
        ("zebro", 0),
    ]
    result = group_variants(
        with_conflicting_columns(
            vocabulary(spark, [*counts.items(), *edge_case_rows]), "form", "opening"
        )
    )
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert_same_rows(collect_rows(result), reference_variants(counts | {"zebra": 5}))


def test_small_corpus_matches_hand_computed_variants(spark):
    texts = [
        "Colour colour, COLOUR. " * 2,
        "color color's 3color",
        "colours " * 12,
        "dolor dolor",
    ]
    texts += ["Écoles écoles"] * 3
    assert sorted(collect_rows(find_spelling_variants(documents(spark, texts)))) == [
        ("color", "colour", "colours", 3, 1, 6),
        ("colour", "colours", "colours", 6, 2, 12),
        ("colours", None, "colours", 12, 1, None),
        ("Écoles", None, "Écoles", 3, 1, None),
        ("écoles", None, "écoles", 3, 1, None),
    ]


def test_counts_edge_case_rows_including_null_and_duplicate_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "stone " * 3),
        (3, "stones"),
        (3, "stones"),
        (3, "stones"),
    ]
    word_counts = Counter(
        word for _, text in rows for word in re.findall("[a-zÀ-ÿ]+", ascii_lower(text))
    )
    expected = reference_variants(
        {word: n for word, n in word_counts.items() if len(word) >= 5 and n >= 3}
    )
    assert_same_rows(
        collect_rows(
            find_spelling_variants(
                with_conflicting_columns(make_documents_df(spark, rows), "word", "n")
            )
        ),
        expected,
    )
    assert len(expected) > 1000


def test_empty_input_returns_no_rows(spark):
    assert find_spelling_variants(documents(spark, [])).isEmpty()
