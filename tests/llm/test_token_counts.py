from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyline.llm.corpus import read_corpus
from tallyline.llm.token_counts import (
    attribute_tokens,
    fields,
    split_paragraphs,
    query_role_token_counts,
    query_token_counts,
    count_tokens_by_role,
)
from tallyline.llm.vocabularies import read_vocabulary
from tests.comparison import assert_same_rows
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "doc_id",
    "section_no",
    "start",
    "n_chars",
    "n_tokens",
    "n_crossing_tokens",
    "doc_tokens",
)
TURNS_SCHEMA = "conv_id long, role string, text string"
ANCHORS = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end) // 2,
    "last": lambda start, end: end - 1,
}


@pytest.fixture(scope="module")
def attributed():
    """Return a function that builds expected rows from Hugging Face token offsets for the same vocabulary."""
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None

    def build_expected_rows(
        doc_id: int, parts: list[str], rule: str = "last"
    ) -> list[tuple]:
        starts = [0, *accumulate(map(len, parts))]
        spans = tokenizer.encode("".join(parts)).offsets
        token_counts = Counter()
        crossing_counts = Counter()
        for start, end in spans:
            section = bisect_right(starts, ANCHORS[rule](start, end)) - 1
            token_counts[section] += 1
            crossing_counts[section] += bisect_right(starts, start) != bisect_right(
                starts, end - 1
            )
        return [
            (
                doc_id,
                i,
                starts[i],
                len(part),
                token_counts[i],
                crossing_counts[i],
                len(spans),
            )
            for i, part in enumerate(parts)
        ]

    return build_expected_rows


def split_lines(text: str | None) -> list[str]:
    *terminated_lines, remainder = (text or "").split("\n")
    return [f"{line}\n" for line in terminated_lines] + [remainder] * (
        bool(remainder) or not terminated_lines
    )


@pytest.mark.parametrize("rule", ANCHORS)
def test_tokens_spanning_fields_follow_attribution_rule(spark, attributed, rule):
    pairs = [
        ("inter", "national"),
        ("ends with a space ", "next"),
        (None, "😀中"),
        ("é😀", ""),
        ("th", "e"),
    ]
    docs = spark.createDataFrame(
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    result = attribute_tokens(docs, fields(prompt="a", reply="b", end=lit("\n")), rule)
    expected = [
        row
        for doc_id, (a, b) in enumerate(pairs)
        for row in attributed(doc_id, [a or "", b, "\n"], rule)
    ]
    assert_same_rows(collect_rows(result, *COUNT_COLUMNS), expected)
    assert set(collect_rows(result, "section_no", "name")) == {
        (0, "prompt"),
        (1, "reply"),
        (2, "end"),
    }


def test_paragraph_token_counts_for_edge_case_rows(spark, attributed):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a\n\n\nb"), (3, "one")]
    result = attribute_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "parts", "names"),
        split_paragraphs(),
    )
    assert_same_rows(
        collect_rows(result, *COUNT_COLUMNS),
        [row for doc_id, text in rows for row in attributed(doc_id, split_lines(text))],
    )


def test_tokenizes_long_whitespace_run(spark):
    result = attribute_tokens(
        documents(spark, [" " * 1_200_000 + "end"]), split_paragraphs()
    )
    assert collect_rows(result, "n_tokens") == [(1_200_000,)]


def test_query_matches_reference_on_sample_data(spark, sample_dir, attributed):
    texts = collect_rows(read_corpus(spark, sample_dir), "doc_id", "text")
    expected = [
        row for doc_id, text in texts for row in attributed(doc_id, split_lines(text))
    ]
    assert_same_rows(
        collect_rows(query_token_counts(spark, sample_dir), *COUNT_COLUMNS), expected
    )


def reference_role_totals(
    attributed, turns: list[tuple], rule: str = "last"
) -> list[tuple]:
    groups = defaultdict(list)
    for conv_id, role, text in turns:
        *_, token_counts, crossing_counts, _ = zip(
            *attributed(conv_id, [role or "", ": ", text or "", "\n"], rule)
        )
        groups[conv_id, role].append(
            (token_counts[2], sum(token_counts) - token_counts[2], sum(crossing_counts))
        )
    return [
        (
            *key,
            len(turn_counts),
            *map(sum, zip(*turn_counts)),
            max(n_text + n_template for n_text, n_template, _ in turn_counts),
        )
        for key, turn_counts in groups.items()
    ]


@pytest.mark.parametrize(("rule", "text_tokens"), [("last", 2), ("first", 1)])
def test_role_token_counts_for_edge_case_turns(spark, attributed, rule, text_tokens):
    # These chat turns are synthetic test data.
    turns = [
        (1, "assistant", "Hello there"),
        (1, "user", "Hi"),
        (1, "user", "Hi"),
        (1, None, "x"),
        (None, "", None),
    ]
    turns += [(2, "user", text) for text in EDGE_CASE_TEXTS[:9]]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turns, TURNS_SCHEMA), "doc_id", "name", "n_turns"
    )
    result = collect_rows(count_tokens_by_role(turns_df, rule=rule))
    assert_same_rows(result, reference_role_totals(attributed, turns, rule))
    assert [row[3] for row in result if row[1] == "assistant"] == [text_tokens]


def test_role_token_counts_for_sample_conversations(spark, sample_dir, attributed):
    turns = collect_rows(
        read_corpus(spark, sample_dir, "conversations"), "conv_id", "role", "text"
    )
    expected = reference_role_totals(attributed, turns)
    assert_same_rows(collect_rows(query_role_token_counts(spark, sample_dir)), expected)
    assert sum(row[5] for row in expected) > len(turns) / 2


def test_empty_input_returns_no_rows(spark):
    assert attribute_tokens(documents(spark, []), split_paragraphs()).isEmpty()
    assert count_tokens_by_role(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
