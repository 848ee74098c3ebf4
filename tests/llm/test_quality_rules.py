from collections import Counter

from pyspark.sql.functions import col

from tallyline.llm.measures import compute_text_metrics_sql
from tallyline.llm.quality_rules import (
    BASE_POLICY,
    LEDGER_METRICS,
    RULES,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
    evaluate_rules,
    filter_by_policy,
    filter_edited_by_policy,
    query_quality_rules,
    rule_mask,
)
from tallyline.llm.corpus import read_corpus
from tests.helpers import get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def measured(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_reference(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_words", "failures"
    )
    assert collect_by_id(evaluate_rules(docs), *BASE_METRIC_COLUMNS) == dict(
        enumerate(map(measured, EDGE_CASE_TEXTS))
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = collect_by_id(read_corpus(spark, sample_dir), "text")
    result = query_quality_rules(spark, sample_dir)
    assert collect_by_id(result, *BASE_METRIC_COLUMNS) == {
        doc_id: measured(text) for doc_id, text in texts.items()
    }
    for row in result.join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    ).collect():
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)


def test_applies_rule_thresholds_and_policies(spark):
    boundary_text = f"a b c d e {prose(2, 40)} a b c d e"
    texts = [
        prose(1, 10),
        prose(1, 9),
        boundary_text,
        boundary_text.replace(" ", "", 6)[4:] + " a b c d e",
        None,
    ]
    texts += [
        prose(3, 20).upper(),
        prose(4, 20).replace(" ", " | "),
        "\n".join([prose(5, 3)] * 2 + [prose(6, 9)]),
    ]
    ledger = build_ledger(documents(spark, texts))
    assert collect_by_id(apply_policy(ledger), "kept", "failed_rules") == {
        0: (True, []),
        1: (False, ["too_short"]),
        2: (True, []),
        3: (False, ["repeated_passages"]),
        4: (False, ["too_short"]),
        5: (False, ["shouting"]),
        6: (False, ["symbols"]),
        7: (True, ["repeated_lines"]),
    }
    assert collect_rows(
        apply_policy(ledger, BASE_POLICY).where("NOT kept"), "doc_id"
    ) == [(1,), (3,), (4,)]


def test_ablations_count_documents_recovered_by_disabling_each_rule(spark):
    failure_patterns = [
        [],
        ["symbols"],
        ["symbols"],
        ["symbols", "shouting"],
        ["digits"],
        ["digits", "long_words"],
    ]
    ledger = spark.createDataFrame(
        [(rule_mask(rule_names), 10) for rule_names in failure_patterns],
        "failures long, n_words long",
    )
    policy = QualityPolicy(
        "trial",
        fatal=("symbols", "shouting"),
        minor=("digits", "long_words"),
        tolerated=1,
    )
    result = {
        row.rule: tuple(row[2:])
        for row in compute_rule_ablations(ledger, policy).collect()
    }
    assert result == dict.fromkeys(RULES, (0, 0, 0, 0)) | {
        "symbols": (3, 2, 20, rule_mask(["shouting"])),
        "shouting": (1, 0, 0, rule_mask(["symbols"])),
        "digits": (2, 1, 10, rule_mask(["long_words"])),
        "long_words": (1, 1, 10, rule_mask(["digits"])),
    }


def test_filter_preserves_passing_rows_and_evaluates_udf_once(spark):
    valid_text = prose(1, 30)
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(None, valid_text), (1, valid_text), (1, valid_text), (2, None)]
        ),
        "failures",
    )
    filtered_df = filter_by_policy(docs)
    assert filtered_df.schema == docs.schema and collect_rows(
        filtered_df, "doc_id"
    ) == [(None,), (1,), (1,)]
    assert get_query_plan(filtered_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(filtered_df)


def test_handles_empty_input(spark):
    ledger = build_ledger(documents(spark, []))
    assert apply_policy(ledger).isEmpty() and compute_rule_ablations(ledger).isEmpty()


def test_sql_metrics_and_edited_text_filter_match_udf_results(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "1 22 ?! é- _ 😀!",
        "A A A b " * 9,
        *(prose(seed, 12 + seed, "a") for seed in range(40)),
    ]
    docs = documents(spark, texts)
    assert collect_by_id(
        compute_text_metrics_sql(docs), *LEDGER_METRICS
    ) == collect_by_id(build_ledger(docs), *LEDGER_METRICS)
    conflicting_df = with_conflicting_columns(docs, "edited", "words", "n_words")
    filtered_df = filter_edited_by_policy(conflicting_df, col("doc_id") > 1)
    assert filtered_df.columns == conflicting_df.columns
    assert collect_by_id(filtered_df, "text") == collect_by_id(
        filter_by_policy(docs), "text"
    ) | {0: None, 1: ""}
