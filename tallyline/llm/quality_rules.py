"""Heuristic quality rules, with results stored in a ledger of metrics and failure bitmasks.

Reading the text is the expensive part, so every rule is evaluated once and its outcome stored as
one bit. Policies and analyses such as rule ablations then need only the ledger.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from tallyline.llm.corpus import read_corpus, stored
from tallyline.llm.measures import (
    TEXT_METRICS,
    compute_text_metrics_sql,
    compute_text_metrics,
    is_duplicate_line,
)
from tallyline.llm.texts import Texts, is_space, with_text_columns

LEDGER_METRICS = (*TEXT_METRICS, "n_lines", "n_dup_lines")


def _above_percent(
    numerator_col: str, percent: int, denominator_col: str
) -> Callable[[], Column]:
    return lambda: 100 * col(numerator_col) > percent * col(denominator_col)


def _below_percent(
    numerator_col: str, percent: int, denominator_col: str
) -> Callable[[], Column]:
    return lambda: 100 * col(numerator_col) < percent * col(denominator_col)


# Failure condition for each rule. Append only: a rule's position is its bit index in stored ledgers.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: col("n_words") < 10,
    "repeated_passages": _above_percent("n_repeat_words", 20, "n_words"),
    "symbols": _above_percent("n_symbols", 25, "n_words"),
    "letterless_words": _above_percent("n_letterless_words", 50, "n_words"),
    "shouting": _above_percent("n_capitals", 60, "n_letters"),
    "stuttering": _above_percent("n_echo_words", 30, "n_words"),
    "repeated_lines": _above_percent("n_dup_lines", 30, "n_lines"),
    "short_words": _below_percent("word_chars", 250, "n_words"),
    "long_words": _above_percent("word_chars", 1500, "n_words"),
    "digits": _above_percent("n_digits", 30, "word_chars"),
    "small_vocabulary": _below_percent("n_distinct_words", 10, "n_words"),
}


def rule_mask(names: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Reject a document that fails any ``fatal`` rule or more than ``tolerated`` of the ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_failures = bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy("1", fatal=("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    "2",
    fatal=(*BASE_POLICY.fatal, "symbols", "letterless_words", "shouting", "stuttering"),
    minor=("repeated_lines", "short_words", "long_words", "digits", "small_vocabulary"),
    tolerated=1,
)


def _compute_document_metrics(texts: Texts) -> dict[str, np.ndarray]:
    lines, doc_indices = texts.lines()
    has_word = lines.count(~is_space(lines.data)) > 0
    is_duplicate = has_word & is_duplicate_line(lines, doc_indices)
    return compute_text_metrics(texts) | {
        "n_lines": np.bincount(doc_indices[has_word], minlength=len(texts)),
        "n_dup_lines": np.bincount(doc_indices[is_duplicate], minlength=len(texts)),
    }


def _failure_bitmask() -> Column:
    bits = [
        when(condition(), rule_mask([name])).otherwise(0)
        for name, condition in RULES.items()
    ]
    return sum(bits, lit(0).cast("bigint"))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the :data:`LEDGER_METRICS` columns and a ``failures`` bitmask with one bit set per failed rule.

    Blank lines are not counted. A null or empty text has 0 for every metric and fails only
    ``too_short``. A ratio exactly at its threshold passes. Rows are evaluated independently, so
    duplicates are preserved. Existing columns with these names are replaced, and all others are kept.
    """
    schema = ", ".join(f"{name} bigint" for name in LEDGER_METRICS)
    return with_text_columns(docs, schema, _compute_document_metrics).withColumn(
        "failures", _failure_bitmask()
    )


def build_ledger(docs: DataFrame) -> DataFrame:
    """Build the ledger for storage: ``doc_id`` plus the columns added by :func:`evaluate_rules`."""
    return evaluate_rules(docs.select("doc_id", "text")).drop("text")


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` applied, and the names of the ``failed_rules``."""
    failures = col("failures")
    failed_rule_names = [
        when(failures.bitwiseAND(rule_mask([name])) != 0, name) for name in RULES
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rule_names)),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failing documents, and the extra documents and words ``policy`` would keep without it.

    ``failed_with`` is a bitmask of the other rules that fail together with this one on any document.
    The ledger is first aggregated to one row per distinct failure bitmask.
    """
    failures, bit = col("failures"), col("bit")
    counts_by_mask = ledger.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_bits = create_map(
        *(lit(value) for name in RULES for value in (name, rule_mask([name])))
    )
    other_failures = failures.bitwiseAND(bitwise_not(bit))
    fails_rule = other_failures != failures
    newly_kept = policy.keeps(other_failures) & ~policy.keeps(failures)
    return (
        counts_by_mask.select("*", explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule", "bit")
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("failed_docs"),
            F.sum(when(newly_kept, col("docs")).otherwise(0)).alias("rescued_docs"),
            F.sum(when(newly_kept, col("words")).otherwise(0)).alias("rescued_words"),
            bit_or(when(fails_rule, other_failures).otherwise(0)).alias("failed_with"),
        )
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns unchanged and without a shuffle."""
    evaluated = evaluate_rules(docs.select(struct("*").alias("document"), "text"))
    return evaluated.where(policy.keeps(col("failures"))).select("document.*")


def filter_edited_by_policy(
    docs: DataFrame, is_edited: Column, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Drop edited rows that now fail ``policy`` and keep the rest unchanged, using only built-in functions."""
    columns = (
        struct("*").alias("document"),
        is_edited.alias("edited"),
        when(is_edited, col("text")).alias("text"),
    )
    with_metrics = compute_text_metrics_sql(docs.select(*columns))
    return with_metrics.where(~col("edited") | policy.keeps(_failure_bitmask())).select(
        "document.*"
    )


def query_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and its results under the base and current policies."""
    ledger = stored(build_ledger(read_corpus(spark, data_dir)), "rule-ledger")
    return apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "policy_version",
        "failures",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def query_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many more documents and words the current policy would keep without each rule."""
    return compute_rule_ablations(build_ledger(read_corpus(spark, data_dir)))
