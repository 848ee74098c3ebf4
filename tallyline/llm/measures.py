"""Text quality metrics, computed the same way for whole documents and individual lines."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyline.llm.texts import (
    Texts,
    Words,
    to_binary_array,
    is_between,
    factorize_pairs,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Metrics returned by :func:`compute_text_metrics`. Characters are code points; all non-ASCII ones count as letters.
TEXT_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "characters in words",
    "n_symbols": "characters among SYMBOLS",
    "n_repeat_words": "words in runs of REPEAT_WINDOW words that occur twice or more",
    "n_letters": "letters",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_letterless_words": "words without a letter",
    "n_echo_words": "words equal to the word before",
    "n_distinct_words": "different words",
}


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask of each id's first occurrence. Ids must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(words: Words, text_word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated windows. Windows are factorised one word at a time, pruning unique ones at each step."""
    starts = words.windows(REPEAT_WINDOW)
    window_ids = text_word_ids[starts]
    for offset in range(1, REPEAT_WINDOW + 1):
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
        if offset < REPEAT_WINDOW:
            window_ids = factorize_pairs(window_ids, text_word_ids[starts + offset])
    mask = np.zeros(len(text_word_ids), bool)
    mask[(starts[:, None] + np.arange(REPEAT_WINDOW)).ravel()] = True
    return mask


def compute_text_metrics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the :data:`TEXT_METRICS` for each text."""
    data, words = texts.data, Words(texts)
    text_word_ids = factorize_pairs(words.owners, words.ids)
    is_uppercase = is_between(data, "A", "Z")
    is_letter = is_uppercase | is_between(data, "a", "z") | (data >= 0xC0)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=len(texts))

    return {
        "n_words": words.counts,
        "word_chars": texts.count(words.inside & (data & 0xC0 != 0x80)),
        "n_symbols": texts.count(is_symbol),
        "n_repeat_words": count_words(_in_repeated_window(words, text_word_ids)),
        "n_letters": texts.count(is_letter),
        "n_capitals": texts.count(is_uppercase),
        "n_digits": texts.count(is_between(data, "0", "9")),
        "n_letterless_words": count_words(
            ~np.logical_or.reduceat(is_letter, words.starts)
        ),
        "n_echo_words": count_words(np.diff(text_word_ids, prepend=-1) == 0),
        "n_distinct_words": count_words(_is_first_occurrence(text_word_ids)),
    }


def is_duplicate_line(lines: Texts, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of lines that duplicate an earlier line in the same document."""
    line_ids = pc.dictionary_encode(
        to_binary_array(lines.data, lines.offsets)
    ).indices.to_numpy()
    return ~_is_first_occurrence(factorize_pairs(doc_indices, line_ids))


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so Spark does not inline their expressions at each use."""
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def compute_text_metrics_sql(df: DataFrame) -> DataFrame:
    """Add the :data:`TEXT_METRICS`, ``n_lines`` and ``n_dup_lines`` for ``text`` using only built-in Spark functions.

    Slower than :func:`compute_text_metrics`; intended for jobs that run no Python on the executors.
    """
    non_letter_pattern = r"[\p{ASCII}&&[^A-Za-z\s]]"
    text = coalesce("text", lit(""))
    tokenized = _with_columns_evaluated_once(
        df,
        words=regexp_extract_all(text, lit(r"\S+"), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
    )
    n_windows = greatest(size("words") - REPEAT_WINDOW + 1, lit(0))
    windows = arrays_zip(
        *(F.slice("words", offset + 1, n_windows) for offset in range(REPEAT_WINDOW))
    )
    tokenized = _with_columns_evaluated_once(
        tokenized, windows=transform(windows, lambda window: xxhash64(window))
    )
    indexed_windows = transform(
        "windows",
        lambda window, index: struct(window.alias("window"), index.alias("at")),
    )
    has_repeats = size(array_distinct("windows")) < size("windows")
    tokenized = _with_columns_evaluated_once(
        tokenized, in_order=when(has_repeats, sort_array(indexed_windows))
    )

    def is_repeated(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            [get("in_order", index + offset)["window"] for offset in (-1, 1)]
        )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    repeated_positions = transform(
        F.filter("in_order", is_repeated)["at"],
        lambda start: sequence(start, start + REPEAT_WINDOW - 1),
    )
    word_chars = length(array_join("words", ""))
    metrics = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_matches(f"[{SYMBOLS.decode()}]"),
        "n_repeat_words": coalesce(
            array_size(array_distinct(flatten(repeated_positions))), lit(0)
        ),
        "n_letters": word_chars - count_matches(non_letter_pattern),
        "n_capitals": count_matches("[A-Z]"),
        "n_digits": count_matches("[0-9]"),
        "n_letterless_words": count_matches(rf"(?<!\S){non_letter_pattern}++(?!\S)"),
        "n_echo_words": size(
            F.filter("words", lambda word, index: word == get("words", index - 1))
        ),
        "n_distinct_words": size(array_distinct("words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    metrics = {name: value.cast("bigint") for name, value in metrics.items()}
    return _with_columns_evaluated_once(tokenized, **metrics).select(
        *df.columns, *metrics
    )
