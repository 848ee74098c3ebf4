"""Group spelling variants under their canonical form.

Word pairs at edit distance 1 are found by composing three automata: the minimised acceptor of the
vocabulary, a transducer that makes exactly one edit, and the acceptor again. No task holds the full
composition. It is partitioned at its initial state by prefix (the ``opening`` column), the first
few letters that the transducer copies. Each pair has one prefix and each word belongs to only a
few, so each partition builds an acceptor for its own words and enumerates its pairs independently.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from tallyline.llm.automata import Acceptor, find_one_edit_pairs, encode_symbols
from tallyline.llm.corpus import lowercase_ascii, stored
from tallyline.operators.joins import (
    LookupTable,
    join_lookup_table,
    get_shuffle_partitions,
)
from tallyline.operators.lineage import IterationStateTable

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_PAIR_SCHEMA = "word string, n bigint, near_word string, near_n bigint"
_INITIAL_PREFIX_LENGTH = 2


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the ASCII-lowercased texts.

    Null and empty texts produce no rows. Every row is processed regardless of its id, and other
    columns are ignored.
    """
    words = regexp_extract_all(lowercase_ascii(col("text")), lit(pattern), 0)
    return docs.select("doc_id", explode(words).alias("word"))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Build a vocabulary of each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    counts = (
        words.where(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.where(col("n") >= min_count)


def _candidate_prefixes(width: int) -> Column:
    """Return the prefixes ``word`` could share with a word one edit away, deleting at most one character."""
    head = substring("word", 1, width + 1)

    def delete_char_at(position: Column) -> Column:
        return overlay(head, lit(""), position, lit(1))

    return array_distinct(transform(sequence(lit(1), lit(width + 1)), delete_char_at))


def partition_words_by_prefix(
    vocabulary: DataFrame, max_partition_words: int
) -> DataFrame:
    """Return one row per word and candidate prefix (``opening``).

    A prefix with more than ``max_partition_words`` words is split into prefixes of twice the width.
    A prefix shorter than its ``width`` has reached the end of the word and cannot be split, but it
    has at most one word per alphabet letter and position.
    """
    pending = vocabulary.withColumn("opening", lit(""))
    width = _INITIAL_PREFIX_LENGTH
    result = None
    while True:
        members = (
            pending.withColumn("longer", explode(_candidate_prefixes(width)))
            .where(col("longer").startswith(col("opening")))
            .select(
                "word", "n", col("longer").alias("opening"), lit(width).alias("width")
            )
        )
        sizes = members.where(length("opening") == width).groupBy("opening").count()
        oversized = LookupTable(
            sizes.where(col("count") > max_partition_words), "opening", count="count"
        )
        within_limit = oversized.attach(members, "left_anti")
        result = within_limit if result is None else result.unionByName(within_limit)
        if oversized.rows.isEmpty():
            return result
        pending = stored(oversized.attach(members, "left_semi"), "crowded-openings")
        width = 2 * width


def _find_partition_pairs(members: pa.Table) -> pa.Table:
    members = members.sort_by("word")
    prefix, _ = encode_symbols([members["opening"][0].as_py()])
    pairs = find_one_edit_pairs(
        Acceptor(members["word"].to_pylist()), prefix[: members["width"][0].as_py()]
    )
    left, right = (members.take(indices) for indices in pairs.T)
    return pa.table(
        {
            "word": left["word"],
            "n": left["n"],
            "near_word": right["word"],
            "near_n": right["n"],
        }
    )


def find_similar_word_pairs(
    vocabulary: DataFrame, max_partition_words: int = 20_000
) -> DataFrame:
    """Return one row per pair of words that differ by one inserted, deleted or substituted code point.

    ``vocabulary`` must contain distinct, non-null words with their count ``n``, and is read several times.
    The output columns are ``word``, ``n``, ``near_word`` and ``near_n``.
    """
    members = partition_words_by_prefix(
        vocabulary.select("word", "n"), max_partition_words
    )
    # The data is small but compute-heavy. An explicit partition count prevents partition coalescing.
    members = members.repartition(
        get_shuffle_partitions(members.sparkSession), "opening", "width"
    )
    return members.groupBy("opening", "width").applyInArrow(
        _find_partition_pairs, _PAIR_SCHEMA
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word with a form by pointer jumping, doubling the hops each iteration."""
    initial = forms.dropna(subset="form").select(
        "word", col("form").alias("root"), lit(True).alias("moved")
    )
    state = IterationStateTable(initial)
    while not state.rows.where("moved").isEmpty():
        next_roots = state.rows.select(
            col("word").alias("root"), col("root").alias("onward")
        )
        updated = join_lookup_table(
            state.rows.where("moved"), next_roots, "root"
        ).select(
            "word",
            coalesce("onward", "root").alias("root"),
            col("onward").isNotNull().alias("moved"),
        )
        state.replace(updated.union(state.rows.where("NOT moved")))
    return state.rows.drop("moved")


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 2, max_partition_words: int = 20_000
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` in the vocabulary.

    ``n_near`` counts the neighbours at edit distance 1. The most frequent one, with ties broken by lowest
    code point, is the canonical ``form`` if it occurs at least ``min_ratio`` times as often as the word;
    otherwise ``form`` is null. ``root`` is the end of the chain of forms, or the word itself if it has none.

    Counts of duplicate words are summed, rows without a word or a positive ``n`` are dropped, and other
    columns are ignored. Words may be of any length. An empty vocabulary gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    valid_words = vocabulary.where(col("word").isNotNull() & (col("n") > 0))
    words = stored(valid_words.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")

    def build_edge(
        word_column: str, neighbour_column: str, count_column: str
    ) -> Column:
        sort_key = struct(
            (-col(count_column)).alias("minus_n"), col(neighbour_column).alias("word")
        )
        return struct(col(word_column).alias("word"), sort_key.alias("near"))

    symmetric_edges = array(
        build_edge("word", "near_word", "near_n"), build_edge("near_word", "word", "n")
    )
    neighbours = (
        find_similar_word_pairs(words, max_partition_words)
        .select(inline(symmetric_edges))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("near").alias("best"))
    )
    best_count = -col("best.minus_n")
    meets_min_ratio = best_count >= min_ratio * col("n")
    forms = words.join(neighbours, "word", "left").select(
        "word",
        when(meets_min_ratio, col("best.word")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(meets_min_ratio, best_count).alias("form_n"),
    )
    forms = stored(forms, "forms")
    resolved = forms.join(_resolve_roots(forms), "word", "left")
    return resolved.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Find spelling variants in a corpus using :func:`extract_words` and :func:`group_variants`."""
    return group_variants(count_words(extract_words(docs), min_length, min_count))
