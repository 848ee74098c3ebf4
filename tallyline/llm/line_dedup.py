"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Implements an exact set-similarity join (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008) using only built-in Spark functions. Each line is represented as a set of word
shingles, ordered from rare to frequent. Similar lines share one of their first few tokens, so only
those prefixes are joined. Length, position and bit signature filters (Sandes et al., "Bitmap filter",
2017) prune most pairs inside the join, and Jaccard similarity is computed for the rest.

Hashing and counting every shingle is expensive, and nearly all are rare. Rare tokens are therefore
ordered by hash, which allows computing a prefix without hashing the remaining shingles. Only lines
whose prefix contains a frequent token have all their tokens counted and sorted by frequency. Similar
lines agree on the ordering, because their first common token is in both prefixes.

All counts use partial aggregation and are joined with plain shuffle joins, so adaptive query
execution can split hot keys. The prefix join is tiled and salted based on the counts. Tables of lines
and documents grow with the corpus, so they use sort-merge joins rather than broadcast joins.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyline.llm.corpus import deduplicate_by_id, read_corpus, stored
from tallyline.llm.sieves import might_contain
from tallyline.operators import joins
from tallyline.operators.lineage import scratch_table

_LINE_KEY_COLUMNS = ["doc_id", "line_no"]
_EARLIER_KEY_COLUMNS = ["earlier_doc_id", "earlier_line_no"]
_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(4)]
_OTHER_WHITESPACE = "\t\v\f\r"
# Long hash arrays do not compress, and ORC writes them faster than Parquet.
_HASH_WRITE_OPTIONS = {"file_format": "orc", "compression": "none"}
# Number of high-order bits a token takes from the hash of its first word.
_LEADING_BITS = 16
# Probes extend the prefix so that similar lines share this many. One common phrase then yields no candidate.
_SHARED_PROBES = 3
# A token is rare if it is a probe of at most this many lines. Comparing a line's signature against
# this many others is cheaper than counting and sorting its tokens.
_RARE = 1024
# Lines that share a token are compared in batches (waves): the initial batch size and its growth factor.
_FIRST_WAVE, _WAVE_GROWTH = 32, 32
# Approximate number of lines per join key within a batch.
_LINES_PER_TILE = 64


def _has_word(line: Column) -> Column:
    """Check whether a line is non-blank. The first character usually suffices, which avoids decoding."""
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.where(_has_word(col("line")))


def _force_evaluation(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark cannot inline it into an interpreted lambda function."""
    return explode_outer(array(value))


def _with_word_hashes(lines: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``line`` with its lowercased word ``hashes`` and ``firsts``, the hashes that start a shingle."""
    line = col("line")
    # Searching and hashing raw bytes avoids decoding each line and looking up each word's collation.
    has_other_whitespace = reduce(or_, map(line.contains, _OTHER_WHITESPACE))
    normalized = when(
        has_other_whitespace, regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(line)
    words = split(lower(normalized), " ").cast("array<binary>")
    hashes = array_remove(
        transform(words, lambda word: xxhash64(word)), xxhash64(lit(b""))
    )
    first_word_hashes = F.slice(
        "hashes", 1, greatest(F.size("hashes") - (shingle_words - 1), lit(1))
    )
    return (
        lines.withColumn("hashes", hashes)
        .drop("line")
        .withColumn("firsts", first_word_hashes)
    )


def _shingle_hash(first: Column, index: Column, shingle_words: int) -> Column:
    """Hash the shingle that starts at word ``index``."""
    shingle = xxhash64(
        *(get("hashes", index + offset) for offset in range(1, shingle_words)), first
    )
    return first.bitwiseXOR(shiftrightunsigned(shingle, _LEADING_BITS))


def _distinct_shingle_hashes(shingle_words: int) -> Column:
    return array_distinct(
        transform(
            "firsts", lambda first, index: _shingle_hash(first, index, shingle_words)
        )
    )


def _max_missing_tokens(size: Column, least: Fraction) -> Column:
    """Return the maximum number of a line's tokens that a matching line can lack."""
    return floor(
        size.cast("bigint") * (least.denominator - least.numerator) / least.denominator
    ).cast("int")


def _with_probes(lines: DataFrame, shingle_words: int, least: Fraction) -> DataFrame:
    """Compute each line's ``digest`` and ``probes``, a slightly extended prefix of its lowest tokens.

    Only shingles whose first word hashes to at most ``cut`` are hashed. If duplicates leave too few
    of them, all of the line's tokens are used instead.
    """

    def hash_if_within_cutoff(first: Column, index: Column) -> Column:
        return call_function(
            "if",
            first <= col("cut"),
            _shingle_hash(first, index, shingle_words),
            lit(None),
        )

    min_probes = F.least(
        _max_missing_tokens(F.size("firsts"), least) + _SHARED_PROBES, F.size("firsts")
    )
    cutoff = get(sort_array("firsts"), min_probes - 1).bitwiseOR(
        (1 << 64 - _LEADING_BITS) - 1
    )
    lines = _with_word_hashes(lines, shingle_words).withColumn(
        "cut", _force_evaluation(cutoff)
    )
    lowest_tokens = array_except(
        transform("firsts", hash_if_within_cutoff), array(lit(None).cast("bigint"))
    )
    probes = when(F.size("lowest") >= min_probes, col("lowest")).otherwise(
        _distinct_shingle_hashes(shingle_words)
    )
    digest = xxhash64("hashes").alias("digest")
    return lines.withColumn("lowest", lowest_tokens).select(
        *_LINE_KEY_COLUMNS, digest, probes.alias("probes")
    )


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate lines by digest and probes, returning the first occurrences and the duplicates' keys."""
    duplicate_digests = stored(
        lines.groupBy("digest").count().where(col("count") > 1), "repeated-lines"
    )
    maybe_duplicate = might_contain(duplicate_digests, "digest")
    candidates = lines.where(maybe_duplicate)
    first = F.min(struct(*_LINE_KEY_COLUMNS, "probes")).alias("first")
    first_occurrences = stored(
        candidates.groupBy("digest", xxhash64("probes")).agg(first).select("first.*"),
        "first-lines",
    )
    duplicate_keys = stored(
        candidates.select(*_LINE_KEY_COLUMNS).join(
            first_occurrences, _LINE_KEY_COLUMNS, "left_anti"
        ),
        "copied-lines",
    )
    return (
        lines.where(~maybe_duplicate).drop("digest").union(first_occurrences),
        duplicate_keys,
    )


def _explode_probes(unique_lines: DataFrame, least: Fraction) -> DataFrame:
    """Return one row per line and probe, with ``needed``, the number of probes a match must share."""
    min_overlap = F.least(
        F.size("probes") - _max_missing_tokens(F.size("probes"), least),
        lit(_SHARED_PROBES),
    )
    return unique_lines.withColumn("needed", min_overlap).select(
        *_LINE_KEY_COLUMNS, "needed", explode_outer("probes").alias("token")
    )


def _build_shared_probe_filter(probes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose ``token`` is a probe of multiple ``lines``.

    When several tokens occur in exactly the same lines, as in near duplicates, only the lowest can be
    a pair's first common token. It represents the group, with the group size as its ``weight``.
    """
    aggregates = count("*").alias("lines"), bit_xor(xxhash64(*_LINE_KEY_COLUMNS)).alias(
        "holders"
    )
    shared_probes = probes.groupBy("token").agg(*aggregates).where(col("lines") > 1)
    representatives = shared_probes.groupBy("holders", "lines").agg(
        F.min("token").alias("token"), count("*").alias("weight")
    )
    representatives = stored(representatives.drop("holders"), "shared-probes")
    maybe_shared = might_contain(representatives, "token")
    return lambda df: df.where(maybe_shared).join(representatives, "token")


def _find_candidate_lines(shared_probes: DataFrame) -> DataFrame:
    """Return lines that share enough probes to be in a matching pair, flagging those with a frequent probe."""
    totals = shared_probes.groupBy(*_LINE_KEY_COLUMNS, "needed").agg(
        F.sum("weight").alias("weight"), F.max("lines").alias("lines")
    )
    candidates = totals.where(col("weight") >= col("needed"))
    return stored(
        candidates.select(
            *_LINE_KEY_COLUMNS, (col("lines") > _RARE).alias("is_crowded")
        ),
        "suspect-lines",
    )


def _token_sets(lines: DataFrame, suspects: DataFrame, shingle_words: int) -> DataFrame:
    """Return the candidate lines with their sorted, distinct ``tokens`` and the ``size`` of that set."""
    candidates = lines.where(might_contain(suspects, *_LINE_KEY_COLUMNS)).join(
        suspects.hint("merge"), _LINE_KEY_COLUMNS
    )
    tokens = sort_array(_distinct_shingle_hashes(shingle_words)).alias("tokens")
    sets = _with_word_hashes(candidates, shingle_words).select(
        *suspects.columns, tokens
    )
    return sets.withColumn("size", F.size("tokens"))


def _compute_signatures(sets: DataFrame) -> DataFrame:
    """Compute line signatures. Each token flips one bit, so Hamming distance is a lower bound on differing tokens."""
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), col("token").bitwiseAND(63).cast("int")
    )
    word_index = pmod(shiftright("token", 6), lit(len(_SIGNATURE_COLUMNS)))
    signature_words = (
        bit_xor((word_index == index).cast("bigint") * bit).alias(name)
        for index, name in enumerate(_SIGNATURE_COLUMNS)
    )
    return (
        sets.select(*_LINE_KEY_COLUMNS, explode_outer("tokens").alias("token"))
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(*signature_words)
    )


def _rare_prefix_tokens(
    sets: DataFrame, filter_shared: Callable[[DataFrame], DataFrame], least: Fraction
) -> DataFrame:
    """Return the rare, shared tokens of each hash-ordered prefix. ``left`` counts tokens from there to the end."""
    prefix = F.slice("tokens", 1, _max_missing_tokens(col("size"), least) + 1)
    tokens = sets.select(
        *_LINE_KEY_COLUMNS, "size", posexplode_outer(prefix).alias("position", "token")
    )
    tokens = tokens.withColumn("left", col("size") - col("position"))
    return filter_shared(tokens).where(col("lines") <= _RARE).drop("position", "weight")


def _frequency_ordered_prefix_tokens(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the shared tokens of each line's prefix, ranked rarest first by frequency within ``sets``."""
    tokens = sets.select(
        *_LINE_KEY_COLUMNS, "size", explode_outer("tokens").alias("token")
    )
    counts = stored(
        tokens.groupBy("token").agg(count("*").alias("lines")).where(col("lines") > 1),
        "token-counts",
    )
    frequency_window = Window.partitionBy(*_LINE_KEY_COLUMNS).orderBy(
        desc("lines"), desc("token")
    )
    ranked = tokens.join(counts, "token").withColumn(
        "left", row_number().over(frequency_window)
    )
    return ranked.where(
        col("size") - col("left") <= _max_missing_tokens(col("size"), least)
    )


def _build_prefix_index(
    sets: DataFrame, filter_shared: Callable[[DataFrame], DataFrame], least: Fraction
) -> DataFrame:
    """Return one row per line and shared prefix token. A prefix has one more token than a match can lack."""
    frequency_prefixes = _frequency_ordered_prefix_tokens(
        sets.where("is_crowded"), least
    ).withColumn("is_reordered", lit(True))
    rare_prefixes = _rare_prefix_tokens(sets, filter_shared, least).withColumn(
        "is_reordered", lit(False)
    )
    return stored(
        frequency_prefixes.unionByName(rare_prefixes).join(
            _compute_signatures(sets), _LINE_KEY_COLUMNS
        ),
        "prefixes",
    )


def _meets_jaccard_threshold(overlap: Column, least: Fraction) -> Column:
    """Check whether ``overlap`` common tokens give a pair a Jaccard similarity of ``least`` or more.

    Doubles represent these products exactly and avoid integer overflow checks on every pair.
    """
    union_size = col("size").cast("double") + col("earlier_size") - overlap
    return overlap.cast("double") * least.denominator >= union_size * least.numerator


def _passes_filters(least: Fraction) -> Column:
    """Check whether a pair passes the length, position and signature filters."""
    signature_diffs = (
        col(name).bitwiseXOR(col(f"earlier_{name}")) for name in _SIGNATURE_COLUMNS
    )
    hamming_distance = sum(bit_count(bits).cast("double") for bits in signature_diffs)
    return (
        _meets_jaccard_threshold(F.least("size", "earlier_size"), least)
        & _meets_jaccard_threshold(F.least("left", "earlier_left"), least)
        & _meets_jaccard_threshold(
            (col("size") - hamming_distance + col("earlier_size")) / 2, least
        )
    )


def _alias_as_earlier(df: DataFrame, *kept: str) -> DataFrame:
    return df.toDF(
        *(name if name in kept else f"earlier_{name}" for name in df.columns)
    )


def _find_candidate_pairs(
    members: DataFrame, pending: DataFrame, batch: range, least: Fraction
) -> DataFrame:
    """Pair pending lines with earlier lines from this batch, keeping the pairs that pass all filters."""
    n_lines = col("lines")
    line_hash = shiftrightunsigned(xxhash64(*_LINE_KEY_COLUMNS), 32)
    approx_rank = floor(line_hash / 2**32 * n_lines)
    n_salts = ceil(n_lines / joins.ROWS_PER_PART)
    earlier = members.where(
        approx_rank.between(batch.start, batch.stop - 1)
    ).withColumns(
        {
            "tile": floor(approx_rank / _LINES_PER_TILE),
            "part": explode(sequence(lit(0), n_salts - 1)),
        }
    )
    last_tile = floor((F.least(n_lines, lit(batch.stop)) - 1) / _LINES_PER_TILE)
    tiles = sequence(lit(batch.start // _LINES_PER_TILE), last_tile)
    later = pending.withColumns({"tile": explode(tiles), "part": line_hash % n_salts})
    join_keys = ["token", "is_reordered", "tile", "part"]
    pairs = later.join(_alias_as_earlier(earlier, *join_keys).hint("merge"), join_keys)
    is_later = expr(
        "doc_id > earlier_doc_id OR doc_id = earlier_doc_id AND line_no > earlier_line_no"
    )
    return (
        pairs.where(is_later & _passes_filters(least))
        .select(*_LINE_KEY_COLUMNS, *_EARLIER_KEY_COLUMNS)
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the distinct keys of the later lines in pairs that meet the Jaccard threshold."""
    line_keys = pairs.select(*_LINE_KEY_COLUMNS).union(
        pairs.select(*_EARLIER_KEY_COLUMNS)
    )
    sets = sets.where(might_contain(line_keys, *_LINE_KEY_COLUMNS)).hint("merge")
    joined = pairs.join(_alias_as_earlier(sets), _EARLIER_KEY_COLUMNS).join(
        sets, _LINE_KEY_COLUMNS
    )
    overlap = F.size(array_intersect("tokens", "earlier_tokens"))
    return stored(
        joined.where(_meets_jaccard_threshold(overlap, least))
        .select(*_LINE_KEY_COLUMNS)
        .distinct(),
        "similar-lines",
    )


def _find_near_duplicate_lines(
    members: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Return the keys of lines in the prefix index ``members`` that match an earlier line.

    One match is enough, so each line is compared with its candidates in growing batches and stops at
    the first match. This avoids generating all pairs of a large near-duplicate cluster, while an
    unmatched line has still been compared with every candidate after the last batch.
    """
    matched = empty_df = members.select(*_LINE_KEY_COLUMNS).limit(0)
    pending, batch = members, range(_FIRST_WAVE)
    while not pending.isEmpty():
        pairs = stored(
            _find_candidate_pairs(members, pending, batch, least), "line-pairs"
        )
        new_matches = empty_df if pairs.isEmpty() else _verified(pairs, sets, least)
        matched = matched.union(new_matches)
        remaining = pending.where(col("lines") > batch.stop).join(
            new_matches, _LINE_KEY_COLUMNS, "left_anti"
        )
        pending = stored(remaining, "undecided-lines")
        batch = range(batch.stop, batch.stop * _WAVE_GROWTH)
    return matched


def repeated_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of each line that matches an earlier one.

    ``docs`` must have unique ids. Lines are ordered by ``doc_id`` and then by position, and the
    earlier line may itself be a duplicate. Lines match at a Jaccard similarity of ``threshold`` or
    more, ignoring case and whitespace. A line shorter than a shingle is a single token, and long
    lines are never truncated. Tokens are compared by 64-bit hash.

    Changing a word changes every shingle that contains it. With the defaults, lines that differ by one
    word in the middle need at least 49 words to match, so short boilerplate with a different name or
    year is kept. ``shingle_words=1`` compares plain word sets and lowers that minimum to 9 words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    with scratch_table(
        _with_probes(_lines(docs), shingle_words, min_similarity), **_HASH_WRITE_OPTIONS
    ) as lines:
        unique_lines, exact_duplicates = _split_exact_duplicates(lines)
        probes = _explode_probes(unique_lines, min_similarity)
        filter_shared = _build_shared_probe_filter(probes)
        candidates = _find_candidate_lines(filter_shared(probes))
    with scratch_table(
        _token_sets(_lines(docs), candidates, shingle_words), **_HASH_WRITE_OPTIONS
    ) as sets:
        return exact_duplicates.union(
            _find_near_duplicate_lines(
                _build_prefix_index(sets, filter_shared, min_similarity),
                sets,
                min_similarity,
            )
        )


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Remove the :func:`repeated_lines` from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Blank lines are neither counted nor removed. Null text stays null, and a document is kept even if
    all its non-blank lines are removed. Rows with a null id are dropped and the rest are deduplicated
    by id. Existing columns with the two count names are replaced, and all others are preserved.
    """
    docs = deduplicate_by_id(docs.drop("n_lines", "n_removed_lines"))
    duplicate_keys = repeated_lines(
        docs.select("doc_id", "text"), threshold, shingle_words
    )
    removals = stored(
        duplicate_keys.groupBy("doc_id").agg(collect_list("line_no").alias("removed")),
        "removals",
    )
    # Documents that definitely have no lines to remove skip the shuffle.
    maybe_affected = might_contain(removals, "doc_id")
    packed = docs.select("doc_id", struct("*").alias("document"))
    joined = packed.where(maybe_affected).join(removals.hint("merge"), "doc_id", "left")
    joined = joined.unionByName(packed.where(~maybe_affected), allowMissingColumns=True)
    joined = joined.withColumn("lines", split("document.text", "\n"))
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_indices, lambda line_no: get("lines", line_no)), "\n"
    )
    text = when(col("removed").isNull(), col("document.text")).otherwise(
        deduplicated_text
    )

    def count_elements(values: Column) -> Column:
        return coalesce(array_size(values), lit(0)).cast("bigint")

    return joined.select(
        col("document").withField("text", text).alias("document"),
        count_elements(F.filter("lines", _has_word)).alias("n_lines"),
        count_elements(col("removed")).alias("n_removed_lines"),
    ).select("document.*", "n_lines", "n_removed_lines")


def query_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its exact and near-duplicate lines removed."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
