"""Sentence-based licence detection using only built-in Spark functions.

Implements German et al., "A sentence-matching method for automatic license identification of
source code files" (2010). Legal sentences are normalised and mapped to the identifiers of known
sentences, then ordered rules map identifier sequences to licences. A licence is not reported if it
is only mentioned, is negated, or has missing or out-of-order clauses.

No pattern rescans the text from multiple start positions, so run time is linear in text length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from tallyline.llm import license_rules as known
from tallyline.llm.corpus import read_corpus

# A key phrase may wrap across comment lines.
KEYWORD_SCAN_PATTERN = known.KEYWORD_PATTERN.replace(" ", r"\W+")
# Licence headers are wrapped, so a single line break does not end a sentence. A tag line is its own sentence.
TAG_LINE_PATTERN = r"(?im)^[^\w\n]{0,12}(?:spdx-license-identifier:|licen[cs]e:|copyright (?:\(c\)|©|\d)).*$"
SENTENCE_END_PATTERN = (
    r"[.!?]\s+(?!\d+\.\d)|:(?<=(?i:met|conditions|restrictions):)\s|\n[^\w\n]{0,12}\n"
)

# Anchors at the end of the previous match, so list items are matched consecutively.
_CONTINUATION_ANCHOR = r"\G(?!\A)"
_NAME_PATTERN = rf"({'|'.join(known.NAME_PATTERNS.values())})\b(?!\.\d)(?: (?:{known.NAME_SUFFIXES})\b)*+"
_GRANTED_LICENSE_PATTERN = rf"(?:{known.GRANT_PATTERN}|{_CONTINUATION_ANCHOR}(?: (?:{known.CONJUNCTIONS})\b)*+)(?: (?:{known.ARTICLES})\b)*+ {_NAME_PATTERN}"
_TITLE_PATTERN = rf"^(?:the )?{_NAME_PATTERN}{known.TITLE_SUFFIX_PATTERN}$"
_NEGATION_PATTERN = rf"\b(?:{known.NEGATIONS})\b.*?(?= (?:{known.CONTRASTS})\b|$)"
_SPDX_TAG_PATTERN = (
    rf"(?i)(?:spdx-license-identifier:|{_CONTINUATION_ANCHOR}[ )]*+(?:with ++[\w.-]++[ )]*+)?(?:or|and)\b)"
    r"[ \t(]*+(\w(?:[.-]?\w)*+\+?)"
)


def _normalize_sentence(sentence: Column) -> Column:
    normalized = regexp_replace(lower(sentence), r"n['’]t\b", " not")
    normalized = regexp_replace(
        normalized, r"[^\p{L}\p{N}.+©]+|(?<!\d)\.|\.(?!\d)", " "
    )
    normalized = trim(regexp_replace(normalized, " +", " "))
    for variant, canonical in known.SPELLING_REPLACEMENTS:
        normalized = regexp_replace(normalized, variant, canonical)
    return normalized


def _first_matching_key(value: Column, patterns: dict[str, str]) -> Column:
    """Return the key of the first pattern found in ``value``, or null if none match."""
    return coalesce(
        *(when(value.rlike(pattern), key) for key, pattern in patterns.items())
    )


def _resolve_license_name(name: Column) -> Column:
    return _first_matching_key(
        name,
        {
            license: f"^(?:{pattern})$"
            for license, pattern in known.NAME_PATTERNS.items()
        },
    )


def _normalize_spdx_id(tag: Column) -> Column:
    """Convert a known SPDX identifier to its current form and case, leaving unknown ones unchanged."""
    current_id = regexp_replace(lower(tag), r"^([al]?gpl|gfdl)-\d\.\d$", "$0-only")
    canonical_ids = create_map(
        *(
            lit(form)
            for license in known.NAME_PATTERNS
            for form in (license.lower(), license)
        )
    )
    return coalesce(
        try_element_at(canonical_ids, regexp_replace(current_id, r"\+$", "-or-later")),
        tag,
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return a sentence's identifiers. Tags, titles and grants produce one per named licence."""
    normalized = sentence["words"]
    without_negated_clauses = regexp_replace(normalized, _NEGATION_PATTERN, "not")

    def extract_license_ids(
        prefix: str, text: Column, pattern: str, resolve=_resolve_license_name
    ) -> Column:
        names = array_distinct(regexp_extract_all(text, lit(pattern), 1))
        return when(
            text.rlike(pattern),
            transform(names, lambda name: concat(lit(prefix), resolve(name))),
        )

    def match_sentence_ids(
        patterns: dict[str, str], text: Column = normalized
    ) -> Column:
        return split(_first_matching_key(text, patterns), " ")

    return coalesce(
        extract_license_ids(
            "tag:", sentence["text"], _SPDX_TAG_PATTERN, _normalize_spdx_id
        ),
        match_sentence_ids(known.CLAUSE_PATTERNS),
        extract_license_ids("title:", normalized, _TITLE_PATTERN),
        extract_license_ids(
            "grant:", without_negated_clauses, _GRANTED_LICENSE_PATTERN
        ),
        match_sentence_ids(
            {"public-domain": known.DEDICATION_PATTERN}, without_negated_clauses
        ),
        match_sentence_ids(
            known.NOTICE_PATTERNS
            | {
                "denial": f"{_GRANTED_LICENSE_PATTERN}|{known.DEDICATION_PATTERN}",
                "unknown": "^",
            }
        ),
    )


def license_sentences(text: Column) -> Column:
    """Return the identifiers of a text's legal sentences, in order. Most texts need only one regex search."""
    sentences = split(
        regexp_replace(text, TAG_LINE_PATTERN, "\n\n$0\n\n"), SENTENCE_END_PATTERN
    )
    legal_sentences = F.filter(
        sentences, lambda sentence: sentence.rlike(KEYWORD_SCAN_PATTERN)
    )
    legal_sentences = transform(
        legal_sentences,
        lambda sentence: struct(
            sentence.alias("text"), _normalize_sentence(sentence).alias("words")
        ),
    )
    return when(
        text.rlike(KEYWORD_SCAN_PATTERN),
        flatten(transform(legal_sentences, _classify_sentence)),
    ).otherwise(array())


def detect_licenses(sentence_ids: Column) -> Column:
    """Apply the rules to a sequence of sentence identifiers and return the sorted, distinct licences."""
    sequence = array_join(sentence_ids, " ")
    for rule_pattern, license in known.RULES:
        sequence = regexp_replace(
            sequence, rf"(?<!\S){rule_pattern}(?!\S)", f"<{license}>"
        )
    return sort_array(array_distinct(regexp_extract_all(sequence, lit("<([^>]+)>"), 1)))


def most_restrictive_category(licenses: Column) -> Column:
    """Return the most restrictive category among ``licenses``, or null if the array is empty."""
    categories = transform(
        licenses,
        lambda license: coalesce(
            _first_matching_key(license, known.CATEGORIES), lit("unknown")
        ),
    )
    return get(array_intersect(lit(list(known.RESTRICTIVENESS_ORDER)), categories), 0)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and the most restrictive ``license_category``.

    The category is ``unknown`` when a text needs review: its legal sentences match no licence, or it
    is tagged with an uncategorised one. It is ``none`` when there are no legal sentences, including
    null and empty texts. Texts and sentences may be any length. Rows are scanned independently, so
    duplicates are preserved and no shuffle is needed. Existing columns with these names are replaced.
    """
    sentence_ids = col("license_sentences")
    fallback_category = when(size(sentence_ids) > 0, "unknown").otherwise("none")
    return (
        docs.withColumn("license_sentences", license_sentences(col("text")))
        .withColumn("licenses", detect_licenses(sentence_ids))
        .withColumn(
            "license_category",
            coalesce(most_restrictive_category(col("licenses")), fallback_category),
        )
    )


def query_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, licence category and supporting sentence identifiers."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("license_sentences", " ").alias("license_sentences"),
    )
