"""Learning URL templates, such as ``/media/{number}/card.jpg?w={number}``, from the traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    inline,
    left,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tallyline.functions.web import query_string, url_path
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.sources.tables import read_table


def _placeholder(value: Column, keep_extension: Column) -> Column:
    """Map ``value`` to ``{number}`` or ``{text}``, optionally keeping its file extension."""
    extension = when(
        keep_extension, regexp_extract(value, r"(?<=.)\.[A-Za-z]\w{0,4}\z", 0)
    )
    extension = coalesce(extension, lit(""))
    stem = left(value, length(value) - length(extension))
    return concat(
        when(stem.rlike(r"^[0-9]+\z"), "{number}").otherwise("{text}"), extension
    )


def _with_sections(urls: DataFrame, min_share: float) -> DataFrame:
    """Add each URL's path ``segments`` and its ``section``, the template of its top-level prefix.

    Top-level paths mix real routes with arbitrary scanner probes, so each prefix is kept as a
    literal only if its own share of requests reaches ``min_share``.
    """
    segments = split(url_path(col("url")), "/")
    parsed = urls.withColumns(
        {"segments": segments, "start": array_join(F.slice(segments, 1, 2), "/")}
    )
    total_requests = urls.agg(F.sum("requests")).scalar()
    common_prefixes = (
        parsed.groupBy("start")
        .agg(F.sum("requests").alias("requests"))
        .where(col("requests") >= total_requests * min_share)
        .select("start", lit(True).alias("is_common"))
    )
    placeholder = _placeholder(substring_index("start", "/", -1), lit(True))
    is_literal = col("is_common") & ~placeholder.startswith("{number}")
    prefix = (
        when(size("segments") == 1, "")
        .when(col("start").startswith("/"), "/")
        .otherwise("{text}/")
    )
    section = when(is_literal | (col("start") == "/"), col("start")).otherwise(
        concat(prefix, placeholder)
    )
    # Safe to broadcast: there are at most 1 / min_share common prefixes.
    return parsed.join(broadcast(common_prefixes), "start", "left").withColumn(
        "section", section
    )


def _tokenize_urls(urls: DataFrame) -> DataFrame:
    """Explode each URL into one row per token: its section, remaining path segments and query parameters.

    ``lead`` is the text preceding the token's ``value``. Tokens share a ``slot`` if they have the
    same position in paths of equal length, or the same parameter name.
    """

    def build_token(
        order: Column, slot: Column, prefix: Column, value: Column
    ) -> Column:
        fields = {"order": order, "slot": slot, "lead": prefix, "value": value}
        return struct(*(column.alias(name) for name, column in fields.items()))

    def parse_segment(text: Column, index: Column) -> Column:
        return build_token(
            index + 1, concat_ws("/", index, size("segments")), lit("/"), text
        )

    def parse_parameter(text: Column) -> Column:
        name = regexp_extract(text, "^[^=]*=|", 0)
        value = substr(text, length(name) + 1)
        return build_token(lit(None), concat(lit("?"), name), name, value)

    section = build_token(lit(0), lit(None), col("section"), lit(""))
    segments = transform(F.slice("segments", 3, size("segments")), parse_segment)
    parameters = transform(
        array_remove(split(query_string(col("url")), "&"), ""), parse_parameter
    )
    return urls.select(
        "url",
        "requests",
        "total_bytes",
        "section",
        inline(concat(array(section), segments, parameters)),
    ).withColumn("placeholder", _placeholder(col("value"), col("order").isNotNull()))


def infer_url_templates(
    urls: DataFrame,
    min_share: float = 0.03,
    min_coverage: float = 0.8,
    min_count: int = 3,
    min_section_share: float = 0.001,
) -> DataFrame:
    """Add a ``template`` column to rows of ``url``, ``requests`` and ``total_bytes``.

    Within a section, a value of a path segment or parameter is common if it has at least
    ``min_count`` requests and ``min_share`` of the total. Common values are kept as literals only
    if their combined share reaches ``min_coverage``; otherwise they are treated as popular values
    of a variable. Rare values and numbers always become placeholders. Query parameters are sorted
    because their order is not significant.
    """
    tokens = checkpoint(_tokenize_urls(_with_sections(urls, min_section_share)))
    slot_keys = ["section", "slot", "placeholder"]
    count = col("uses")
    total = col("all_uses")
    value_counts = checkpoint(
        tokens.where((col("value") != "") & col("placeholder").startswith("{text}"))
        .groupBy(*slot_keys, "value")
        .agg(F.sum("requests").alias("uses"))
    )
    slot_totals = value_counts.groupBy(*slot_keys).agg(
        F.sum(count).alias("all_uses"), F.count("*").alias("names")
    )
    common_values = join_lookup_table(
        value_counts, slot_totals, slot_keys, count="names"
    ).where((count >= min_count) & (count >= min_share * total))
    # Each window partition holds at most 1 / min_share common values.
    literals = (
        common_values.withColumn(
            "is_fixed",
            F.sum(count).over(Window.partitionBy(*slot_keys)) >= min_coverage * total,
        )
        .where("is_fixed")
        .select(*slot_keys, "value", "is_fixed")
    )
    in_path = col("order").isNotNull()
    is_literal = col("is_fixed") | (in_path & (col("value") == ""))
    text = concat("lead", when(is_literal, col("value")).otherwise(col("placeholder")))
    path = sort_array(collect_list(when(in_path, struct("order", text.alias("text")))))[
        "text"
    ]
    query = array_join(sort_array(collect_set(when(~in_path, text))), "&")
    template = concat_ws("?", array_join(path, ""), nullif(query, lit("")))
    return (
        join_lookup_table(tokens, literals, [*slot_keys, "value"])
        .groupBy("url", "requests", "total_bytes")
        .agg(template.alias("template"))
    )


def url_template_mining(requests: DataFrame) -> DataFrame:
    """Aggregate traffic by inferred template, with its distinct URL count and most requested URL."""
    urls = checkpoint(
        requests.where(col("url").isNotNull())
        .groupBy("url")
        .agg(F.count("*").alias("requests"), F.sum("bytes").alias("total_bytes"))
    )
    return (
        infer_url_templates(urls)
        .groupBy("template")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("urls"),
            F.sum("total_bytes").alias("total_bytes"),
            min_by("url", struct(-col("requests"), "url")).alias("example_url"),
        )
    )


def query_url_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_template_mining(read_table(spark, data_dir, "requests"))
