"""Ingestion of catalogue CSV exports, where each file has its own header.

Spark's CSV reader applies one header to all files, which silently misaligns columns when an export
reorders them. These functions parse raw lines instead, given as ``line_id``, ``file_id`` and
``value``, and resolve columns by normalized name. The line with a file's lowest id is its header.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyline.functions.csv_fields import clean_header, split_fields, unquote
from tallyline.functions.numbers import parse_integer
from tallyline.functions.text import is_blank
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint, scratch_table
from tallyline.operators.summaries import normalize_columns
from tallyline.sources.files import Paths, read_lines_and_headers
from tallyline.sources.tables import read_table, store_table
from tallyline.sources.workspace import scratch_path

logger = logging.getLogger(__name__)

NAME_COLUMNS = ("track_name", "artists_name")
PERCENT_COLUMNS = (
    "danceability_percent",
    "energy_percent",
    "valence_percent",
    "acousticness_percent",
)
NUMBER_TYPES = {
    "released_year": "int",
    "streams": "bigint",
    "in_playlists": "int",
    "bpm": "int",
    **dict.fromkeys(PERCENT_COLUMNS, "int"),
}
TRACK_COLUMNS = (*NAME_COLUMNS, *NUMBER_TYPES)

# Ordered from narrowest to widest.
_INFERRED_TYPES = ("int", "bigint", "double", "string")


def prepare_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Prepare a DataFrame from Spark's built-in CSV reader for the reports.

    Column names are normalized. Numeric columns read as strings, e.g. because of a single ``n/a``,
    are parsed so that they do not sort lexicographically. Other columns pass through.
    """
    tracks = normalize_columns(raw_tracks)
    mistyped_cols = [
        name
        for name, dtype in tracks.dtypes
        if dtype == "string" and name in NUMBER_TYPES
    ]
    return tracks.withColumns(
        {name: parse_integer(col(name), NUMBER_TYPES[name]) for name in mistyped_cols}
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line with :func:`_with_header_columns`, keeping its id as ``header_id``."""
    header_aggs = F.min("line_id").alias("header_id"), min_by("value", "line_id").alias(
        "header"
    )
    return _with_header_columns(lines.groupBy("file_id").agg(*header_aggs))


def _with_header_columns(header_lines: DataFrame) -> DataFrame:
    """Parse each ``header`` into normalized ``names`` and ``columns`` metadata (position, names, collision flag)."""
    parsed_headers = header_lines.withColumn(
        "raw_names", transform(split_fields(col("header")), unquote)
    ).withColumn("names", transform("raw_names", clean_header))

    def build_column_metadata(name: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"),
            get("raw_names", index).alias("raw_name"),
            name.alias("clean_name"),
            (size(array_remove("names", name)) < size("names") - 1).alias("clash"),
        )

    columns = transform("names", build_column_metadata).alias("columns")
    return checkpoint(parsed_headers.select(*header_lines.columns, "names", columns))


def _split_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join non-blank lines to their file's layout and split them into ``fields``."""
    joined = join_lookup_table(
        lines.where(~is_blank(col("value"))), layouts, "file_id", "inner"
    )
    return joined.withColumn("fields", split_fields(col("value")))


def _is_data_line() -> Column:
    return col("line_id") != col("header_id")


def _write_rejected_files(headers: DataFrame, path: str | None) -> None:
    """Overwrite the table at ``path`` with the files whose ``headers`` collide, and warn if there are any."""
    path = path or scratch_path(headers.sparkSession, "refused")
    colliding_names = F.filter("columns", lambda column: column["clash"])["raw_name"]
    rejected_files = headers.select("file_id", colliding_names.alias("headers")).where(
        size("headers") > 0
    )
    if rejected_count := store_table(rejected_files, path).count():
        logger.warning(
            "Refused %d files whose headers clean to the same name; see %s",
            rejected_count,
            path,
        )


def _parse_data_lines(lines: DataFrame, refused_path: str | None) -> DataFrame:
    return _parse_typed_columns(
        lines, _extract_headers(lines).drop("header"), refused_path
    ).where(_is_data_line())


def _parse_typed_columns(
    lines: DataFrame, headers: DataFrame, refused_path: str | None
) -> DataFrame:
    """Parse the lines of accepted files, including headers, into typed columns and their source strings."""
    _write_rejected_files(headers, refused_path)
    position_cols = [
        nullif(array_position("names", name).cast("int"), lit(0)).alias(f"{name}_place")
        for name in TRACK_COLUMNS
    ]
    valid_headers = headers.where(~array_contains(col("columns")["clash"], True))
    layouts = valid_headers.select(
        "*", size("names").alias("width"), *position_cols
    ).drop("names", "columns")
    text_cols = {
        f"{name}_text": nullif(
            unquote(try_element_at("fields", f"{name}_place")), lit("")
        )
        for name in TRACK_COLUMNS
    }
    name_cols = {name: col(f"{name}_text") for name in NAME_COLUMNS}
    numeric_cols = {
        name: parse_integer(col(f"{name}_text"), dtype)
        for name, dtype in NUMBER_TYPES.items()
    }
    return (
        _split_lines(lines, layouts)
        .withColumns(text_cols)
        .withColumns(name_cols | numeric_cols)
    )


def load_tracks(lines: DataFrame, refused_path: str | None = None) -> DataFrame:
    """Return one typed row per data line. Empty, missing and unparseable numeric values become null.

    A file in which two headers normalize to the same name is rejected as ambiguous. It yields no rows and
    is recorded with those headers in the table at ``refused_path``, by default in the shared directory.
    """
    return _parse_data_lines(lines, refused_path).select("line_id", *TRACK_COLUMNS)


@contextmanager
def tracks_in_files(
    spark: SparkSession,
    paths: Paths,
    refused_path: str | None = None,
    columns: Sequence[str] = TRACK_COLUMNS,
) -> Iterator[tuple[DataFrame, int]]:
    """Parse CSV files as :func:`load_tracks` does, and yield a DataFrame of ``columns`` with its row count.

    The files are parsed once, eagerly, and only the typed columns are materialized until the context exits.
    Lines are not numbered here, so headers are identified by their text. If a file repeats its header
    line, all but one of the copies are treated as data.
    """
    lines, header_lines = read_lines_and_headers(spark, paths)
    header_file_id = when(col("value") == col("header"), col("file_id")).alias(
        "header_of"
    )
    with scratch_table(
        _parse_typed_columns(
            lines, _with_header_columns(header_lines), refused_path
        ).select(*columns, header_file_id)
    ) as parsed:
        line_count, header_match_count, header_count = parsed.agg(
            count("*"), count("header_of"), count_distinct("header_of")
        ).first()
        tracks, header_matches = parsed.where(col("header_of").isNull()), parsed.dropna(
            subset="header_of"
        )
        if header_match_count > header_count:
            tracks = tracks.union(header_matches.exceptAll(header_matches.distinct()))
        yield tracks.drop("header_of"), line_count - header_count


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return the names, non-empty count and narrowest compatible type of each column in each file."""
    headers = _extract_headers(lines)
    field = col("field")
    type_index = (
        when(parse_integer(field, "int").isNotNull(), _INFERRED_TYPES.index("int"))
        .when(
            parse_integer(field, "bigint").isNotNull(), _INFERRED_TYPES.index("bigint")
        )
        .when(
            field.rlike(r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"),
            _INFERRED_TYPES.index("double"),
        )
        .otherwise(_INFERRED_TYPES.index("string"))
    )
    column_stats = (
        _split_lines(lines, headers.select("file_id", "header_id"))
        .where(_is_data_line())
        .select("file_id", posexplode("fields"))
        .select(
            "file_id",
            (col("pos") + 1).alias("position"),
            unquote(col("col")).alias("field"),
        )
        .where(field != "")
        .groupBy("file_id", "position")
        .agg(count("*").alias("filled"), F.max(type_index).alias("widest"))
    )
    column_metadata = headers.select("file_id", inline("columns"))
    inferred_type = coalesce(get(lit(list(_INFERRED_TYPES)), "widest"), lit("string"))
    return column_metadata.join(column_stats, ["file_id", "position"], "left").select(
        *column_metadata.columns,
        coalesce("filled", lit(0)).alias("filled"),
        inferred_type.alias("inferred_type"),
    )


def validate_tracks(lines: DataFrame, refused_path: str | None = None) -> DataFrame:
    """Return the rows of :func:`load_tracks` with their file id, raw line and validation errors (``faults``)."""
    output_cols = ("line_id", "file_id", "value", *TRACK_COLUMNS)
    parsed = checkpoint(
        _parse_data_lines(lines, refused_path).select(
            *output_cols, _row_level_errors().alias("faults")
        )
    )
    duplicates = (
        parsed.groupBy("file_id", "value")
        .agg(F.min("line_id").alias("first_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_duplicate = col("line_id") > col("first_id")
    errors = when(is_duplicate, array_append("faults", "repeated")).otherwise(
        col("faults")
    )
    joined = join_lookup_table(parsed, duplicates, ["file_id", "value"], count="copies")
    return joined.select(*output_cols, errors.alias("faults"))


def _row_level_errors() -> Column:
    """Build an array of the validation errors that can be detected from a single row."""
    rules = {
        "field_count": [size("fields") != col("width")],
        "missing_name": [is_blank(col(name)) for name in NAME_COLUMNS],
        "not_a_number": [
            col(f"{name}_text").isNotNull() & col(name).isNull()
            for name in NUMBER_TYPES
        ],
        "out_of_range": [
            *(~col(name).between(0, 100) for name in PERCENT_COLUMNS),
            col("streams") < 0,
            col("in_playlists") < 0,
            col("bpm") < 1,
        ],
    }
    errors = [
        when(reduce(or_, conditions), error_code)
        for error_code, conditions in rules.items()
    ]
    return array_compact(array(*errors))


def publish_tracks(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``tracks``, ``quarantine`` and ``refused`` in ``output_dir``; return one row per validation error."""
    validated = validate_tracks(lines, f"{output_dir}/refused")
    is_valid = size("faults") == 0
    store_table(
        validated.where(is_valid).select("line_id", *TRACK_COLUMNS),
        f"{output_dir}/tracks",
    )
    quarantine = store_table(
        validated.where(~is_valid).select("line_id", "file_id", "value", "faults"),
        f"{output_dir}/quarantine",
    )
    return quarantine.select("line_id", explode("faults").alias("fault"), "file_id")


def query_track_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tracks(read_table(spark, data_dir, "track_csv"))


def query_track_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_schemas(read_table(spark, data_dir, "track_csv"))


def query_track_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "track_csv")
    return publish_tracks(lines, scratch_path(spark, "checked-tracks"))
