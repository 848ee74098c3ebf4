"""Readers and writers for text and CSV files."""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from tallyline.operators.lineage import scratch_table

Paths = str | Sequence[str]

# RFC 4180 quoting. A fixed line separator preserves line breaks inside values.
_EXACT_DIALECT = {"escape": '"', "lineSep": "\n"}


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories or globs as one ``value`` per line, including blank lines."""
    return spark.read.text(_as_list(paths))


def read_lines_and_headers(
    spark: SparkSession, paths: Paths
) -> tuple[DataFrame, DataFrame]:
    """Return all lines with their ``file_id`` (the path), and each file's first line as ``header``.

    The header is the first row of the split at offset 0, whatever that split's size. Both results
    are therefore independent of how the files are split and do not need to be materialized.
    """
    lines = read_lines(spark, paths)
    file_id = col("_metadata.file_path").alias("file_id")
    first_splits = lines.where(col("_metadata.file_block_start") == 0)
    first_splits = first_splits.select(
        file_id, "value", monotonically_increasing_id().alias("place")
    )
    return lines.select(file_id, "value"), first_splits.groupBy("file_id").agg(
        min_by("value", "place").alias("header")
    )


@contextmanager
def file_lines(spark: SparkSession, paths: Paths) -> Iterator[DataFrame]:
    """Yield lines with their ``file_id`` (the path) and a ``line_id`` that increases within each file.

    Large files are read in multiple splits, so lines are ordered by split offset, then by position
    in the split. Splits change as executors are added or removed, so the files are read once,
    eagerly, and the numbered lines are materialized in the shared directory until the context exits.
    """
    line_id = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("place")
    )
    lines = read_lines(spark, paths).select(
        line_id.alias("line_id"), col("_metadata.file_path").alias("file_id"), "value"
    )
    with scratch_table(lines) as numbered_lines:
        yield numbered_lines


def read_csv(
    spark: SparkSession, paths: Paths, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read CSV files that share one header. Without ``schema``, an extra pass infers the types."""
    reader = spark.read.options(header=True, inferSchema=schema is None).options(
        **options
    )
    return reader.csv(_as_list(paths), schema=schema)


def write_csv(rows: DataFrame, path: str, single_file: bool = True, **options) -> None:
    """Write ``rows`` as CSV with a header, overwriting the directory at ``path``.

    ``single_file`` writes one file, preserving row order, and is intended for reports.
    """
    if single_file:
        rows = rows.coalesce(1)
    rows.write.options(header=True).options(**options).csv(path, mode="overwrite")


def write_exact_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write lossless CSV, preserving surrounding whitespace, quotes, line breaks and null vs. ``""``."""
    write_csv(
        rows,
        path,
        single_file,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_EXACT_DIALECT,
    )


def read_exact_csv(
    spark: SparkSession, paths: Paths, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by :func:`write_exact_csv`."""
    # Spark reads a quoted empty field as null unless nullValue is set to another string.
    null_sentinel = uuid.uuid4().hex
    return read_csv(
        spark,
        paths,
        schema,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
        **_EXACT_DIALECT,
    )


def get_report_path(output_dir: str, prefix: str, title: str) -> str:
    return f"{output_dir}/{prefix}{title.lower().replace(' ', '_')}"


def export_reports(
    reports: Mapping[str, DataFrame],
    output_dir: str,
    prefix: str = "",
    only: Collection[str] | None = None,
) -> dict[str, str]:
    """Write each report, or those listed in ``only``, as a single CSV file in its own directory.

    Each write is a single task, so the writes run concurrently. Returns the output path by title.
    """
    titles = list(reports if only is None else only)
    if unknown := [title for title in titles if title not in reports]:
        raise ValueError(f"no such reports: {unknown}; choose from {list(reports)}")
    report_paths = {
        title: get_report_path(output_dir, prefix, title) for title in titles
    }
    if len(set(report_paths.values())) < len(report_paths):
        raise ValueError(f"two reports would share a folder: {report_paths}")
    with ThreadPoolExecutor() as pool:
        futures = []
        for title, path in report_paths.items():
            write = inheritable_thread_target(reports[title].sparkSession)(
                write_exact_csv
            )
            futures.append(pool.submit(write, reports[title], path, single_file=True))
        for future in futures:
            future.result()
    return report_paths
