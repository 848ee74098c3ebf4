"""Input tables and their schemas. All timestamps are UTC."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "requests": (
        "request_id bigint, ip string, ts timestamp_ntz, method string, url string, status int, "
        "bytes bigint, referer string, user_agent string, received_at timestamp_ntz"
    ),
    "access_log": "line_id bigint, server_name string, received_at timestamp_ntz, value string",
    "ip_ranges": (
        "range_id bigint, cidr string, network_name string, network_kind string, country string"
    ),
    "client_labels": "label_id bigint, ip string, is_bot boolean",
    "tracks": (
        "track_id bigint, track_name string, artists_name string, released_year int, "
        "streams bigint, in_playlists int, bpm int, danceability_percent int, energy_percent int, "
        "valence_percent int, acousticness_percent int"
    ),
    "track_csv": "line_id bigint, file_id bigint, value string",
    "track_updates": (
        "update_id bigint, track_id bigint, updated_at timestamp_ntz, removed boolean, "
        "track_name string, artists_name string, streams bigint, in_playlists int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def stream_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_bytes_per_batch: str | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def store_table(
    df: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back. ``options`` are passed to the writer."""
    df.write.save(path, file_format, "overwrite", **options)
    return df.sparkSession.read.load(path, file_format, df.schema)
