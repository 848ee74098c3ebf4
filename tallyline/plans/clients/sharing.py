"""Request extracts for sharing: anonymized exports and client samples."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, substring, unhex, xxhash64

from tallyline.functions.addresses import ipv4_network
from tallyline.functions.web import strip_query_and_fragment
from tallyline.sources.tables import read_table, store_table

# The block size and the two pad bytes of HMAC-SHA256, from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(spark: SparkSession, text: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``text``.

    The key is passed as a single-row DataFrame, because a literal would leak into query plans and event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")
    padded_keys = bytes(byte ^ pad for pad in (_INNER_PAD, _OUTER_PAD) for byte in key)
    keys_col = spark.createDataFrame(pa.table({"pads": [padded_keys]})).scalar()
    inner_key, outer_key = (
        substring(keys_col, start, _BLOCK_BYTES) for start in (1, _BLOCK_BYTES + 1)
    )
    inner_digest = unhex(sha2(concat(inner_key, text.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


def anonymize_requests(requests: DataFrame, secret: str) -> DataFrame:
    """Deduplicate requests, pseudonymize their IPs, and drop query strings and user agents.

    Pseudonyms are deterministic for a given ``secret``. Without it they cannot be reversed, even by
    brute-forcing every IP.
    """
    sanitized = requests.select(
        "request_id",
        "ip",
        "ts",
        "method",
        strip_query_and_fragment(col("url")).alias("path"),
        "status",
        "bytes",
        strip_query_and_fragment(col("referer")).alias("referer"),
    ).distinct()
    return sanitized.select(
        "request_id",
        hmac_sha256(requests.sparkSession, col("ip"), secret).alias("client_token"),
        ipv4_network(col("ip")).alias("network"),
        *sanitized.columns[2:],
    )


def export_anonymized(requests: DataFrame, output_dir: str, secret: str) -> DataFrame:
    """Overwrite the ``anonymized_requests`` table in ``output_dir`` and return the stored table."""
    return store_table(
        anonymize_requests(requests, secret), f"{output_dir}/anonymized_requests"
    )


def client_sample(
    requests: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of IPs and return all their deduplicated requests, keeping sessions intact.

    Sampling uses a hash of the seed and the IP, so it is deterministic across runs and inputs.
    """
    normalized_hash = xxhash64(lit(seed).cast("bigint"), "ip") / 2.0**64 + 0.5
    sampled = requests.where(col("ip").isNotNull() & (normalized_hash < fraction))
    return sampled.select("request_id", "ip", "ts", "url", "status", "bytes").distinct()


def query_client_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_sample(read_table(spark, data_dir, "requests"))
