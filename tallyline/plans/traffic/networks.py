"""Traffic by source network. Redelivered records are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from tallyline.functions.addresses import address_prefix, ipv4_to_long, is_cidr
from tallyline.functions.web import crawler_name, is_crawler
from tallyline.operators.joins import LookupTable
from tallyline.operators.lineage import checkpoint, collect_aggregates
from tallyline.sources.tables import read_table


def match_ip_ranges(clients: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Add a ``network`` column by longest prefix match on ``ip``. Rows of ``clients`` must be distinct.

    Invalid IPv4 CIDR blocks are ignored, and duplicate blocks resolve to the lowest ``range_id``.
    Each IP is looked up once per distinct prefix length, which makes this an equi-join.
    """
    cidr = col("cidr")
    prefix_length = substring_index(cidr, "/", -1).try_cast("int")
    prefix = address_prefix(ipv4_to_long(substring_index(cidr, "/", 1)), prefix_length)
    network = struct("range_id", "network_name", "network_kind", "country")
    cidr_lookup = LookupTable(
        ip_ranges.where(is_cidr(cidr))
        .groupBy(prefix_length.alias("length"), prefix.alias("prefix"))
        .agg(min_by(network, "range_id").alias("network")),
        ["length", "prefix"],
    )
    prefix_lengths = collect_aggregates(
        cidr_lookup.rows, lengths=collect_set("length")
    ).lengths
    # Without a broadcast the probe side is read twice, so checkpoint it to avoid repeating its aggregation.
    probes = (
        (clients if cidr_lookup.is_small else checkpoint(clients))
        .withColumn("number", ipv4_to_long(col("ip")))
        .withColumn("length", explode_outer(lit(prefix_lengths).cast("array<int>")))
        .withColumn("prefix", address_prefix(col("number"), col("length")))
    )
    matched_length = when(col("network").isNotNull(), col("length"))
    # Keeping just one unmatched probe is enough to preserve the IP in the result.
    is_first_probe = col("length").eqNullSafe(min(prefix_lengths, default=None))
    return (
        cidr_lookup.attach(probes)
        .where(matched_length.isNotNull() | is_first_probe)
        .groupBy(*clients.columns)
        .agg(max_by("network", matched_length).alias("network"))
    )


def traffic_by_network(requests: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Aggregate traffic by CIDR block. Unmatched requests are grouped under a null ``range_id``."""
    clients = requests.groupBy("ip").agg(
        count("*").alias("requests"), F.sum("bytes").alias("bytes")
    )
    return (
        match_ip_ranges(clients, ip_ranges)
        .groupBy("network")
        .agg(
            F.sum("requests").alias("requests"),
            count("ip").alias("clients"),
            F.sum("bytes").alias("total_bytes"),
        )
        .select("network.*", "requests", "clients", "total_bytes")
    )


def crawler_verification(requests: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Report how much of each self-identified crawler's traffic comes from outside crawler networks.

    User agents are easily spoofed to bypass rate limits. Source IPs are harder to fake, so a request
    is verified only if it comes from a CIDR block of kind ``crawler``. Blocks are IPv4 only, so
    requests from any other address are counted separately as ``unchecked_requests``.
    """
    user_agent = col("user_agent")
    crawler_clients = (
        requests.groupBy("user_agent", "ip")
        .agg(count("*").alias("requests"), F.sum("bytes").alias("bytes"))
        .where(is_crawler(user_agent))
    )
    is_ipv4 = ipv4_to_long(col("ip")).isNotNull()
    is_verified = when(is_ipv4, col("network.network_kind").eqNullSafe("crawler"))

    def when_unverified(name: str) -> Column:
        return when(~col("is_verified"), col(name))

    return (
        match_ip_ranges(crawler_clients, ip_ranges)
        .groupBy(
            crawler_name(user_agent).alias("crawler"),
            "ip",
            is_verified.alias("is_verified"),
        )
        .agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
        .groupBy("crawler")
        .agg(
            F.sum("requests").alias("requests"),
            count("ip").alias("clients"),
            coalesce(F.sum(when_unverified("requests")), lit(0)).alias(
                "unverified_requests"
            ),
            count(when_unverified("ip")).alias("unverified_clients"),
            F.sum(when_unverified("bytes")).alias("unverified_bytes"),
            F.sum(
                when(col("is_verified").isNull(), col("requests")).otherwise(0)
            ).alias("unchecked_requests"),
        )
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "requests"), read_table(
        spark, data_dir, "ip_ranges"
    )


def query_traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_by_network(*_read_inputs(spark, data_dir))


def query_crawler_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawler_verification(*_read_inputs(spark, data_dir))
