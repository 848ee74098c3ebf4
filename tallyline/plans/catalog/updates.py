"""Apply the update feed to the catalogue, regardless of the order in which updates arrive.

Updates are applied in order of ``updated_at``, then ``update_id``. A null value means "not
reported". An update without ``updated_at`` cannot be ordered and is never applied.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyline.functions.times import week_start
from tallyline.operators.copies import deduplicate_hot_keys
from tallyline.operators.joins import LookupTable, join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ordered import Ordered
from tallyline.operators.ranking import rank_by_period
from tallyline.sources.ledgers import IdempotentTable
from tallyline.sources.snapshots import SnapshotTable, cluster_by_partition
from tallyline.sources.tables import SCHEMAS, read_table, store_table
from tallyline.sources.workspace import scratch_path

UPDATABLE_COLUMNS = ("track_name", "artists_name", "streams", "in_playlists")

# Rejected updates are partitioned into id ranges of this size, so a merge only reads recent partitions.
_IDS_PER_RANGE = 1 << 28
_VERSIONED_COLUMNS = (*UPDATABLE_COLUMNS, "removed")
_VERSION_STAMP_TYPE = "struct<updated_at: timestamp_ntz, update_id: bigint>"
# The tracks schema plus, for each mutable column, the version stamp of the update that last set it.
CATALOG_SCHEMA = ", ".join(
    [
        SCHEMAS["tracks"],
        "removed boolean",
        *(f"{name}_stamp {_VERSION_STAMP_TYPE}" for name in _VERSIONED_COLUMNS),
    ]
)


def _prepare_updates(updates: DataFrame) -> DataFrame:
    """Drop updates without a timestamp and default ``removed`` to false."""
    return updates.where(col("updated_at").isNotNull()).fillna({"removed": False})


def _latest_reported_value(col_name: str) -> Column:
    """Return an aggregate of the ``stamp`` and ``value`` of the column's latest non-null update."""
    stamp = struct("updated_at", "update_id").alias("stamp")
    return F.max(
        when(col(col_name).isNotNull(), struct(stamp, col(col_name).alias("value")))
    )


def initialize_catalog(tracks: DataFrame) -> DataFrame:
    """Convert ``tracks`` to :data:`CATALOG_SCHEMA`, with no updates applied."""
    stamps = {
        f"{name}_stamp": lit(None).cast(_VERSION_STAMP_TYPE)
        for name in _VERSIONED_COLUMNS
    }
    return tracks.withColumns({"removed": lit(False)} | stamps)


def get_active_tracks(catalog: DataFrame) -> DataFrame:
    """Return the tracks that are not soft-deleted, with the timestamp of their latest update."""
    return (
        catalog.where(~col("removed"))
        .withColumn("updated_at", col("removed_stamp.updated_at"))
        .drop("removed", *(f"{name}_stamp" for name in _VERSIONED_COLUMNS))
    )


def apply_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into a catalogue with :data:`CATALOG_SCHEMA`.

    A value is only overwritten by a newer one, so the merge is idempotent and independent of how
    the feed is batched. Removals are soft deletes: the track keeps its row and its values.
    """
    latest_updates = (
        _prepare_updates(updates)
        .groupBy("track_id")
        .agg(
            *(
                _latest_reported_value(name).alias(f"new_{name}")
                for name in _VERSIONED_COLUMNS
            )
        )
    )
    merged_columns = {}
    for name in _VERSIONED_COLUMNS:
        incoming = col(f"new_{name}")
        current_stamp = col(f"{name}_stamp")
        is_newer = incoming.isNotNull() & (
            current_stamp.isNull() | (incoming["stamp"] > current_stamp)
        )
        merged_columns[name] = when(is_newer, incoming["value"]).otherwise(col(name))
        merged_columns[f"{name}_stamp"] = when(is_newer, incoming["stamp"]).otherwise(
            current_stamp
        )
    return (
        catalog.join(latest_updates, "track_id", "full")
        .withColumns(merged_columns)
        .select(*catalog.columns)
    )


def track_bucket(buckets: int) -> Column:
    """Return the hash bucket of ``track_id``, used as the storage partition."""
    return pmod(xxhash64("track_id"), lit(buckets))


class StoredCatalog:
    """A merge-on-read catalogue and its quarantined updates, stored under one directory.

    A typical batch of updates touches every partition, so rewriting the affected ones would rewrite the
    whole table. A merge therefore only appends its updates to ``changes``, which are applied at read
    time. To bound the read cost, changes are compacted into ``catalog`` once their row count reaches
    ``fold_share`` of the track count, or after ``max_batches`` merges.

    The catalogue is hash-partitioned on ``track_id`` into ``buckets``. The first merge fixes the bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = 32,
        fold_share: float = 0.1,
        max_batches: int = 100,
    ):
        # Open changes first: after a concurrent compaction they are applied twice (harmless) rather than missed.
        self._changes = SnapshotTable(
            spark, f"{path}/changes", SCHEMAS["track_updates"]
        )
        self._table = SnapshotTable(spark, f"{path}/catalog", CATALOG_SCHEMA)
        self._rejected = IdempotentTable(
            spark,
            f"{path}/quarantine",
            SCHEMAS["track_updates"],
            "update_id",
            "ids bigint",
        )
        self._buckets = self._table.progress.get("buckets", buckets)
        self._fold_share = fold_share
        self._max_batches = max_batches

    def merge(self, tracks: DataFrame, updates: DataFrame) -> None:
        """Apply ``updates``. ``tracks`` is the initial snapshot and is only used by the first merge.

        The merge is atomic: readers see either all of the updates or none of them.
        """
        if self._table.exists:
            self._append(_prepare_updates(updates))
        else:
            bucket = track_bucket(self._buckets)
            catalog = cluster_by_partition(
                apply_updates(initialize_catalog(tracks), updates), bucket
            )
            self._table.replace_partitions(catalog, bucket, {"buckets": self._buckets})
            self._start_changes()
        rejected_updates = deduplicate_hot_keys(
            updates.where(col("updated_at").isNull()), "update_id"
        )
        self._rejected.add(
            rejected_updates.withColumn("ids", expr(f"update_id div {_IDS_PER_RANGE}"))
        )

    def _start_changes(self) -> None:
        self._changes.overwrite(
            self._changes.read().limit(0),
            {"batches": 0, "tracks": self._table.read().count()},
        )

    def _append(self, updates: DataFrame) -> None:
        batch_number = self._changes.progress.get("batches", 0) + 1
        self._changes.replace_partitions(
            updates.distinct(), lit(batch_number), {"batches": batch_number}
        )
        at_row_limit = (
            self._changes.read().count()
            >= self._fold_share * self._changes.progress.get("tracks", 0)
        )
        if at_row_limit or batch_number >= self._max_batches:
            self.fold()

    def fold(self) -> None:
        """Compact pending changes into the catalogue. If interrupted, the changes are safely reapplied."""
        if self._changes.progress.get("batches"):
            self._table.merge_partitions(
                self._changes.read(), track_bucket(self._buckets), apply_updates
            )
            self._start_changes()

    def read(self) -> DataFrame:
        """Return the active tracks. Unchanged tracks are not shuffled if the changed ids can be broadcast."""
        catalog = self._table.read()
        changes = self._changes.read()
        if not self._changes.progress.get("batches"):
            return get_active_tracks(catalog)
        changed_ids = LookupTable(changes.select("track_id").distinct(), "track_id")
        if not changed_ids.is_small:
            return get_active_tracks(apply_updates(catalog, changes))
        updated = apply_updates(changed_ids.attach(catalog, "left_semi"), changes)
        return get_active_tracks(
            changed_ids.attach(catalog, "left_anti").unionByName(updated)
        )

    def rejected(self) -> DataFrame:
        """Return the deduplicated updates that were quarantined for a missing timestamp."""
        return self._rejected.read().drop("ids")


def run_catalog_upsert(
    tracks: DataFrame, updates: DataFrame, output_dir: str, fold: bool = False
) -> DataFrame:
    """Merge ``updates`` into the :class:`StoredCatalog` at ``output_dir`` and return its active tracks.

    Set ``fold`` to force compaction, however few changes are pending.
    """
    catalog = StoredCatalog(tracks.sparkSession, output_dir)
    catalog.merge(tracks, updates)
    if fold:
        catalog.fold()
    return catalog.read()


def track_history(tracks: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each track's title, playlist count and removal flag.

    The stored track is version 1 and has a null ``valid_from``. A new version starts whenever the
    combined updates at one timestamp change a tracked column.
    """
    tracked_columns = ("track_name", "in_playlists", "removed")
    initial_versions = tracks.select(
        "track_id", "track_name", "in_playlists", lit(False).alias("removed")
    )
    updates_by_ts = (
        _prepare_updates(updates)
        .groupBy("track_id", col("updated_at").alias("valid_from"))
        .agg(
            *(
                _latest_reported_value(name)["value"].alias(name)
                for name in tracked_columns
            )
        )
    )
    changes = updates_by_ts.unionByName(initial_versions, allowMissingColumns=True)
    timeline = Ordered.by(changes, ["track_id"], ["valid_from"])

    before = {name: col(f"{name}_before") for name in tracked_columns}
    after = {name: coalesce(name, before[name]) for name in tracked_columns}
    versions = (
        timeline.scan(
            previous={f"{name}_before": col(name) for name in tracked_columns}
        )
        .where(
            reduce(
                or_, (~after[name].eqNullSafe(before[name]) for name in tracked_columns)
            )
        )
        .with_columns(after)
        .scan(running={"version": lit(1)}, following={"valid_to": col("valid_from")})
    )
    version = col("version").cast("int")
    return versions.rows.select(
        "track_id", version, "valid_from", "valid_to", *tracked_columns
    )


def weekly_stream_chart(
    tracks: DataFrame, updates: DataFrame, k: int = 10
) -> DataFrame:
    """Return each week's top ``k`` tracks by streams gained, with their previous week's position.

    Weeks start on Monday. The feed reports running totals, so a week's gain is its closing total
    minus the previous known total.
    """
    closing_totals = (
        _prepare_updates(updates)
        .where(col("streams").isNotNull())
        .groupBy("track_id", week_start(col("updated_at")).alias("week"))
        .agg(_latest_reported_value("streams")["value"].alias("closing"))
    )
    previous_total = lag("closing").over(Window.partitionBy("track_id").orderBy("week"))
    gain = col("closing") - coalesce(previous_total, col("streams"), lit(0))
    gains = checkpoint(
        closing_totals.join(
            tracks.select("track_id", "streams"), "track_id", "left"
        ).select("week", "track_id", gain.alias("gain"))
    )
    top_tracks = checkpoint(
        rank_by_period(gains, "week", "track_id", "gain", days=7, k=k)
    )
    track_names = join_lookup_table(
        tracks.select("track_id", "track_name"),
        top_tracks.select("track_id").distinct(),
        "track_id",
        "left_semi",
    )
    return top_tracks.join(track_names, "track_id", "left").select(
        "week", "position", "track_id", "track_name", "gain", "previous_position"
    )


def falling_stream_totals(tracks: DataFrame, updates: DataFrame) -> DataFrame:
    """Find tracks whose running stream total decreased, with the count, size and latest time of the drops.

    Plays cannot be undone, so a decrease is either a correction, such as fraud removal, or a feed
    error. Each series starts from the stored total; the highest ``update_id`` breaks timestamp ties.
    """
    reported_totals = (
        _prepare_updates(updates)
        .where(col("streams").isNotNull())
        .groupBy("track_id", "updated_at")
        .agg(max_by("streams", "update_id").alias("streams"))
    )
    totals = reported_totals.unionByName(
        tracks.select("track_id", "streams"), allowMissingColumns=True
    )
    decrease = col("before") - col("streams")
    return (
        Ordered.by(totals, ["track_id"], ["updated_at"])
        .scan(previous={"before": col("streams")})
        .rows.where(col("streams") < col("before"))
        .groupBy("track_id")
        .agg(
            count("*").alias("drops"),
            F.sum(decrease).alias("streams_lost"),
            F.max(decrease).alias("largest_drop"),
            F.max("updated_at").alias("last_drop_at"),
        )
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tracks"), read_table(
        spark, data_dir, "track_updates"
    )


def query_track_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = run_catalog_upsert(
        *_read_inputs(spark, data_dir), scratch_path(spark, "catalog")
    )
    return merged.select(
        "track_id",
        "track_name",
        "artists_name",
        "released_year",
        "streams",
        "in_playlists",
        "updated_at",
    )


def query_track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = track_history(*_read_inputs(spark, data_dir))
    return store_table(history, scratch_path(spark, "track-history"))


def query_weekly_stream_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_stream_chart(*_read_inputs(spark, data_dir))


def query_falling_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return falling_stream_totals(*_read_inputs(spark, data_dir))
