"""Streaming job that maintains a top-k track chart from the catalog's update feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.joins import LookupTable
from tallyline.plans.catalog.updates import (
    CATALOG_SCHEMA,
    apply_updates,
    get_active_tracks,
    initialize_catalog,
    track_bucket,
)
from tallyline.sources.snapshots import SnapshotTable, cluster_by_partition
from tallyline.sources.tables import SCHEMAS
from tallyline.streaming.runner import start_foreach_batch

_CHART_SCHEMA = "position int, track_id bigint, track_name string, artists_name string, streams bigint"


class TrackChart:
    """Publish the ``k`` most streamed tracks after every micro-batch of updates.

    Stream counts can decrease and tracks can be removed, so any track may eventually chart. To avoid
    rewriting the catalog on every batch, the job logs updates and applies them only to candidates:
    tracks that have reached a threshold, set to the lowest stream count among the top ``reserve``
    tracks. While at least ``k`` active candidates meet it, no other track can chart. When fewer do,
    or the candidate set more than doubles, the threshold is recomputed from the full catalog.

    Every ``batches_per_log`` batches, the log is compacted into a catalog with ``buckets`` buckets.
    Looking up a new candidate therefore reads only one bucket and a short log.
    """

    def __init__(
        self,
        tracks: DataFrame,
        output_dir: str,
        k: int = 10,
        reserve: int = 1000,
        buckets: int = 32,
        batches_per_log: int = 100,
    ):
        spark = tracks.sparkSession
        self._tracks = tracks
        self._catalog = SnapshotTable(spark, f"{output_dir}/catalog", CATALOG_SCHEMA)
        self._log = SnapshotTable(
            spark, f"{output_dir}/updates", SCHEMAS["track_updates"]
        )
        self._buckets = self._catalog.progress.get("buckets", buckets)
        self._batches_per_log = batches_per_log
        self._contenders = SnapshotTable(
            spark, f"{output_dir}/contenders", CATALOG_SCHEMA
        )
        self._chart = SnapshotTable(spark, f"{output_dir}/chart", _CHART_SCHEMA)
        self._checkpoint = f"{output_dir}/_checkpoint"
        self._k = k
        self._reserve = max(reserve, k)

    def start(
        self, updates: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        if not self._catalog.exists:
            bucket = track_bucket(self._buckets)
            catalog = cluster_by_partition(initialize_catalog(self._tracks), bucket)
            self._catalog.replace_partitions(
                catalog, bucket, {"buckets": self._buckets}
            )
        if not self._chart.exists:
            self._choose_contenders()
            self._publish()
        timestamped_updates = updates.where(col("updated_at").isNotNull())
        return [
            start_foreach_batch(
                timestamped_updates, self._apply, self._checkpoint, trigger_interval
            )
        ]

    def result(self) -> DataFrame:
        return self._chart.read()

    def _fold_log(self) -> None:
        if self._log.progress.get("batches"):
            self._catalog.merge_partitions(
                self._log.read(), track_bucket(self._buckets), apply_updates
            )
            self._log.overwrite(self._log.read().limit(0), {"batches": 0})

    def _choose_contenders(self) -> None:
        self._fold_log()
        catalog = self._catalog.read()
        top_tracks = (
            get_active_tracks(catalog).orderBy(desc("streams")).limit(self._reserve)
        )
        track_count, min_streams = top_tracks.agg(
            count("streams"), F.min("streams")
        ).first()
        threshold = min_streams if track_count == self._reserve else None
        candidates = catalog.where(_meets_threshold(threshold))
        self._contenders.overwrite(
            candidates, {"floor": threshold, "chosen": candidates.count()}
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of updates. Every step is idempotent, so a batch is safe to replay."""
        logged_batches = self._log.progress.get("batches", 0) + 1
        self._log.replace_partitions(
            batch_df, lit(batch_id), {"batches": logged_batches}
        )
        threshold = self._contenders.progress["floor"]
        existing_candidates = self._contenders.read()
        existing_ids = LookupTable(existing_candidates.select("track_id"), "track_id")
        candidates = apply_updates(
            existing_candidates, existing_ids.attach(batch_df, "left_semi")
        )

        qualifying_ids = (
            batch_df.where(_meets_threshold(threshold)).select("track_id").distinct()
        )
        new_ids = LookupTable(
            existing_ids.attach(qualifying_ids, "left_anti"), "track_id"
        )
        if buckets := new_ids.rows.agg(
            collect_set(track_bucket(self._buckets).cast("string"))
        ).first()[0]:
            history = (
                new_ids.attach(df, "left_semi")
                for df in (self._catalog.read(buckets), self._log.read())
            )
            candidates = candidates.unionByName(apply_updates(*history))
        self._contenders.overwrite(candidates)

        is_eligible = ~col("removed") & _meets_threshold(threshold)
        candidate_count, eligible_count = (
            self._contenders.read().agg(count("*"), count_if(is_eligible)).first()
        )
        too_many_candidates = candidate_count > 2 * max(
            self._contenders.progress["chosen"], self._reserve
        )
        if too_many_candidates or (eligible_count < self._k and threshold is not None):
            self._choose_contenders()
        elif logged_batches >= self._batches_per_log:
            self._fold_log()
        self._publish()

    def _publish(self) -> None:
        sort_order = [desc_nulls_last("streams"), "track_id"]
        top_tracks = (
            get_active_tracks(self._contenders.read())
            .orderBy(*sort_order)
            .limit(self._k)
        )
        self._chart.overwrite(
            top_tracks.withColumn(
                "position", row_number().over(Window.orderBy(*sort_order))
            )
        )


def _meets_threshold(threshold: int | None) -> Column:
    """Match tracks with at least ``threshold`` streams, or all if it is None, as in a small catalog."""
    return lit(True) if threshold is None else col("streams") >= threshold
