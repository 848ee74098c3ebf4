"""Top-k operators. All of them avoid a full sort and break ties deterministically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    desc,
    desc_nulls_last,
    row_number,
)

from tallyline.operators.lineage import checkpoint

# Spark's default window group limit threshold: up to this k, it keeps only k rows per group before the shuffle.
MAX_PER_GROUP = 1000


def build_descending_order(sort_col: str, columns: Sequence[str]) -> list[Column]:
    """Build a sort order: ``sort_col`` descending (nulls last), then the other columns ascending (nulls first)."""
    return [
        desc_nulls_last(sort_col),
        *(asc_nulls_first(name) for name in columns if name != sort_col),
    ]


def get_top_k(df: DataFrame, sort_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``sort_col`` descending, using the other columns as tiebreakers."""
    return df.orderBy(*build_descending_order(sort_col, df.columns)).limit(k)


def get_top_k_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Each task keeps only its local top ``k`` per group before the shuffle, so skewed groups are
    not a problem.
    """
    if k > MAX_PER_GROUP:
        raise ValueError(
            f"k may be at most {MAX_PER_GROUP}; use Ordered for full rankings"
        )
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def rank_by_period(
    scores: DataFrame, period_col: str, item_col: str, score_col: str, days: int, k: int
) -> DataFrame:
    """Return the top ``k`` items of each period, with their ``previous_position`` one period earlier.

    ``scores`` has one row per ``period_col`` (dates ``days`` apart) and ``item_col``, and is scanned
    three times. The previous position may far exceed ``k``. It is computed by counting higher-ranked
    items, which avoids ranking a whole period. Each broadcast has at most ``k`` rows per period.
    """
    top_items = checkpoint(
        get_top_k_per_group(scores, [period_col], [desc(score_col), item_col], k)
    )
    previous_keys = top_items.select(
        date_sub(period_col, days).alias(period_col), item_col
    )
    previous_scores = scores.join(
        broadcast(previous_keys), [period_col, item_col]
    ).select(period_col, col(item_col).alias("_item"), col(score_col).alias("_score"))
    ranks_at_or_above = (col(score_col) > col("_score")) | (
        (col(score_col) == col("_score")) & (col(item_col) <= col("_item"))
    )
    previous_positions = (
        scores.join(broadcast(previous_scores), period_col)
        .where(ranks_at_or_above)
        .groupBy(
            date_add(period_col, days).alias(period_col), col("_item").alias(item_col)
        )
        .agg(count("*").alias("previous_position"))
    )
    return top_items.join(previous_positions, [period_col, item_col], "left")
