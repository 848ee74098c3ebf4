"""Sequential pattern mining for sequences of any length."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    sequence,
)

from tallyline.operators.joins import LookupTable, join_lookup_table
from tallyline.operators.lineage import IterationStateTable, checkpoint
from tallyline.operators.ordered import Ordered

# Positions per block of the next-step index. Extending a pattern joins against a single block.
_BLOCK = 256


def _build_next_step_index(
    steps: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return each frequent item's first occurrence per sequence, and the candidate next steps per ``block``.

    A step is its item's next occurrence from the ``previous`` position onward, so it is replicated to every
    block from there to its own. A block therefore holds its own steps plus at most one more per item.
    """
    ordered = Ordered.by(steps, ["sequence", "item"], ["position"]).scan(
        previous={"previous": col("position")}
    )
    lagged_steps = checkpoint(ordered.rows)
    is_first = col("previous").isNull()
    item_counts = lagged_steps.groupBy("item").agg(
        count_if(is_first).alias("support"), count("*").alias("steps")
    )
    lagged_steps = join_lookup_table(
        lagged_steps,
        item_counts.where(col("support") >= min_support),
        "item",
        "left_semi",
        count="steps",
    )
    step_ranges = lagged_steps.withColumn("previous", coalesce("previous", "start"))
    blocks = explode(
        sequence(expr(f"previous div {_BLOCK}"), expr(f"position div {_BLOCK}"))
    )
    return lagged_steps.where(is_first), step_ranges.select(
        "sequence", blocks.alias("block"), "item", "previous", "position"
    )


def mine_frequent_sequences(steps: DataFrame, min_support: int) -> DataFrame:
    """Return each ``pattern`` of two or more items found in at least ``min_support`` sequences, with its ``support``.

    ``steps`` has the columns ``sequence``, ``start`` (the sequence's lowest position), ``position`` and ``item``.
    A pattern's items must occur in order but need not be contiguous.

    Patterns grow by one item per iteration, as in PrefixSpan (Pei et al., 2001). Each state row holds the end
    position of a pattern's first match in a sequence, and is joined to one block of that sequence. Sequences are
    never collected into a single row or task, and the cost per pattern is independent of sequence length.
    """
    first_occurrences, next_steps = _build_next_step_index(steps, min_support)
    next_steps = LookupTable(next_steps, ["sequence", "block"])
    end = col("end")
    state = IterationStateTable(
        first_occurrences.select(
            array("item").alias("pattern"), "sequence", col("position").alias("end")
        )
    )
    prefix_ends, results = state.rows, []
    while not results or not results[-1].isEmpty():
        joined = next_steps.attach(
            prefix_ends.withColumn("block", expr(f"end div {_BLOCK}")), "inner"
        )
        extensions = joined.where((col("previous") <= end) & (end < col("position")))
        pattern = array_append("pattern", col("item"))
        state.replace(
            extensions.select(
                pattern.alias("pattern"), "sequence", col("position").alias("end")
            )
        )
        support_counts = state.rows.groupBy("pattern").agg(count("*").alias("support"))
        frequent_patterns = LookupTable(
            support_counts.where(col("support") >= min_support),
            "pattern",
            count="support",
        )
        prefix_ends = frequent_patterns.attach(state.rows, "left_semi")
        results.append(frequent_patterns.rows)
    return reduce(lambda acc, df: acc.union(df), results)
