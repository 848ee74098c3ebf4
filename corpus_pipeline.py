"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last return the ``documents`` schema. Cheap filters run first to reduce the input
to the joins; packing runs last because it needs token counts for the final text.

All stages treat null text as empty, never truncate text, return an empty result for empty input, and
drop extra columns. From line deduplication onward, rows with a null id are dropped, and duplicate ids
are resolved by keeping the maximum row, ordered by text and then by the remaining columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyline.llm.corpus import read_corpus
from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.line_dedup import dedup_lines
from tallyline.llm.packing import build_packing_manifest
from tallyline.llm.quality_rules import filter_by_policy, filter_edited_by_policy
from tallyline.llm.simhash import deduplicate_by_simhash
from tallyline.operators.lineage import IterationStateTable

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy. Null and empty texts are dropped."""
    return filter_by_policy(docs.select(*COLUMNS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with too little text left.

    A document that loses more than half its characters is dropped: it was mostly a copy, and only the
    edits remain. Other modified documents must pass the quality policy again. Null and empty texts are kept.
    """
    deduped_df = dedup_lines(
        docs.select(*COLUMNS, length("text").alias("chars_before"))
    )
    is_edited = col("n_removed_lines") > 0
    deduped_df = deduped_df.withColumn(
        "n_chars", when(is_edited, length("text")).otherwise(col("n_chars"))
    )
    valid_df = filter_edited_by_policy(deduped_df, is_edited).where(
        ~is_edited | (2 * col("n_chars") >= col("chars_before"))
    )
    return valid_df.select(*COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster (3-word shingles, linked within Hamming distance 3).

    Null and empty texts form a single cluster.
    """
    return deduplicate_by_simhash(docs.select(*COLUMNS), shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence. Empty text counts as one end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet and deleted once the next stage's output is written.
    """
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    state = IterationStateTable(first_stage(spark, read_corpus(spark, sf_dir), sf_dir))
    for stage in remaining_stages:
        state.replace(stage(spark, state.rows, sf_dir))
    return state.rows
