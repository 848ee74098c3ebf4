"""Corpus table schemas and helpers shared across operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, max_by, struct, to_json, translate

from tallyline.llm.sieves import might_contain
from tallyline.sources.tables import store_table
from tallyline.sources.workspace import scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory so it is computed only once."""
    return store_table(df, scratch_path(df.sparkSession, label))


def held_out(num_folds: int) -> Column:
    """Flag a deterministic holdout of about one in ``num_folds`` ids. Null ids return false."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def lowercase_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def deduplicate_by_id(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per id.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    maximum text is kept, with ties broken by the maximum JSON representation of the row.
    Only rows with duplicate ids, plus a few false positives from ``might_contain``, are shuffled.
    """
    docs = docs.where(col(id_column).isNotNull())
    duplicate_ids_df = docs.groupBy(id_column).count().where(col("count") > 1)
    if not duplicate_ids_df.count():
        return docs
    maybe_duplicate = might_contain(stored(duplicate_ids_df, "repeated-ids"), id_column)
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    deduped_df = (
        docs.where(maybe_duplicate)
        .groupBy(id_column)
        .agg(max_row.alias("document"))
        .select("document.*")
    )
    return docs.where(~maybe_duplicate).union(deduped_df)


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_id`, then drop documents whose ``doc_id`` is in ``excluded_df``, keeping the schema.

    The ids are materialized first so that Spark knows their size when choosing a join strategy.
    """
    excluded_ids_df = stored(excluded_df.select("doc_id").distinct(), "unwanted-ids")
    docs = deduplicate_by_id(docs)
    return docs.join(
        excluded_ids_df, docs["doc_id"] == excluded_ids_df["doc_id"], "left_anti"
    )
