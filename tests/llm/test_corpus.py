from pyspark.sql.functions import col, lit

from tallyline.llm import sieves
from tallyline.llm.corpus import deduplicate_by_id
from tallyline.llm.sieves import might_contain
from tests.helpers import counting_work, collect_rows


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(50_000)
    matched_ids = {
        row.id
        for row in ids_df.where(
            might_contain(ids_df.where("id % 50 = 0"), "id")
        ).collect()
    }
    assert matched_ids >= set(range(0, 50_000, 50)) and len(matched_ids) < 1500


def test_might_contain_matches_all_rows_when_size_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(sieves, "_MAX_WORDS", 2)
    assert spark.range(200).where(might_contain(spark.range(100), "id")).count() == 200


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [
        (1, "b", "de"),
        (1, "b", "fr"),
        (1, "a", "zu"),
        (1, None, "zu"),
        (2, None, None),
        (None, "c", "en"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs = spark.createDataFrame(
            ordered_rows, "doc_id bigint, text string, lang string"
        )
        assert sorted(collect_rows(deduplicate_by_id(docs))) == [
            (1, "b", "fr"),
            (2, None, None),
        ]


def test_deduplicate_by_id_avoids_shuffling_unique_rows(spark):
    docs = spark.range(5001).select(
        (col("id") % 5000).alias("doc_id"), lit("text").alias("text")
    )
    deduplicated_df = deduplicate_by_id(docs)
    with counting_work(spark) as metrics:
        assert len(deduplicated_df.collect()) == 5000
    assert metrics.shuffled_records < 20
