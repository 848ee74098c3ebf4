from pathlib import Path

from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyline.llm.corpus import SCHEMAS, stored
from tests.helpers import get_query_plan, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_id,
    edited,
    prose,
    make_documents_df,
    with_conflicting_columns,
)

BOILERPLATE, ITEM = prose(50, 12), prose(51, 25)

ROWS = [
    (0, f"{BOILERPLATE}\n{prose(1, 80)}"),
    (1, f"{BOILERPLATE}\n{prose(2, 80)}"),
    (2, prose(1, 80)),
    (3, "buy " * 50),
    (4, None),
    (5, f"{prose(3, 40)} {ITEM}"),
    (6, prose(4, 90)),
    # Same words with different line breaks, so only SimHash detects the duplicate.
    (7, prose(4, 90).replace(" ", "\n", 45)),
    (8, LONG_TEXT),
    (6, prose(4, 90)),
    (None, prose(5, 30)),
]


def corpus(spark, data_dir, rows):
    make_documents_df(spark, [(0, ITEM)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    null_string = lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("bigint"),
    }
    return make_documents_df(spark, rows).withColumns(metadata_columns)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs, doc_ids_by_stage = corpus(spark, tmp_path, ROWS), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(
            stage(
                spark,
                with_conflicting_columns(docs, "failures", "n_lines"),
                str(tmp_path),
            ),
            name,
        )
        doc_ids_by_stage[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        if name != "packing":
            assert ", ".join(map(" ".join, docs.dtypes)) == SCHEMAS["documents"]
        if name == "line_dedup":
            assert collect_by_id(docs, "text", "n_chars")[1] == (
                prose(2, 80),
                len(prose(2, 80)),
            )
    assert doc_ids_by_stage == {
        "quality_rules": {0, 1, 2, 5, 6, 7, 8, None},
        "line_dedup": {0, 1, 5, 6, 7, 8},
        "simhash_near_dedup": {0, 1, 5, 6, 8},
        "decontamination": {0, 1, 6, 8},
        "packing": {0, 1, 6, 8},
    }


def test_run_drops_dedup_fragments_and_deletes_intermediate_output(spark, tmp_path):
    article = [prose(seed, 20) for seed in range(10)]
    rows = [
        (0, "\n".join([*article, "Share this page now"])),
        # A near-duplicate document with one line below the similarity threshold.
        (1, "\n".join([edited(article[0], 10), *article[1:]])),
        # Falls below the minimum length once the boilerplate is removed.
        (2, f"{prose(20, 8)}\nShare this page now"),
        (3, f"{prose(21, 10)}\nShare this page now"),
    ]
    corpus(spark, tmp_path, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(collect_rows(result, "doc_id", "sequence_id")) == [(0, 0), (3, 0)]
    output_dir = Path(result.inputFiles()[0].removeprefix("file:")).parent
    assert list(output_dir.parent.iterdir()) == [output_dir]


def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path):
    docs = corpus(spark, tmp_path, [(0, None), (1, ""), (2, " \n")])
    results = {
        name: stage(spark, docs, str(tmp_path))
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert "Python" not in get_query_plan(results["line_dedup"])
    assert collect_by_id(results.pop("packing"), "length") == {0: 1, 1: 1, 2: 1}
    assert collect_by_id(results.pop("simhash_near_dedup"), "text") == {0: None}
    assert all(
        collect_by_id(df, "text") == {0: None, 1: "", 2: " \n"}
        for df in results.values()
    )


def test_handles_empty_input(spark, tmp_path):
    corpus(spark, tmp_path, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns[-2:] == ["sequence_id", "offset"]
