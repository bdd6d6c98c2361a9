"""Test each pipeline stage on synthetic cases, and the full pipeline on sample data and empty tables."""

from collections import Counter
from textwrap import fill

from pyspark.sql import functions as F

import corpus_pipeline
from terrace.llm import queries
from tests.llm.texts import (
    assert_conflicting_columns_unchanged,
    make_random_text,
    read_input_rows,
    table,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_pipeline_inputs(spark, data_dir, docs, labels, benchmark_items):
    for table_name, schema, records in (
        ("documents", DOCUMENTS_SCHEMA, docs),
        ("labels", "doc_id bigint, quality int, toxic int", labels),
        ("benchmark", "item_id bigint, text string", benchmark_items),
    ):
        table(spark, schema, records).write.parquet(
            str(data_dir / f"{table_name}.parquet")
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    item = make_random_text("item", 30)
    article = make_random_text("article", 400)
    # "zzyx" is a synthetic toxic word.
    texts = {
        n: (
            make_random_text(n, 30)
            if n % 4
            else " zzyx ".join(make_random_text((n, part), 8) for part in range(4))
        )
        for n in range(80)
    }
    texts |= {
        100: f"{make_random_text(100, 20)}\n{texts[1]}",
        101: article,
        102: fill(article),
        103: f"Solve: {item}, {texts[0][:9]}",
    }
    texts |= {104: None, 105: "", None: make_random_text("no id", 20)}
    records = [
        (n, text, None, None, text and len(text) or 0) for n, text in texts.items()
    ]
    data_dir = write_pipeline_inputs(
        spark,
        tmp_path,
        records + [records[2]],
        [(n, 1, int(n % 4 == 0)) for n in range(80)],
        [(1, item)],
    )

    docs_df, dropped_ids = (
        add_conflicting_columns(queries.read_table(spark, data_dir, "documents")),
        {},
    )
    for stage_name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / stage_name))
        previous_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / stage_name))
        assert docs_df.drop("epoch").dtypes == previous_df.dtypes
        dropped_ids[stage_name] = sorted(
            row.doc_id
            for row in previous_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        )
    assert dropped_ids == {
        "toxicity": list(range(0, 80, 4)),
        "line_dedup": [],
        "simhash_near_dedup": [2, 102, 105],
        "benchmark_decontamination": [103],
        "source_mixing": [104],
    }
    assert docs_df.filter("doc_id = 100").select("text", "n_chars").collect() == [
        (make_random_text(100, 20), len(make_random_text(100, 20)))
    ]
    assert_conflicting_columns_unchanged(docs_df)


def test_removes_toxic_rows_duplicate_lines_and_contamination_from_sample(
    spark, sample_dir
):
    mixed_df = corpus_pipeline.run(spark, sample_dir)
    assert mixed_df.agg(F.max("epoch")).first()[0] in (1, 2)
    texts = dict(mixed_df.filter("epoch = 0").select("doc_id", "text").collect())
    toxic_ids = {
        doc_id
        for doc_id, is_toxic in read_input_rows(sample_dir, "labels", "doc_id", "toxic")
        if is_toxic
    }
    assert len(texts) > 400 and len(toxic_ids & texts.keys()) <= 0.1 * len(toxic_ids)
    assert (
        max(
            Counter(
                line
                for text in texts.values()
                for line in text.split("\n")
                if len(line) > 20
            ).values()
        )
        == 1
    )
    assert not any(
        item in text
        for (item,) in read_input_rows(sample_dir, "benchmark", "text")
        for text in texts.values()
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_pipeline_inputs(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
