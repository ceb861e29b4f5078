import random

from pyspark.sql import functions as F

import corpus_pipeline
from citytally.llm.tables import DOCUMENTS, LABELS
from citytally.sources.parquet_files import write_table
from tests.llm.support import make_near_duplicate, generate_text


def test_each_stage_filters_expected_documents_and_preserves_schema(spark, tmp_path):
    rng = random.Random(17)
    valid = {
        doc_id: generate_text(rng, rng.randint(5, 300) + 100) for doc_id in range(40)
    }
    valid[40] = generate_text(rng, 20_000)
    # Synthetic spam; only the first half is labelled.
    spam = {
        100 + n: generate_text(rng, 90).upper().replace(" ", "!! ") for n in range(20)
    }
    empty = {200: None, 201: ""}
    repetitive = {300: "Just four short words", 301: f"{valid[1]} {valid[1][:500]}"}
    duplicates = {
        400: valid[2],
        401: make_near_duplicate(rng, valid[3], 1),
        None: valid[4],
    }
    texts = [*(valid | spam | empty | repetitive | duplicates).items(), (5, valid[5])]
    rows = [(doc_id, text, None, rng.choice(["a", None]), 0) for doc_id, text in texts]
    labels = [(n, 1, 0) for n in [*range(10, 41), 300]] + [
        (n, 0, 0) for n in range(100, 110)
    ]
    spark.createDataFrame(labels, LABELS.schema).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    extra_columns = {
        name: F.lit("own") for name in ("kept", "document", "n_words", "length")
    }
    docs = spark.createDataFrame(rows, DOCUMENTS.schema).withColumns(extra_columns)
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert ids_by_stage == [
        set(valid | repetitive | duplicates),
        set(valid | duplicates),
        set(valid),
        set(valid),
    ]
    assert docs.filter("start = 0").count() == len(valid)


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for feed in (DOCUMENTS, LABELS):
        spark.createDataFrame([], feed.schema).write.parquet(
            str(tmp_path / f"{feed.name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
