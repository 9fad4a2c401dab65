"""Test that each pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import corpus_pipeline
from roomloom.sources.workspace import materialize
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text, table

DOCS_SCHEMA = "doc_id long, text string, source string"


def write_inputs(spark, data_dir, docs, benchmark_items):
    table(spark, docs, DOCS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_injected_documents_are_dropped_at_expected_stage(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 20)
    clean_texts = [generate_text(rng, 100) for _ in range(6)]
    rows = [(n, text, "a" if n < 4 else None) for n, text in enumerate(clean_texts)]
    rows += [rows[0], (10, clean_texts[1], "b"), (11, f"{clean_texts[2]} more", "b")]
    rows += [
        (20, f"{generate_text(rng, 80)} {benchmark_text}", "c"),
        (30, "spam " * 100, "d"),
    ]
    write_inputs(
        spark,
        tmp_path,
        rows + [(*doc, "e") for doc in EDGE_CASE_DOCS],
        [(1, benchmark_text)],
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))

    assert ids_by_stage[:3] == [
        [0, *range(6), 10, 11, 20],
        [*range(6), 20],
        [*range(6)],
    ]
    assert Counter(max(doc_id, 3) for doc_id in ids_by_stage[3]) == {3: 2, 4: 2, 5: 2}
    assert ids_by_stage[4] == ids_by_stage[3]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
