"""Tests for the ingestion workflow and model-based embeddings."""

import json
import random

import numpy as np
import pytest

from roomloom.plans.content import semantic, workflow
from roomloom.sources.tables import table_path
from tests import odd_tables
from tests.comparing import assert_same_rows
from tests.stopping import stopped_before_commit_to


def test_ingest_retries_failed_stage_twice_and_skips_completed_stages(
    spark, odd_dir, tmp_path
):
    paths = {"source": table_path(odd_dir, "content_files"), "output": str(tmp_path)}
    config = json.dumps({**paths, "dimensions": 8, "retry_delay_seconds": 0})

    with stopped_before_commit_to("parsed_files") as commit_attempts:
        workflow.ingest(spark, config=config)
    assert commit_attempts == ["parsed_files"] * 3
    with stopped_before_commit_to("file_vectors") as commit_attempts:
        workflow.ingest(spark, config=config)
    assert commit_attempts == ["parsed_files"] + ["file_vectors"] * 3

    parsed_files = set((tmp_path / "parsed_files").iterdir())
    files = workflow.ingest(spark, config=config).collect()
    assert set((tmp_path / "parsed_files").iterdir()) == parsed_files
    assert len(files) == len(odd_tables.generate_tables()["content_files"])
    assert {len(file.embedding) for file in files if file.outcome == "ok"} == {8}


def test_rerun_picks_up_new_uploads_and_config_changes(spark, tmp_path):
    def run_ingest(output_name, dimensions):
        source = table_path(str(tmp_path), "content_files")
        config = {
            "source": source,
            "output": str(tmp_path / output_name),
            "dimensions": dimensions,
        }
        return workflow.ingest(spark, config=json.dumps(config)).toArrow()

    uploads = [
        {"upload_id": n, "file_path": "a.txt", "file_text": f"text {n}"}
        for n in range(3)
    ]
    odd_tables.write(tmp_path, {"content_files": uploads[:1]})
    assert run_ingest("used", 8).num_rows == 1
    odd_tables.write(tmp_path, {"content_files": uploads[1:]})
    assert run_ingest("used", 8).num_rows == 3
    assert_same_rows(run_ingest("used", 4), run_ingest("fresh", 4))


def embed(spark, base_dir, texts, **model_options):
    uploads = [
        {"upload_id": n, "file_path": "a.txt", "file_text": t}
        for n, t in enumerate(texts)
    ]
    data_dir = odd_tables.write(base_dir / "data", {"content_files": uploads})
    files_df = semantic.embed_files_with_model(
        spark, data_dir, **model_options
    ).orderBy("upload_id")
    return [file.embedding for file in files_df.collect()]


def test_embeds_with_pretrained_word_vectors(spark, tmp_path):
    model_df = spark.sql("VALUES ('up', array(1F, 0F)), ('right', array(0F, 2F))")
    model_df.toDF("word", "vector").write.parquet(str(tmp_path / "model"))
    texts = ["Up, up, up; right? RIGHT.", "unknown", None]
    embeddings = embed(spark, tmp_path, texts, word_vectors=str(tmp_path / "model"))
    assert embeddings == [pytest.approx([0.6, 0.8]), None, None]


def test_custom_encoder_receives_full_text_in_passages(spark):
    def load_encoder():
        def encode_letter_frequencies(passages):
            assert all(len(passage.split()) <= 50 for passage in passages)
            return np.array(
                [[p.count(c) / len(p.split()) for c in "ab"] for p in passages]
            )

        return encode_letter_frequencies

    rows = [(1, " ".join("a" * 333 + "b" * 444)), (2, ""), (3, None)]
    texts_df = spark.createDataFrame(rows, "upload_id long, body string")
    embeddings_df = semantic.encode_passages(texts_df, load_encoder, passage_words=50)
    assert dict(embeddings_df.collect()) == {1: pytest.approx([0.6, 0.8])}


def test_trained_vectors_capture_topic_similarity_without_word_overlap(spark, tmp_path):
    rng = random.Random(0)
    topics = [
        ["soup", "bread", "wine", "cheese", "salad", "fruit"],
        ["screen", "cable", "lamp", "stage", "plug", "mic"],
    ]
    corpus = [" ".join(rng.choices(rng.choice(topics), k=40)) for _ in range(600)]
    soup, wine, cable, *_ = embed(spark, tmp_path, ["soup", "wine", "cable", *corpus])
    assert np.dot(soup, wine) > np.dot(soup, cable) + 0.3


def test_training_includes_single_occurrence_words_and_is_deterministic(
    spark, tmp_path
):
    texts = ["vegan buffet terrace", "alone", *["the usual words"] * 10, "?!"]
    *vectors, no_token_vector = embed(spark, tmp_path / "first", texts)
    assert (
        np.linalg.norm(vectors, axis=1) == pytest.approx([1] * 12)
        and no_token_vector is None
    )
    assert embed(spark, tmp_path / "second", texts) == [*vectors, None]
