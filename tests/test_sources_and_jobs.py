"""Raw-file readers, writing jobs and streaming jobs on inputs built here."""

import json
import os

import pytest
from pyspark.sql import functions as F

from meridian import streaming
from meridian.operators import analytics as A
from meridian.plans.jobs import run_all
from meridian.sources import files
from meridian.sources.tables import clean_readings, read_table


def test_text_documents_and_unsupported_types(spark, tmp_path):
    doc = tmp_path / "guide.md"
    doc.write_text("Pumps need oil. Check weekly!\n\n\nValves too.")
    df = files.read_text_documents(spark, [str(doc)], dataset_id=4)
    row = df.collect()[0]
    assert row.filename == "guide.md" and row.dataset_id == 4 and "Valves" in row.text
    with pytest.raises(ValueError):
        files.read_text_documents(spark, [str(tmp_path / "scan.pdf")], dataset_id=4)


def test_graph_json_errors_and_file_order(spark, tmp_path):
    good = tmp_path / "graph.json"
    good.write_text(json.dumps({"edges": [{"source": "assets", "target": "operations", "strength": "strong"},
                                          {"target": "quality"},
                                          {"source": "quality", "target": "Assets"}]}))
    edges = files.read_graph_json(spark, str(good)).orderBy("edge_idx").collect()
    assert [e.edge_idx for e in edges] == [0, 1, 2]
    bad = tmp_path / "bad.json"
    bad.write_text('{"edges": oops')
    with pytest.raises(ValueError):
        files.read_graph_json(spark, str(bad))
    with pytest.raises(FileNotFoundError):
        files.read_graph_json(spark, str(tmp_path / "missing.json"))


def test_run_all_is_idempotent_and_scoped(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    first = run_all(spark, odd, out, dataset_ids=[1, 2])
    again = run_all(spark, odd, out, dataset_ids=[1, 2])
    assert first["rows"] == again["rows"]
    metrics = spark.read.parquet(f"{out}/domain_metrics")
    assert {r.dataset_id for r in metrics.select("dataset_id").distinct().collect()} == {1, 2}
    assert spark.read.parquet(f"{out}/model_registry").count() == 6


def test_streaming_daily_trend_equals_batch(spark, odd, tmp_path):
    out = str(tmp_path / "trend")
    streamed = streaming.streaming_daily_trend(spark, os.path.join(odd, "readings.parquet"), out + "/t", out + "/ck")
    batch = A.daily_points(clean_readings(read_table(spark, odd, "readings")))
    cols = ["dataset_id", "domain", "metric_name", "day", "row_count", "sum_value", "avg_value"]
    a = sorted(tuple(r) for r in streamed.select(*cols).collect())
    b = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5]
        assert (x[5] is None and y[5] is None) or x[5] == pytest.approx(y[5])
    # a restart over the same input counts nothing twice
    again = streaming.streaming_daily_trend(spark, os.path.join(odd, "readings.parquet"), out + "/t", out + "/ck")
    assert again.agg(F.sum("row_count")).first()[0] == streamed.agg(F.sum("row_count")).first()[0]


def test_evaluation_checks_fail_loudly(spark, odd):
    from meridian.plans.evaluation import require_clean_ground_truth
    with pytest.raises(ValueError):
        require_clean_ground_truth(read_table(spark, odd, "questions"))


def test_ground_truth_file_feeds_the_question_checks(spark, tmp_path):
    from meridian.operators.evaluation import ground_truth_check
    # made-up questions for the test: one repeated id, one answerable question without a document
    doc = {"questions": [
        {"id": 1, "scope": "in_scope", "question_type": "fact", "question": "What is the torque?",
         "answer_keywords": ["torque"], "document": "sop.pdf", "section": "2"},
        {"id": 1, "scope": "in_scope", "question_type": "fact", "question": "What is the torque?",
         "answer_keywords": ["torque"], "document": "sop.pdf", "section": "2"},
        {"id": 2, "scope": "distractor", "question_type": "fact", "question": "Which valve?",
         "answer_keywords": [], "document": None, "section": "3"},
        {"id": 3, "scope": "out_of_scope", "question_type": "other", "question": "Weather?", "section": "-"}]}
    path = tmp_path / "questions.json"
    path.write_text(json.dumps(doc))
    questions = files.read_ground_truth(spark, str(path), dataset_id=7)
    assert questions.count() == 4 and {r.dataset_id for r in questions.collect()} == {7}
    problems = {(r.question_id, r.code) for r in ground_truth_check(questions).collect()}
    assert problems == {(1, "duplicate_id"), (2, "document_mismatch")}
