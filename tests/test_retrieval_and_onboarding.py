"""Approximate search against exact search, and onboarding jobs over the stored drops."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from meridian.plans import evaluation


def test_document_hits_split_into_right_and_wrong_passages(spark, sf001):
    rows = {(r["scope_group"], r["k"]): r for r in evaluation.document_hit_rate(spark, sf001).collect()}
    hits = {(r["scope_group"], r["k"]): r for r in evaluation.retrieval_metrics(spark, sf001).where("k is not null").collect()}
    assert len(rows) == 9 and set(hits) <= set(rows)
    for key, r in hits.items():
        assert rows[key]["questions"] == r["questions"]
        assert abs(rows[key]["document_hit_rate"] - rows[key]["wrong_passage_rate"] - r["hit_rate"]) < 1e-9
    for group in {g for g, _ in hits}:
        rates = [rows[group, k]["document_hit_rate"] for k in (1, 3, 5)]
        assert rates == sorted(rates) and rates[-1] > 0
