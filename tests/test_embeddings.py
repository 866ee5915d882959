"""Nearest neighbours against comparing all vectors.  All vectors are made up."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from corvid import catalog
from corvid.plans import embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def check(rows, found, k=10, least=0.9):
    """Every row has its neighbours in order; ``least`` of them are among the true ones."""
    vectors = {i: np.array(v, np.float64) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    by_query, good, total = defaultdict(list), 0, 0
    for r in found:
        by_query[r["vec_id"]].append((r["rank"], r["neighbour_id"], r["distance"]))
    for size in {len(v) for v in vectors.values()}:
        ids = np.array([i for i, v in vectors.items() if len(v) == size])
        matrix = np.stack([vectors[i] for i in ids])
        for i, vector in zip(ids.tolist(), matrix):
            distance = np.sqrt(((matrix - vector) ** 2).sum(1))
            near = sorted(by_query.pop(i, []))
            assert [n[0] for n in near] == list(range(1, min(k, len(ids) - 1) + 1))
            assert [n[1:] for n in near] == sorted((n[1:] for n in near), key=lambda n: (n[1], n[0]))
            assert i not in [n[1] for n in near] and len({n[1] for n in near}) == len(near)
            assert [n[2] for n in near] == pytest.approx([distance[ids == n[1]][0] for n in near], abs=1e-9)
            if near:
                limit = np.sort(distance[ids != i])[len(near) - 1] + 1e-6
                good, total = good + sum(n[2] <= limit for n in near), total + len(near)
    assert not by_query and good >= least * total


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_stored_vectors(spark, data_root, table):
    folder = os.path.join(data_root, table)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()]
    check(rows, catalog.embedding_neighbours(spark, folder).collect())


def test_many_cells_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 50)
    monkeypatch.setattr(embeddings, "TASK_ROWS", 20)
    rng = np.random.default_rng(3)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(1500, 12)).astype(np.float32))]
    rows += [(2000 + k, rows[5][1]) for k in range(60)] + [(3000, [0.0, 1.0]), (3001, [-0.0, 1.0]), (3002, [5.0, 5.0]), (3003, [1.0])]
    rows += [(4000, None), (4001, []), (4002, [1.0, None]), (4003, [float("nan"), 1.0]), (4004, [float("inf"), 1.0])]
    frame = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    check(rows, embeddings.embedding_neighbours(frame).collect())
    assert embeddings.embedding_neighbours(frame.limit(0)).collect() == []
