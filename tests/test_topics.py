"""Topics against a dense singular value decomposition."""

import numpy as np
import pytest
from quarry.plans import corpus


def dense(cells):
    rows, r = np.unique([c[0] for c in cells], return_inverse=True)
    columns, c = np.unique([c[1] for c in cells], return_inverse=True)
    matrix = np.zeros((len(rows), len(columns)))
    matrix[r, c] = [cell[2] for cell in cells]
    return matrix, columns


def check(cells, found, k):
    """``found``: rows (direction, column, singular value, loading)."""
    matrix, columns = dense(cells)
    values = np.linalg.svd(matrix, compute_uv=False)[:k]
    values = values[values > 1e-6 * values[0]]
    place = {name: i for i, name in enumerate(columns)}
    vectors, given = np.full((len(values), len(columns)), np.nan), np.zeros(len(values))
    for direction, column, value, loading in found:
        vectors[direction - 1, place[column]], given[direction - 1] = loading, value
    assert np.allclose(given, values, rtol=1e-3)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-6)
    apart = vectors @ matrix.T @ matrix - given[:, None] ** 2 * vectors
    assert np.linalg.norm(apart, axis=1).max() <= 1e-3 * values[0] ** 2


def test_corpus_topics(spark, tables):
    weights = [(r.doc_id, r.term, r.weight) for r in corpus.corpus_tf_idf(spark, tables).collect()]
    found = corpus.corpus_topics(spark, tables)
    assert found.dtypes == [("topic", "int"), ("term", "string"), ("singular_value", "double"), ("loading", "double")]
    check(weights, found.collect(), 20)
