"""The tree comparison of two blocks of vectors against all cosines."""

import numpy as np
import pytest

from tidemark.llm import vectors as V
from tidemark.llm.vectors import close_pairs, cover_tree


def _near(centres, n, rng):
    x = centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, 32)) * rng.choice([0.01, 0.04, 0.1], size=(n, 1))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@pytest.mark.parametrize("clusters, n, m", [(1, 300, 200), (12, 300, 300), (300, 300, 40), (1, 1, 50), (1, 1, 1)])
def test_close_pairs_equal_brute_force(clusters, n, m):
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    (a, tree_a), (b, tree_b) = ((x[order], tree) for x in (_near(centres, n, rng), _near(centres, m, rng))
                                for order, tree in [cover_tree(x, 0.25)])
    found = close_pairs(a, tree_a, b, tree_b, 0.95)
    want = np.argwhere(np.einsum("ij,kj->ik", a, b) >= 0.95)
    assert sorted(map(tuple, found)) == sorted(map(tuple, want))


def test_many_blocks_meet_in_few_tasks_and_keep_every_link(spark):
    for blocks in (1, 16, 300, 1000):
        side = V.band_size(blocks)
        assert all(len(V.band_pairs(b, range(blocks), side)) <= 16 for b in range(0, blocks, 7))
    # Made-up vectors: random ones, each with a near copy.
    rng = np.random.default_rng(9)
    first = rng.normal(size=(150, 8))
    x = np.concatenate([first, first + 0.05 * rng.normal(size=first.shape)])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    label = V.spanning(len(x), np.argwhere(close))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in V.linked_vectors(rows, block=6).collect()}
    assert found == {i: (int(close[i].sum()) - 1, int(label[i])) for i in range(len(x))}
