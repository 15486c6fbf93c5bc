from collections import Counter
from itertools import combinations

import numpy as np

from caseload.llm import embedding_dedup
from caseload.llm.binary_codes import Quantiser, learn_rotations
from caseload.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.samples import collect_sorted, connected, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(rows):
    vectors = {
        index: normalize(np.array(vector, np.float32).astype(float))
        for index, (_, vector, label) in enumerate(rows)
        if label is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    }
    pairs = [
        (a, b)
        for a, b in combinations(vectors, 2)
        if rows[a][2] == rows[b][2] and len(vectors[a]) == len(vectors[b])
        if vectors[a] @ vectors[b] >= 0.98
    ]
    degrees = Counter(node for pair in pairs for node in pair)
    roots = connected(len(rows), pairs)
    for index, (vec_id, _, _) in enumerate(rows):
        member_ids = [row[0] for row, root in zip(rows, roots) if root == roots[index]]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield vec_id, degrees[index], min_id, min_id == vec_id


def test_matches_brute_force_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_NODES", 16)
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(150, 32)))
    cluster = rotate_to_cosine(rng, np.tile(base[0], (150, 1)), 0.99)
    chain = [base[1]]
    for _ in range(40):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.985))
    near_threshold = [
        rotate_to_cosine(rng, base[2:30], 0.9801),
        rotate_to_cosine(rng, base[30:60], 0.9799),
    ]
    vectors = np.vstack([base, cluster * 50, chain, *near_threshold]).tolist()
    rows = [
        (int(i), vector, 1) for i, vector in zip(rng.permutation(len(vectors)), vectors)
    ]

    first = vectors[0]
    rows += [
        rows[5],
        (-1, vectors[7], 1),
        (None, vectors[8], 1),
        (rows[9][0], vectors[99], 1),
    ]
    rows += [
        (901, first, 2),
        (902, first, None),
        (903, first, None),
        (904, first + [0.0], 1),
    ]
    for invalid_vector in (
        None,
        [],
        [0.0] * 32,
        [None, *first[1:]],
        [np.nan] * 32,
        [np.inf, *first[1:]],
    ):
        rows += [
            (len(rows) + 1000, invalid_vector, 1),
            (len(rows) + 1001, invalid_vector, 1),
        ]
    rows += [(910, [1.0, 2.0], 1), (911, [1e30, 2.01e30], 1), (None, [3.0], 7)]
    result_df = find_near_duplicate_vectors(make_df(spark, rows, VECTORS_SCHEMA))
    assert collect_sorted(result_df, "*") == sorted(brute_force(rows), key=repr)


def test_recall_at_threshold_for_isotropic_and_anisotropic_vectors():
    rng = np.random.default_rng(1)
    for shift, scale in [(0, np.ones(64)), (0.3, np.geomspace(1, 0.1, 64))]:
        vectors = normalize(rng.normal(size=(4000, 64)) * scale + shift)
        quantiser = Quantiser.fit(
            vectors[:1000], key_bits=20, cosine=0.98, recall=0.9999
        )
        collisions = quantiser.keys(vectors) == quantiser.keys(
            rotate_to_cosine(rng, vectors, 0.98)
        )
        assert collisions.any(axis=1).mean() >= 0.99


def test_learned_rotation_reduces_quantisation_error_with_balanced_codes():
    vectors = normalize(
        np.random.default_rng(2).normal(size=(1000, 64)) * np.geomspace(1, 0.1, 64)
    )
    initial, learned = (learn_rotations(vectors, 3, n)[:, -64:] for n in (0, 20))
    assert np.allclose(learned.T @ learned, np.eye(64), atol=1e-4)
    assert np.abs(vectors @ learned).mean() > 1.05 * np.abs(vectors @ initial).mean()
    assert np.abs(np.sign(vectors @ learned).mean(axis=0)).max() < 0.15


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
    )
