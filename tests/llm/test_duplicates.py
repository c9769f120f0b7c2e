"""Connected components, fingerprints and vectors against brute force."""

import random

import numpy as np
import pytest
import xxhash

from riskframe.llm import simhash, vector_neighbours
from riskframe.llm.graph import connected_components


def components(nodes, linked):
    """Smallest reachable node of each node."""
    found = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack += [other for other in nodes if other not in found and linked(node, other)]
    return found


def test_connected_components(spark):
    rng = random.Random(1)
    edges = {(rng.randrange(300), rng.randrange(300)) for _ in range(200)}
    edges |= {(i, i + 1) for i in range(400, 460)} | {(500, 500 + i) for i in range(1, 50)}
    frame = spark.createDataFrame([*edges, *edges, (None, 3), (4, None)], "a long, b long")
    both = edges | {(b, a) for a, b in edges}
    nodes = {a for a, b in both if a != b}
    expected = components(nodes, lambda a, b: (a, b) in both)
    assert {r["node"]: r["component"] for r in connected_components(frame).collect()} == expected


def test_fingerprint():
    text = "One  two\tTHREE four\nfive five five five five five\x0bÄ"
    words = "one two three four five five five five five five Ä".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0


@pytest.mark.parametrize(("distance", "block"), [(4, 4096), (4, 5), (1, 4096), (3, 4096), (0, 4096)])
def test_fingerprint_links(spark, monkeypatch, distance, block):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    rng = random.Random(distance)
    bits = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(250):
        near = rng.choice(sorted(bits))
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            near ^= 1 << bit
        bits.add(near)
    signed = [int(b) for b in np.array(sorted(bits), np.uint64).view(np.int64)]
    frame = spark.createDataFrame([(b,) for b in signed], "bits long")
    expected = components(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
    found = {r["node"]: r["component"]
             for r in connected_components(simhash.fingerprint_links(frame, distance)).collect()}
    assert {b: found.get(b, b) for b in signed} == expected


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_neighbours, "BLOCK", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    spread = [c + s * rng.normal(size=(n, 16)) for c, s, n in zip(centres, [.02, .2, .25, .3] * 3, [60, 20, 9] * 4, strict=True)]
    vectors, labels = np.concatenate(spread), rng.integers(0, 2, sum(map(len, spread)))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in vector_neighbours.near_duplicate_vectors(frame).collect()}
    expected = components(range(len(rows)), lambda a, b: near[a, b])
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert [found[i]["n_links"] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()


def test_groups_linked_across(spark):
    """Each vector has more and nearer neighbours in its own group than in the other."""
    rng = np.random.default_rng(5)
    shift = np.sqrt(1 / 0.935**2 - 1)
    groups = [np.eye(32)[0] + at * np.eye(32)[1] + 0.001 * rng.normal(size=(25, 32)) for at in (0, shift)]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate(groups))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_neighbours.near_duplicate_vectors(frame).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(49, 0)}


def test_pairs_among_many_vectors(spark):
    """Every vector has one link, and thousands of others are further away."""
    rng = np.random.default_rng(6)
    first, aside = rng.normal(size=(2, 10_000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    second = 0.935 * first + np.sqrt(1 - 0.935**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([first, second]))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_neighbours.near_duplicate_vectors(frame).collect()
    assert [r for r in found if (r["n_links"], r["component_id"]) != (1, r["vec_id"] % 10_000)] == []
