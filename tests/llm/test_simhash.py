"""Near-duplicates are grouped as comparing all pairs groups them."""

import random

import numpy as np
import xxhash

from partsmith.llm.components import connected_components
from partsmith.llm.simhash import fingerprint, group_near_duplicates, link_fingerprints
from partsmith.operators import joins


def groups_of(nodes, linked):
    """The smallest reachable node of each node."""
    group = {n: n for n in nodes}
    while True:
        new = {n: min([group[n], *(group[m] for m in nodes if linked(n, m))]) for n in nodes}
        if new == group:
            return group
        group = new


def test_fingerprint():
    assert fingerprint("", 4) == fingerprint(" \n", 4) == 0
    assert fingerprint("One two", 4) == xxhash.xxh64_intdigest("one two", 42)
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in ("é b c d", "b c d e", "c d e f")]
    assert fingerprint("é B\tc d\ne f", 4) == sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 1.5)


def test_links_join_what_all_pairs_join(spark):
    rng = random.Random(4)
    flip = lambda x, most: x ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(most + 1))})
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = {flip(s, 5) for s in seeds for _ in range(15)} | {flip(seeds[0], 3) for _ in range(100)}
    signed = {int(np.uint64(p).view(np.int64)) for p in prints}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for nearest in (1, 4, 16):
        links = {(r.a, r.b) for r in link_fingerprints(table, 4, nearest).collect()}
        assert all(near(a, b) for a, b in links)
        both = links | {(b, a) for a, b in links}
        assert groups_of(signed, lambda a, b: (a, b) in both) == groups_of(signed, near)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 400)] + [(500, 500), (None, 3)]
    table = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 400)}
    assert connected_components(table.limit(0)).collect() == []


def test_tables(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text.upper()), (8, None), (7, ""), (9, "something else altogether, in other words"), (9, "something else altogether, in other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in group_near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_large_groups_are_spread(spark, monkeypatch):
    """Keys of ten rows or more are treated like those of a third of a large table."""
    found, hot_keys = [], joins.hot_keys
    monkeypatch.setattr(joins, "hot_keys", lambda df, key, _: found.append(hot_keys(df, key, 10)) or found[-1])
    edges = spark.createDataFrame([(i // 40 * 40, i) for i in range(80)] + [(39, 79)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == dict.fromkeys(range(80), 0)
    copies = [(i, "the same words in every one of these texts") for i in range(30, 60)]
    docs = spark.createDataFrame([*copies, (1, "other words stand in this one"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in group_near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 2} | dict.fromkeys(range(30, 60), 30)
    assert any(found)
