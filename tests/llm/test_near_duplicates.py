import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clickscope.llm.components import connected_components
from clickscope.llm.near_duplicates import BKTree, fingerprint, fingerprint_links, near_duplicate_groups, without_near_duplicates

SCHEMA = "doc_id bigint, text string, fingerprint string"


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(x, 42) for x in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def components(points, radius):
    root = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if (int(points[i]) ^ int(points[j])).bit_count() <= radius:
                a, b = root[i], root[j]
                root = [min(a, b) if x in (a, b) else x for x in root]
    return root


@pytest.mark.parametrize("text", ["", "  \n", "One", "one TWO", "a b c", "É é the quick brown fox " * 30, "x y z w"])
def test_fingerprint_counts_every_shingle(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tree_finds_all_points_within_the_radius(radius):
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**63, 20).astype(np.uint64)
    points = np.unique(np.concatenate([centres ^ np.uint64(1 << int(b)) for b in draw.integers(0, 63, 12)] + [centres]))
    tree = BKTree.from_bytes(BKTree.build(points).to_bytes())
    query, node = tree.within(points, radius)
    near = np.bitwise_count(points[:, None] ^ tree.points[None, :]) <= radius
    assert set(zip(query.tolist(), node.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_links_join_what_lies_close_even_over_many_trees(spark):
    draw = np.random.default_rng(2)
    walk = [int(draw.integers(0, 2**62))]
    for _ in range(150):  # a chain of small steps, beside lone points
        walk.append(walk[-1] ^ (1 << int(draw.integers(0, 63))) ^ (1 << int(draw.integers(0, 63))))
    points = sorted({*walk, *(int(x) for x in draw.integers(0, 2**62, 60))})
    frame = spark.createDataFrame([(x,) for x in points], "fingerprint bigint")
    found = {r.node: r.component for r in connected_components(fingerprint_links(frame, 2, tree_size=16)).collect()}
    expected = components(points, 2)
    assert [found.get(x, x) for x in points] == [points[i] for i in expected]


def test_components_of_chains_stars_and_repeats(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (5, 4), (200, 199)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 130), 100), 200: 199}


def test_groups_with_nulls_copies_and_clashing_columns(spark):
    rows = [(3, "The cat sat on a mat", "x"), (1, "the CAT sat  on a mat", None), (2, "something else entirely here", "y"), (9, None, "z"), (8, " ", "z"), (None, "the cat sat on a mat", "n"), (2, "something else entirely here", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(3, 1), (1, 1), (2, 2), (2, 2), (9, 8), (8, 8), (None, 1)], key=str)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 8]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
