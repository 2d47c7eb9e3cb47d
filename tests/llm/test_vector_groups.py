"""Links and groups of vectors against all cosines computed one by one."""

import numpy as np

from wattbook.llm.vector_groups import near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, component_id string"


def plain_groups(rows, threshold):
    usable = {i: np.array(v, dtype=np.float32).astype(float) for i, (_, v, _) in enumerate(rows)
              if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: set() for i in range(len(rows))}
    for i, a in usable.items():
        for j, b in usable.items():
            if i < j and len(a) == len(b):
                if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
    result = []
    for i, (vec_id, _, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo.extend(new)
        result.append((vec_id, len(links[i]), min(rows[j][0] for j in reached)))
    return sorted(result)


def made_up_vectors():
    """Groups around a few directions at all distances, copies, and odd vectors."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    near = centres[rng.integers(12, size=260)] + rng.normal(size=(260, 8)) * rng.choice([0.05, 0.2, 0.3], (260, 1))
    vectors = near.tolist() + near[:20].tolist() + (near[:10] * 1e30).tolist() + (near[:5] * 1e-30).tolist()
    vectors += [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7,
                [1.0, 2.0], [1.0, 2.1], [-0.0] * 8]
    ids = rng.permutation(len(vectors)) * 3
    return [(int(i), v, "x") for i, v in zip(ids, vectors)]


def test_links_and_groups_match_all_cosines(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = plain_groups(rows, 0.9)
    assert sum(n for _, n, _ in expected) > 500
    for tile_values in (100, 1 << 22):
        assert sorted(tuple(r) for r in near_vectors(table, tile_values=tile_values).collect()) == expected


def test_an_empty_table_has_no_groups(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
