"""Near vectors on made-up clusters, against all pairs."""

import numpy as np

from eventide.llm.near_vectors import link_near


def test_links_and_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for spread in (0.02, 0.05, 0.06, 0.3):
        centre = rng.normal(size=16)
        rows += [(centre + rng.normal(size=16) * spread * 4).tolist() for _ in range(60)]
    rows += [rows[0]] * 30 + [[2 * x for x in rows[1]]]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3, [1.0] * 3]
    table = spark.createDataFrame([(k * 3, v, 0) for k, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, n_links long")
    found = {r["vec_id"] // 3: r for r in link_near(table).collect()}
    usable = [k for k, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {k: np.array(rows[k]) / np.linalg.norm(rows[k]) for k in usable}
    near = {k: {j for j in usable if j != k and len(unit[j]) == len(unit[k]) and unit[j] @ unit[k] >= 0.9} for k in usable}
    group = {k: k for k in range(len(rows))}
    for _ in range(20):
        for k in usable:
            group[k] = min(group[j] for j in near[k] | {k})
    for k in range(len(rows)):
        assert (found[k]["n_links"], found[k]["component_id"]) == (len(near.get(k, ())), 3 * group[k])
        assert found[k]["kept"] == (group[k] == k)


def test_pairs_far_from_all_others_are_found(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[:400] = x[400:800] + rng.normal(size=(400, 64)) * 0.055
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    link = x @ x.T >= 0.9
    table = spark.createDataFrame([(k, v) for k, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in link_near(table).collect()}
    assert link.sum() > len(x) + 400
    assert [found[k]["n_links"] for k in range(len(x))] == (link.sum(1) - 1).tolist()
    assert [found[k]["component_id"] for k in range(len(x))] == link.argmax(1).tolist()


def test_an_empty_table_has_no_groups(spark):
    assert link_near(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
