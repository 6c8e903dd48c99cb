"""k-means, agglomerative merges and agreement measures against brute-force versions."""

import numpy as np
import pandas as pd
import pytest

from tillsight.operators import hierarchy as hc
from tillsight.operators import kmeans as km
from tillsight.operators import segments as sg


def blobs(n_per=60, seed=3):
    rng = np.random.default_rng(seed)
    centers = np.array([[0.0, 0.0, 0.0], [8.0, 0.0, 0.0], [0.0, 8.0, 2.0]])
    x = np.concatenate([c + rng.normal(scale=0.5, size=(n_per, 3)) for c in centers])
    truth = np.repeat(np.arange(3), n_per)
    return x, truth


def numpy_lloyd(x, k, starts, seed=0, iters=100):
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(starts):
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(iters):
            lab = np.argmin(((x[:, None] - c[None]) ** 2).sum(2), 1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x - c[lab]) ** 2).sum())
    return best


def ari(a, b):
    """Adjusted Rand index by counting all pairs of points."""
    same_a, same_b = (np.equal.outer(x, x)[np.triu_indices(len(x), 1)] for x in (np.asarray(a), np.asarray(b)))
    expected = same_a.sum() * same_b.sum() / len(same_a)
    return ((same_a & same_b).sum() - expected) / ((same_a.sum() + same_b.sum()) / 2 - expected)


@pytest.fixture(scope="module")
def blob_points(spark):
    x, truth = blobs()
    pdf = pd.DataFrame({"id": np.arange(len(x)), "dataset": 0, "PC1": x[:, 0], "PC2": x[:, 1], "PC3": x[:, 2]})
    return x, truth, spark.createDataFrame(pdf)


def test_equally_near_centroids_leave_a_point_to_the_first():
    rng = np.random.default_rng(4)
    x, c = rng.normal(size=(5000, 3)), rng.normal(size=(40, 4, 3))
    c[::2, 3], c[::3, 2] = c[::2, 1], c[::3, 0]
    totals = [(np.zeros((40, 4), np.int64), np.zeros((40, 4)), np.zeros((40, 4, 3)))]
    km._add_batch(totals, x, np.arange(5000), 0, [{"k": 4, "datasets": np.zeros(40, int), "resamples": np.full(40, -1), "c": c}], 1)
    for run in range(40):
        d = ((x[:, None] - c[run]) ** 2).sum(2)
        lab = d.argmin(1)
        assert totals[0][0][run].tolist() == np.bincount(lab, minlength=4).tolist()
        np.testing.assert_allclose(totals[0][1][run], np.bincount(lab, d.min(1), 4), atol=1e-8)
        np.testing.assert_allclose(totals[0][2][run], [x[lab == j].sum(0) for j in range(4)], atol=1e-8)


def test_kmeans_recovers_blobs_and_matches_numpy(blob_points):
    x, truth, df = blob_points
    cols = ["PC1", "PC2", "PC3"]
    res = km.lloyd(df, cols, km.make_runs([2, 3, 4], 10), seed=1)
    best = {k: r for (_, _, k), r in km.best_runs(res).items()}
    lab = np.argmin(((x[:, None] - best[3].centroids[None]) ** 2).sum(2), 1)
    assert ari(lab, truth) == pytest.approx(1.0)
    for k in (2, 3, 4):
        assert best[k].wcss <= numpy_lloyd(x, k, 30) * 1.01
        assert (best[k].sizes > 0).all()


def test_assignment_ties_go_to_lowest_index(spark):
    df = spark.createDataFrame([(1, 0.0)], "id long, PC1 double")
    out = km.assign(df, np.array([[-1.0], [1.0]]), ["PC1"]).first()
    assert out["raw_cluster"] == 1 and out["dist2"] == 1.0


def test_hash_uniform_is_order_free():
    ids = np.arange(1000)
    u = km.hash_uniform(ids, 1, 5)
    perm = np.random.default_rng(0).permutation(1000)
    assert np.array_equal(km.hash_uniform(ids[perm], 1, 5), u[perm])
    assert 0.45 < u.mean() < 0.55
    share = km.in_resample(ids, 1, 3).mean()
    assert abs(share - (1 - np.exp(-1))) < 0.05


def naive_agglomerate(x, linkage, k):
    """O(n^3) agglomeration on all point pairs, cut at k groups."""
    clusters = [[i] for i in range(len(x))]
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    heights = []

    def dist(a, b):
        if linkage == "complete":
            return d[np.ix_(a, b)].max()
        if linkage == "average":
            return d[np.ix_(a, b)].mean()
        ca, cb = x[a].mean(0), x[b].mean(0)
        return np.sqrt(2 * len(a) * len(b) / (len(a) + len(b))) * np.linalg.norm(ca - cb)

    labels = None
    while len(clusters) > 1:
        if len(clusters) == k:
            labels = np.empty(len(x), dtype=int)
            for j, c in enumerate(clusters):
                labels[c] = j
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                v = dist(clusters[i], clusters[j])
                if best is None or v < best[0]:
                    best = (v, i, j)
        v, i, j = best
        heights.append(v)
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    return labels, np.sort(heights)


@pytest.mark.parametrize("linkage", ["ward", "complete", "average"])
def test_nn_chain_matches_naive(linkage):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(c, 0.7, size=(15, 2)) for c in ([0, 0], [5, 0], [0, 5])])
    merges = hc.nn_chain(x, np.ones(len(x)), linkage)
    labels = hc.cut(merges, len(x), 3)
    ref_labels, ref_heights = naive_agglomerate(x, linkage, 3)
    assert np.allclose(np.sort(merges[:, 2]), ref_heights)
    assert ari(labels, ref_labels) == pytest.approx(1.0)


def test_cluster_points_on_blobs(blob_points):
    x, truth, df = blob_points
    out = hc.cluster_points(df, ["PC1", "PC2", "PC3"], 3).toPandas().sort_values("id")
    for lk in hc.LINKAGES:
        assert ari(out[lk].to_numpy(), truth) == pytest.approx(1.0)
        assert set(out[lk]) == {1, 2, 3}


def test_adjusted_rand_known_answer_and_relabelling(spark):
    t = [[1152, 486, 1], [1484, 2, 1], [2, 1206, 0]]
    for rows in (t, [row[::-1] for row in t[::-1]]):
        table = spark.createDataFrame([(i, j, n) for i, row in enumerate(rows) for j, n in enumerate(row)], "a int, b int, n long")
        assert sg.adjusted_rand(table) == pytest.approx(0.397, abs=5e-4)


def test_agreement_counts_all_pairs(spark):
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 3, (2, 60))
    left = spark.createDataFrame([(i, int(v)) for i, v in enumerate(a)], "CustomerID long, x int")
    right = spark.createDataFrame([(i, int(v)) for i, v in enumerate(b)], "CustomerID long, y int")
    table = sg.contingency(left, right, "x", "y")
    assert sg.adjusted_rand(table) == pytest.approx(ari(a, b))
    assert sum(r["n"] for r in table.collect()) == 60


def test_sums_of_resampled_runs_match_plain_loops():
    rng = np.random.default_rng(4)
    x, ids = np.round(rng.normal(size=(500, 3)), 1), np.arange(500)
    resamples, centroids = np.array([-1, 2, 2, 0]), rng.normal(size=(4, 3, 3))
    centroids[1, 2] = centroids[1, 0]      # a tie goes to the first cluster
    groups = [{"k": 3, "datasets": np.zeros(4, int), "resamples": resamples, "c": centroids}]
    counts, sse, sums = np.zeros((4, 3), np.int64), np.zeros((4, 3)), np.zeros((4, 3, 3))
    km._add_batch([(counts, sse, sums)], x, ids, 0, groups, 1)
    for r, b in enumerate(resamples):
        own = x if b < 0 else x[km.in_resample(ids, 1, int(b))]
        dist = ((own[:, None] - centroids[r][None]) ** 2).sum(2)
        for j in range(3):
            mine = dist.argmin(1) == j
            assert counts[r, j] == mine.sum()
            assert np.allclose(sums[r, j], own[mine].sum(0)) and np.isclose(sse[r, j], dist[mine, j].sum())
