"""Features and segments against pandas/numpy recomputations and k-means invariants."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segmentflow.operators import features as fe
from segmentflow.operators import segments as sg
from segmentflow.plans import segmentation

AS_OF = pd.Timestamp("2026-04-01")


def base_pandas(spark, root):
    users = spark.read.parquet(f"{root}/user_profiles.parquet").toPandas()
    crm = spark.read.parquet(f"{root}/crm_records.parquet").toPandas()
    active = users[users["is_active"].fillna(False).astype(bool)][["user_id", "age", "gender"]]
    active = active[active["user_id"].notna()]
    crm = crm[crm["user_id"].notna()][["user_id", "total_spend", "last_purchase_date", "product_category"]]
    base = active.merge(crm, on="user_id", how="inner")
    base["recency"] = (AS_OF - pd.to_datetime(base["last_purchase_date"])).dt.days.astype(float)
    return base


def z(series):
    x = series.astype(float)
    mean = x.mean(skipna=True)
    filled = x.fillna(mean)
    std = filled.std(ddof=0)
    return (filled - mean) / std if std else filled * 0.0


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_standardize_matches_pandas_and_has_unit_variance(spark, root):
    base = base_pandas(spark, root)
    want = sorted(zip(base["user_id"], z(base["age"]), z(base["total_spend"]), z(base["recency"])))
    got_df = segmentation.standardize_features(spark, root)
    got = sorted(tuple(r) for r in got_df.collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0]
        assert np.allclose(g[1:], w[1:], atol=1e-9)
    stats = got_df.agg(*[F.avg(c) for c in ["age_z", "spend_z", "recency_z"]], *[F.stddev_pop(c) for c in ["age_z", "spend_z", "recency_z"]]).first()
    assert np.allclose(list(stats)[:3], 0, atol=1e-9)
    assert np.allclose(list(stats)[3:], 1, atol=1e-9)


def test_impute_uses_mean_and_smallest_mode(spark, root):
    base = base_pandas(spark, root)
    got = segmentation.impute_features(spark, root).toPandas()
    for c in ["age", "total_spend", "recency"]:
        assert got[c].notna().all()
        assert np.isclose(got[c].mean(), base[c].astype(float).mean(skipna=True))
    for c in ["gender", "product_category"]:
        counts = base[c].dropna().value_counts()
        mode = sorted(counts[counts == counts.max()].index)[0]
        assert got[c].notna().all()
        assert (got[c] == mode).sum() == (base[c] == mode).sum() + base[c].isna().sum()


def test_one_hot_gives_one_level_per_field(spark, root):
    hot = segmentation.one_hot_categories(spark, root)
    base_rows = segmentation.ml_data_prep(spark, root).count()
    per_field = hot.groupBy("field").agg(F.sum("indicator").alias("ones")).collect()
    assert {r["field"]: r["ones"] for r in per_field} == {"gender": base_rows, "product_category": base_rows}
    levels = [r["level"] for r in hot.filter(F.col("field") == "gender").select("level").distinct().collect()]
    assert None in levels


def test_stand_in_model_matches_numpy(spark, root):
    base = base_pandas(spark, root)
    frame = pd.DataFrame({"user_id": base["user_id"], "cat": base["product_category"],
                          "a": z(base["age"]), "s": z(base["total_spend"]), "r": z(base["recency"])})
    cats = ["Books", "Clothing", "Electronics", "Home & Kitchen"]
    cents = np.array([frame[frame["cat"] == c][["a", "s", "r"]].mean().values for c in cats])
    d = np.sqrt(((frame[["a", "s", "r"]].values[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    want = sorted(zip(frame["user_id"], d.argmin(axis=1), d.min(axis=1)))
    got = sorted(tuple(r) for r in segmentation.assign_segments(spark, root).collect())
    assert [g[:2] for g in got] == [(w[0], w[1]) for w in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want], atol=1e-9)


def test_kmeans_invariants_and_reload(spark, root, tmp_path):
    base = fe.with_recency(segmentation.base_rows(spark, root))
    stats = fe.fit_feature_stats(base)
    vectors = fe.feature_vector(base, stats).cache()
    model, _ = sg.fit_kmeans(vectors, k=5, seed=7)
    assert model.centroids == sorted(model.centroids)
    rows = vectors.toPandas()
    x = np.array(rows["features"].tolist())
    c = np.array(model.centroids)
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    labels = d2.argmin(axis=1)
    assert sum(model.sizes) == len(x)
    assert list(np.bincount(labels, minlength=5)) == model.sizes
    for k in range(5):
        if model.sizes[k]:
            assert np.allclose(x[labels == k].mean(axis=0), c[k], atol=1e-6)
    sg.save_model(model, stats, spark, str(tmp_path / "model"))
    reloaded, stats2 = sg.load_model(spark, str(tmp_path / "model"))
    assert np.allclose(np.array(reloaded.centroids), c)
    assert stats2.means == stats.means and stats2.levels == stats.levels
    before = sg.assign(vectors, model.centroids, keep=("user_id",)).collect()
    after = sg.assign(vectors, reloaded.centroids, keep=("user_id",)).collect()
    assert [r["segment"] for r in before] == [r["segment"] for r in after]


def test_two_separated_groups_are_recovered(spark):
    # made-up points: two tight clouds far apart
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(0, 0.1, (60, 2)), rng.normal(10, 0.1, (40, 2))])
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(pts)], "user_id int, features array<double>")
    model, _ = sg.fit_kmeans(df, k=2, seed=1)
    assert sorted(model.sizes) == [40, 60]


def test_separation_equals_all_pairs(spark):
    # made-up points: three clouds, repeated points and one far away from all others
    rng = np.random.default_rng(4)
    pts = np.vstack([rng.normal(c, 0.5, (30, 2)) for c in (0, 4, 9)] + [np.ones((3, 2)), [[90.0, 90.0]]])
    df = spark.createDataFrame([([float(a), float(b)],) for a, b in pts], "features array<double>")
    rows = sg.compare_segment_counts(df, range(2, 6), spark, seed=3).collect()
    for r in rows:
        c = np.array(r["centroids"])
        near = ((pts[:, None] - c[None]) ** 2).sum(axis=2)
        labels = near.argmin(axis=1)
        pairs = ((pts[:, None] - pts[None]) ** 2).sum(axis=2)
        scores = []
        for i, own in enumerate(labels):
            mates = (labels == own) & (np.arange(len(pts)) != i)
            a = pairs[i, mates].mean() if mates.any() else 0.0
            b = min(pairs[i, labels == j].mean() for j in set(labels) - {own})
            scores.append((b - a) / max(a, b) if mates.any() and a != b else 0.0)
        assert r["sizes"] == list(np.bincount(labels, minlength=r["k"]))
        assert np.isclose(r["cost"], near.min(axis=1).sum()) and np.isclose(r["silhouette"], np.mean(scores))
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))
    assert [r["k"] for r in rows if r["chosen"]] == [best["k"]]


def test_matrix_round_trip_equals_standardized_rows(spark, root):
    got = sorted(tuple(r) for r in segmentation.feature_matrix_export(spark, root).collect())
    want = sorted(tuple(r)[1:] for r in segmentation.standardize_features(spark, root).collect())
    assert got == want


def test_segment_sums_add_up_over_tasks(spark):
    vectors = [[0.0, 0.0], [2.0, 0.0], [1.0, 0.0], [9.0, 1.0]]
    df = spark.createDataFrame([(v,) for v in vectors], "features array<double>").repartition(3)
    # The third vector is as near to the second centroid as to the first; the last centroid has no rows.
    sums = sg.segment_sums(df, [[0.0, 0.0], [2.0, 0.0], [9.0, 0.0], [50.0, 50.0]])
    assert sums == {0: (2, 1.0, [0.5, 0.0]), 1: (1, 0.0, [2.0, 0.0]), 2: (1, 1.0, [9.0, 1.0])}
