from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from playlens.evaluation import clusters as scores
from playlens.models import kmodes
from playlens.operators.relational import create_literal_table
from playlens.plans import catalog_sql, clusters, features_sql, libraries, libraries_sql
from playlens.sources.store import Store
from tests.support import settings, run_sql_to_pandas

K = 12


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return tmp_path_factory.mktemp("work")


@pytest.fixture(scope="module")
def assigned(spark, odd_dir, work) -> pd.DataFrame:
    return clusters.cluster_games(spark, odd_dir, str(work), K).toPandas()


@pytest.fixture(scope="module")
def plays(assigned, odd_dir) -> pd.DataFrame:
    """Return all played user-game pairs, left-joined to their cluster assignments."""
    played = run_sql_to_pandas(libraries_sql.CURRENT_PLAYTIMES, odd_dir).query("played")
    return played.merge(assigned, on="appid", how="left")[
        ["user_id", "appid", "cluster"]
    ]


def load_attributes(data_dir: str) -> pd.DataFrame:
    """Load one string column per attribute. Ties for the mode resolve to the value that sorts first."""
    string_exprs = ", ".join(
        f"to_json([{name}])::VARCHAR" for name in kmodes.ATTRIBUTES
    )
    categorical = run_sql_to_pandas(
        f"SELECT appid, {string_exprs} FROM ({features_sql.CATEGORICAL_PROFILES})",
        data_dir,
    ).set_index("appid")
    indicators = run_sql_to_pandas(features_sql.MULTI_HOT_FEATURES, data_dir)
    multi_hot = pd.crosstab(indicators.appid, indicators.feature).reindex(
        categorical.index, fill_value=0
    )
    return categorical.join(multi_hot.astype(str))


def modes_of(values: np.ndarray) -> np.ndarray:
    return np.array(
        [
            uniques[counts.argmax()]
            for uniques, counts in (
                np.unique(column, return_counts=True) for column in values.T
            )
        ]
    )


def assert_converged(assignments: pd.DataFrame, data_dir: str) -> None:
    attributes = load_attributes(data_dir)
    codes = (
        attributes.loc[assignments.appid]
        .apply(lambda column: pd.factorize(column, sort=True)[0])
        .to_numpy()
    )
    assert len(codes) == len(attributes)
    cluster_ids = np.unique(assignments.cluster)
    distances = np.stack(
        [
            (codes != modes_of(codes[assignments.cluster == cluster_id])).sum(axis=1)
            for cluster_id in cluster_ids
        ],
        axis=1,
    )
    assert (cluster_ids[distances.argmin(axis=1)] == assignments.cluster).all()
    assert (distances.min(axis=1) == assignments.distance).all()
    assert assignments.distance.sum() <= 0.75 * (codes != modes_of(codes)).sum()


def test_games_are_assigned_to_nearest_mode(spark, data_dir, monkeypatch):
    monkeypatch.setattr(kmodes, "GAMES_PER_LANE", 200)
    assert_converged(clusters.cluster_games(spark, data_dir).toPandas(), data_dir)


def test_kmodes_converges_on_large_catalog(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assignments = clusters.cluster_games(spark, data_dir).toPandas()
    assert len(load_attributes(data_dir).drop_duplicates()) > 5000
    assert_converged(assignments, data_dir)


def test_new_games_are_assigned_to_nearest_stored_mode(spark):
    def make_profiles(*rows):
        schema = (
            "appid BIGINT, price BIGINT, developers ARRAY<STRING>, tags ARRAY<STRING>"
        )
        flag_exprs = [
            f"1 AS {name}"
            for name in ("windows", "mac", "linux", "has_achievements", "is_free")
        ]
        array_exprs = [
            f"array('x') AS {name}" for name in ("publishers", "genres", "categories")
        ]
        string_exprs = ["'2001' AS year_text", "'game' AS app_type"]
        return create_literal_table(spark, rows, schema).selectExpr(
            "*", *flag_exprs, *array_exprs, *string_exprs
        )

    # Cluster 2 tests tie-breaking: 99 beats 100, the shorter list wins, and a tag needs a strict majority.
    train_df = make_profiles(
        (1, 100, ["a"], ["t"]),
        (2, 99, ["a", "b"], []),
        (3, 5, [], ["u"]),
        (4, None, None, ["u"]),
    )
    modes_df = kmodes.compute_modes(
        create_literal_table(
            spark, [(1, 2), (2, 2), (3, 7), (4, 7)], "appid BIGINT, cluster INT"
        ),
        train_df,
    )
    new_games_df = make_profiles(
        (10, 99, ["a"], []),
        (11, None, None, ["u", "new", "new", "newer"]),
        (12, None, ["z"], []),
    )
    assert sorted(kmodes.nearest_clusters(new_games_df, modes_df).collect()) == [
        (10, 2, 0),
        (11, 7, 2),
        (12, 2, 2),
    ]
    assert kmodes.nearest_clusters(new_games_df, modes_df.limit(0)).first()[1:] == (
        None,
        None,
    )


def test_stored_and_refitted_models_assign_new_games_identically(
    spark, assigned, odd_dir, work
):
    actual = clusters.cluster_new_games(
        spark, odd_dir, str(work), model=str(work / "modes")
    ).collect()
    built_appids = set(run_sql_to_pandas(catalog_sql.BUILD_GAME_CATALOG, odd_dir).appid)
    existing_appids = set(run_sql_to_pandas("FROM catalog_records", odd_dir).appid)
    assert (
        sorted(row.appid for row in actual)
        == sorted(built_appids - existing_appids)
        != []
    )
    assert sorted(clusters.cluster_new_games(spark, odd_dir, k=K).collect()) == sorted(
        actual
    )


def test_edge_case_profiles_are_clustered_and_exported(assigned, odd_dir, work):
    assert_converged(assigned, odd_dir)
    part_files = (work / "clusters").glob("*/part-*")
    exported = pd.concat(
        pd.read_csv(path, keep_default_na=False, lineterminator="\n")
        for path in part_files
    )
    assert sorted(exported[assigned.columns].to_numpy().tolist()) == sorted(
        assigned.fillna("").to_numpy().tolist()
    )
    sizes = pd.concat(
        map(pd.read_csv, (work / "cluster_sizes").glob("*/part-*"))
    ).sort_values("cluster")
    assert sizes.games.tolist() == np.bincount(assigned.cluster, minlength=K).tolist()


def test_more_clusters_than_profiles_leaves_some_empty(spark, odd_dir):
    summary = clusters.cluster_summary(spark, odd_dir, k=100).toPandas()
    assert (
        sorted(summary.cluster) == list(range(100))
        and summary.total_distance.sum() == 0
    )
    assert summary.games.sum() == len(load_attributes(odd_dir))
    assert summary.query("games == 0").typical_features.map(len).sum() == 0


def test_cluster_summary_and_members_match_assignments(spark, assigned, odd_dir):
    feature_counts = (
        run_sql_to_pandas(features_sql.MULTI_HOT_FEATURES, odd_dir)
        .merge(assigned)
        .groupby(["cluster", "feature"])
        .size()
    )
    for row in clusters.cluster_summary(spark, odd_dir, K).collect():
        members = assigned[assigned.cluster == row.cluster]
        majority_features = [
            feature
            for (cluster_id, feature), n in feature_counts.items()
            if cluster_id == row.cluster and 2 * n > len(members)
        ]
        assert row[1:] == (len(members), members.distance.sum(), majority_features)
    actual_members = clusters.cluster_members(spark, odd_dir, cluster=3, k=K).toPandas()
    assert sorted(actual_members.appid) == sorted(assigned.query("cluster == 3").appid)


def test_recommends_games_from_played_clusters(spark, assigned, plays, odd_dir):
    actual = clusters.recommend_by_cluster(spark, odd_dir, K).collect()
    user_plays = plays.dropna().merge(
        run_sql_to_pandas("SELECT DISTINCT user_id FROM rec_requests", odd_dir)
    )
    played_pairs = set(zip(user_plays.user_id, user_plays.appid))
    candidates = user_plays[["user_id", "cluster"]].drop_duplicates().merge(assigned)
    expected = [
        (*row, row[:2] in played_pairs)
        for row in zip(candidates.user_id, candidates.appid, candidates.cluster)
    ]
    assert sorted(actual) == sorted(expected)


def test_recall_and_cluster_count_sweep(spark, assigned, plays, odd_dir, tmp_path):
    sampled_users_df = libraries.sample_users(spark, odd_dir, 1500)
    actual = clusters.cluster_recall(spark, odd_dir, K, 1500).toPandas()
    assert sorted(zip(actual.draw, actual.user_id)) == sorted(
        sampled_users_df.collect()
    )
    plays_by_user = dict(list(plays.groupby("user_id")))
    for row in actual.itertuples():
        user_plays = plays_by_user.get(row.user_id, plays[:0])
        test = user_plays[user_plays.appid.isin(row.test_appids)]
        train = user_plays[~user_plays.appid.isin(row.test_appids)].dropna()
        hits = test.cluster.isin(train.cluster).sum()
        assert list(row.test_appids) == sorted(test.dropna().appid)
        assert (row.n_train, row.n_missing, row.hits) == (
            len(train),
            user_plays.cluster.isna().sum(),
            hits,
        )
        assert row.recall == (hits + 1) / (len(test) + 1)
    n_test = actual.test_appids.map(len).sum()
    assert n_test / (n_test + actual.n_train.sum()) == pytest.approx(0.2, abs=0.02)

    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        sweep_results = (
            clusters.sweep_cluster_count(spark, odd_dir, str(tmp_path), [3, K], 1500)
            .toPandas()
            .set_index("k")
        )
    assert sweep_results.mean_recall[K] == pytest.approx(actual.recall.mean())
    assert (
        sweep_results.missing_games[3]
        == plays[
            plays.user_id.isin(actual.user_id) & plays.cluster.isna()
        ].appid.nunique()
    )
    assert sweep_results.total_distance[K] < sweep_results.total_distance[3]
    stored_df = Store(
        spark, tmp_path / "assignments", "k INT, appid BIGINT, cluster INT"
    ).read()
    assert sorted(row[1:] for row in stored_df.collect() if row.k == K) == sorted(
        zip(assigned.appid, assigned.cluster)
    )


def test_cohesion_matches_pandas_reference(spark, assigned, plays, odd_dir):
    actual = (
        clusters.cluster_cohesion(spark, odd_dir, K)
        .toPandas()
        .set_index("appid")
        .loc[assigned.appid]
    )
    clustered_plays = plays.dropna()
    expected = (
        clustered_plays.groupby(["user_id", "cluster"])
        .appid.transform("size")
        .groupby(clustered_plays.appid)
        .agg(["size", "mean"])
    )
    assert actual.cluster.tolist() == assigned.cluster.tolist()
    np.testing.assert_allclose(
        actual[["players", "game_score"]], expected.reindex(actual.index, fill_value=0)
    )
    np.testing.assert_allclose(
        actual.cluster_score, actual.groupby("cluster").game_score.transform("mean")
    )


def test_cohesion_matches_worked_example(spark):
    games_by_user = {
        "u1": [10, 20],
        "u2": [10, 20, 40],
        "u3": [20, 30, 40],
        "u4": [30, 50],
    }
    pairs = [(user, game) for user in games_by_user for game in games_by_user[user]]
    plays_df = create_literal_table(spark, pairs, "user_id STRING, appid BIGINT")
    assignments_df = create_literal_table(
        spark,
        [(10, 0), (20, 0), (30, 1), (40, 1), (60, 1)],
        "appid BIGINT, cluster INT",
    )
    expected = [(10, 0, 2, 2, 11 / 6), (20, 0, 3, 5 / 3, 11 / 6)]
    expected += [(30, 1, 2, 1.5, 1), (40, 1, 2, 1.5, 1), (60, 1, 0, 0, 1)]
    np.testing.assert_allclose(
        sorted(scores.cluster_cohesion(plays_df, assignments_df).collect()), expected
    )
    cohesion_excluding_self = sorted(
        scores.cluster_cohesion(plays_df, assignments_df, include_self=False).collect()
    )
    assert [row.game_score for row in cohesion_excluding_self] == pytest.approx(
        [1, 2 / 3, 0.5, 0.5, 0]
    )
