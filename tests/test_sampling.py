from __future__ import annotations

import numpy as np
import pytest

from playlens.operators import sampling
from playlens.plans import libraries, libraries_sql, ratings, ratings_sql
from playlens.plans.inputs import Inputs
from tests.support import assert_same_rows, run_sql, run_sql_to_pandas


def test_random_split_is_uniform_and_independent_of_partitioning(spark, data_dir):
    split_df = libraries.split_random(spark, data_dir)
    assert_same_rows(
        sampling.split_random(Inputs(spark, data_dir).plays().repartition(7)), split_df
    )
    split_pdf = split_df.toPandas()
    for group in [
        split_pdf,
        *(
            game_pdf
            for _, game_pdf in split_pdf.groupby("appid")
            if len(game_pdf) >= 200
        ),
    ]:
        assert abs(group.is_test.mean() - 0.2) <= 2 / np.sqrt(len(group))
    joined_pdf = split_pdf.merge(
        libraries.split_random(spark, data_dir, seed=1).toPandas(),
        on=["user_id", "appid"],
    )
    assert (joined_pdf.is_test_x & joined_pdf.is_test_y).mean() == pytest.approx(
        0.04, abs=0.006
    )


def test_users_are_sampled_uniformly_regardless_of_library_size(spark, data_dir):
    sample_df = libraries.sample_users(spark, data_dir)
    assert_same_rows(
        sampling.sample_users(
            Inputs(spark, data_dir).table("playtimes").repartition(7)
        ),
        sample_df,
    )
    sample_pdf = sample_df.toPandas()
    sizes = run_sql_to_pandas("FROM playtimes", data_dir).groupby("user_id").size()
    assert sorted(sample_pdf.draw) == list(range(1, 10_001))
    assert (sample_pdf.user_id.map(sizes) > 8).mean() == pytest.approx(
        (sizes > 8).mean(), abs=0.02
    )
    assert sample_pdf.user_id.nunique() == pytest.approx(
        len(sizes) * (1 - (1 - 1 / len(sizes)) ** 10_000), rel=0.02
    )


def test_splitting_and_sampling_handle_edge_case_rows(spark, odd_dir):
    expected = run_sql(
        f"SELECT user_id, appid, minutes FROM ({libraries_sql.SPLIT_EVERY_NTH})",
        odd_dir,
    )
    assert_same_rows(
        libraries.split_random(spark, odd_dir).dropna().drop("is_test"), expected
    )
    sample_pdf = libraries.sample_users(spark, odd_dir).toPandas()
    assert set(sample_pdf.user_id) == set(
        run_sql_to_pandas("FROM playtimes", odd_dir).user_id
    )


def test_approximate_quantiles_are_within_rank_error_tolerance(spark, any_dir):
    ratings_pdf = run_sql_to_pandas(ratings_sql.PLAYTIME_RATINGS, any_dir)
    quantiles_df = ratings.rating_quantiles_approx(spark, any_dir)
    assert quantiles_df.count() == 18
    for scheme, pct, n, quantile in quantiles_df.collect():
        values = np.sort(ratings_pdf[scheme])
        rank = (n - 1) * pct // 100
        tolerance = n // 1000 + 1
        assert (
            n == len(values)
            and values[rank - tolerance] - 1e-12
            <= quantile
            <= values[rank + tolerance] + 1e-12
        )
