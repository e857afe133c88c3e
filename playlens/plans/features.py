"""Plans for game profiles, feature engineering, text processing and training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.jobs.models import describe_topics
from playlens.models import topics
from playlens.operators import catalog, features, labels, profiles, text
from playlens.plans.inputs import Inputs, resolve_work_folder
from playlens.sources.files import read_labeled_csv, write_csv


def strict_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles for games with no missing fields."""
    return profiles.build_strict_profiles(Inputs(spark, data_dir).games())


def lenient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles for playable games, allowing nulls. Keywords come from tags, falling back to genres."""
    return profiles.build_lenient_profiles(Inputs(spark, data_dir).games())


def categorical_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles of binary flags and categorical arrays for all valid games."""
    return Inputs(spark, data_dir).categorical_profiles()


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the lenient profiles to sparse features with deterministic indices."""
    indexed = features.with_feature_index(
        features.explode_features(Inputs(spark, data_dir).design())
    )
    return indexed.select("appid", "feature", "feature_index", "feature_value")


def multi_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each valid game's genres, categories, tags and type."""
    games_with_indicators = features.with_indicators(Inputs(spark, data_dir).games())
    indexed = features.with_feature_index(
        games_with_indicators.selectExpr("appid", "explode(indicators) AS feature")
    )
    return indexed.select("appid", "feature", "feature_index")


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode developers, publishers, achievements, the free flag and year as consecutive codes in sort order."""
    return (
        Inputs(spark, data_dir)
        .encoded_profiles()
        .select("appid", *features.LABEL_CODE_COLUMNS)
    )


def description_term_counts(
    spark: SparkSession, data_dir: str, terms: int = 1000
) -> DataFrame:
    """Compute bag-of-words term counts for the store descriptions."""
    inputs = Inputs(spark, data_dir)
    return text.compute_term_counts(
        catalog.get_descriptions(inputs.games()), inputs.table("stop_words"), terms
    )


def _compute_tfidf(data: Inputs, text_col: str) -> DataFrame:
    documents = profiles.filter_playable_games(data.games()).selectExpr(
        "appid", f"{text_col} AS text"
    )
    return text.compute_tfidf(documents, data.table("stop_words"))


def name_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the names of playable games."""
    return _compute_tfidf(Inputs(spark, data_dir), "app_name")


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the descriptions of playable games."""
    return _compute_tfidf(Inputs(spark, data_dir), "description")


def combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine profile features and name TF-IDF weights into one sparse feature table."""
    inputs = Inputs(spark, data_dir)
    name_features = _compute_tfidf(inputs, "app_name").selectExpr(
        "appid", "term AS feature", "weight AS feature_value"
    )
    return features.combine_features(
        {"profile": features.explode_features(inputs.design()), "name": name_features}
    )


def description_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 50
) -> DataFrame:
    """Compute topic weights for each game with a description and export each topic's top terms as CSV."""
    inputs = Inputs(spark, data_dir)
    report_path = f"{resolve_work_folder(spark, work_dir)}/topic_words"
    topic_model = describe_topics(
        catalog.get_descriptions(inputs.games()),
        inputs.table("stop_words"),
        report_path,
        k,
    )
    return topic_model.weights().select("appid", "topic", "store_name", "weight")


def _fit_topics(data: Inputs, k: int) -> topics.Topics:
    return topics.fit(
        catalog.get_descriptions(data.games()), data.table("stop_words"), k
    )


def topic_top_words(
    spark: SparkSession, data_dir: str, k: int = 50, words: int = 20
) -> DataFrame:
    """Return the highest-weighted terms for each topic."""
    return _fit_topics(Inputs(spark, data_dir), k).top_words(words)


def dominant_topics(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the dominant topics for each description."""
    return _fit_topics(Inputs(spark, data_dir), k).dominant()


def catalog_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels for every pair of requesting user and playable game."""
    inputs = Inputs(spark, data_dir)
    users = inputs.requesters()
    return labels.catalog_labels(
        inputs.trusted_plays(users),
        profiles.filter_playable_games(inputs.games()),
        users,
    )


def forest_training_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all play records with their game features as labelled CSV, then read them back."""
    inputs = Inputs(spark, data_dir)
    export_path = f"{resolve_work_folder(spark, work_dir)}/training_rows"
    training_rows = labels.forest_training_rows(
        inputs.plays(), labels.forest_games(inputs.encoded_profiles())
    )
    write_csv(training_rows, export_path)
    id_cols = ["user_id", "appid", "clean_name"]
    exported_rows = read_labeled_csv(
        spark, export_path, training_rows.schema, "label", id_cols
    )
    return exported_rows.select(*id_cols, "features.*", "label")
