"""Feature encoding for game profiles.

Models take a *design matrix*: one row per game with a sparse map of ``features`` shared by many games. ``developer``
is a separate column because its cardinality grows with the catalog. Exports use long format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.relational import with_row_number
from playlens.scratch import materialize

DEVELOPER_PREFIX = "developer="
NAME_PREFIX = "name="
_TOPIC_QUANTIZATION_SCALE = 1 << 14

# Maps each label code column to the value it encodes, as a string array that preserves the value's sort order.
_LABEL_CODE_EXPRS = {
    "developer_code": "developers",
    "publisher_code": "publishers",
    "achievements_code": "array(string(has_achievements))",
    "free_code": "array(string(is_free))",
    "year_code": "array(year_text)",
}
LABEL_CODE_COLUMNS = list(_LABEL_CODE_EXPRS)

_INDICATORS_EXPR = """array_sort(array_distinct(array_compact(flatten(array_compact(array(
    transform(genres, name -> 'genre=' || name),
    transform(categories, name -> 'category=' || name),
    transform(tags, name -> 'tag=' || name),
    array('type=' || app_type)))))))"""


def design(profiles: DataFrame) -> DataFrame:
    """Build a design matrix from strict or lenient profiles.

    Numeric and boolean columns keep their values; strings are one-hot encoded as ``name=value``.
    """
    scalar_exprs, array_exprs = [], []
    for name, dtype in profiles.drop("appid", "developer").dtypes:
        if dtype == "array<string>":
            prefix = name.removesuffix("s")
            array_exprs.append(
                f"transform({name}, text -> struct('{prefix}=' || text AS key, 1D AS value))"
            )
        elif dtype == "string":
            scalar_exprs.append(f"struct('{name}=' || {name} AS key, 1D AS value)")
        else:
            scalar_exprs.append(f"struct('{name}' AS key, double({name}) AS value)")
    entries = " || ".join([f"array({', '.join(scalar_exprs)})", *array_exprs])
    nonzero_entries = (
        f"filter({entries}, entry -> entry.key IS NOT NULL AND entry.value != 0)"
    )
    return profiles.selectExpr(
        "appid", "developer", f"map_from_entries({nonzero_entries}) AS features"
    )


def with_topic_features(games: DataFrame, topic_weights: DataFrame) -> DataFrame:
    """Add features ``topic=0``, ``topic=1``, etc. to a design matrix from each game's ``weights`` array.

    Unused topics differ only in the ninth decimal place, and whether least squares fits that noise depends on the
    solver. Quantizing the weights makes them exactly equal, so the fit depends only on the features.
    """
    quantized = topic_weights.selectExpr(
        "appid",
        f"transform(weights, weight -> rint(weight * {_TOPIC_QUANTIZATION_SCALE})) AS steps",
    )
    with_totals = quantized.selectExpr(
        "*", "aggregate(steps, 0D, (sum, step) -> sum + step) AS total"
    )
    topics_expr = "map_from_entries(transform(steps, (step, topic) -> struct('topic=' || topic, step / total)))"
    return games.join(with_totals, "appid").selectExpr(
        "appid", "developer", f"map_concat(features, {topics_expr}) AS features"
    )


def with_term_features(games: DataFrame, weights: DataFrame) -> DataFrame:
    """Add a ``name=<term>`` feature to a design matrix for each (``appid``, ``term``, ``weight``) row."""
    term_map = F.expr(
        f"map_from_entries(collect_list(struct('{NAME_PREFIX}' || term, weight))) AS terms"
    )
    joined = games.join(weights.groupBy("appid").agg(term_map), "appid", "left")
    return joined.selectExpr(
        "appid",
        "developer",
        "coalesce(map_concat(features, terms), features) AS features",
    )


def split_feature_names(df: DataFrame) -> DataFrame:
    """Split each design matrix ``feature`` name into its ``block`` and its name within that block."""
    is_term = F.col("feature").startswith(NAME_PREFIX)
    block = (
        F.when(is_term, "name")
        .when(F.col("feature").startswith("topic="), "topic")
        .otherwise("profile")
    )
    term = F.substr("feature", F.lit(len(NAME_PREFIX) + 1))
    return df.withColumns(
        {"block": block, "feature": F.when(is_term, term).otherwise(F.col("feature"))}
    )


def with_developer_indicator(games: DataFrame) -> DataFrame:
    """Return a design matrix's ``appid`` and ``features``, with the developer added as a one-hot feature."""
    merged_expr = f"map_concat(features, map('{DEVELOPER_PREFIX}' || developer, 1D))"
    return games.selectExpr(
        "appid", f"if(developer IS NULL, features, {merged_expr}) AS features"
    )


def explode_features(games: DataFrame) -> DataFrame:
    """Explode a design matrix into ``appid``, ``feature`` and ``feature_value`` rows. Omitted features are 0."""
    return with_developer_indicator(games).selectExpr(
        "appid", "explode(features) AS (feature, feature_value)"
    )


def with_feature_index(df: DataFrame, keys: Sequence[str] = ("feature",)) -> DataFrame:
    """Add ``feature_index``, a zero-based index of the distinct ``keys`` in sorted order."""
    df = materialize(df)
    return df.join(
        with_row_number(df.select(*keys).distinct(), keys, "feature_index"), list(keys)
    )


def combine_features(blocks: Mapping[str, DataFrame]) -> DataFrame:
    """Union long-format feature tables and index their features block by block, in the given order."""
    block_dfs = [
        df.withColumns({"block_no": F.lit(block_no), "block": F.lit(name)})
        for block_no, (name, df) in enumerate(blocks.items())
    ]
    indexed = with_feature_index(
        reduce(DataFrame.unionByName, block_dfs), ["block_no", "feature"]
    )
    return indexed.select("appid", "block", "feature", "feature_index", "feature_value")


def with_indicators(profiles: DataFrame) -> DataFrame:
    """Add ``indicators`` to categorical profiles: the sorted names of their genres, categories, tags and type."""
    return profiles.withColumn("indicators", F.expr(_INDICATORS_EXPR))


def with_label_codes(profiles: DataFrame) -> DataFrame:
    """Add the five ``LABEL_CODE_COLUMNS``, encoding each value as its zero-based dense rank in its column, nulls first.

    An array is encoded as a single value. All five mappings come from a single distributed sort.
    """
    profiles = materialize(profiles)
    unpivoted = profiles.selectExpr(
        "appid",
        f"posexplode(array({', '.join(_LABEL_CODE_EXPRS.values())})) AS (attribute, value)",
    )
    # A struct join key makes the join null-safe. The values are heavily skewed, so carry only ids through the join.
    keyed = unpivoted.select("appid", F.struct("attribute", "value").alias("entry"))
    indexed = with_row_number(keyed.select("entry").distinct(), ["entry"], "place")
    offsets = dict(indexed.groupBy("entry.attribute").min("place").collect())
    code_exprs = (
        F.expr(
            f"max(if(entry.attribute = {i}, place - {offsets.get(i, 0)}, NULL)) AS {code_col}"
        )
        for i, code_col in enumerate(_LABEL_CODE_EXPRS)
    )
    return profiles.join(
        keyed.join(indexed, "entry").groupBy("appid").agg(*code_exprs), "appid"
    )


def encoded_profiles(profiles: DataFrame) -> DataFrame:
    """Add label codes and indicators to categorical profiles, as required by the forest models."""
    return with_indicators(with_label_codes(profiles))
