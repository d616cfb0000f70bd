"""A model that predicts a column's data type from its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.runtime import materialize

# Features of a column name, ordered from the most specific to a constant fallback.
_FEATURE_EXPRS = (
    "column_name",
    "substring_index(column_name, '_', -2)",
    "substring_index(column_name, '_', -1)",
    "regexp_replace(column_name, '[0-9]+', '0')",
    "substring_index(column_name, '_', 1)",
    "''",
)
_FEATURE_KEY = ["vagueness", "clue"]


def fit_type_model(training_df: DataFrame) -> DataFrame:
    """Compute the most frequent ``data_type`` and a confidence score for each name feature in the training data.

    The score is the type's relative frequency, smoothed by adding one to the denominator so rare features score lower.
    """
    return (
        _explode_features(training_df.groupBy("column_name", "data_type").count())
        .groupBy(*_FEATURE_KEY, "data_type")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*_FEATURE_KEY)
        .agg(
            F.expr("min(struct(-votes, data_type)).data_type AS predicted_type"),
            F.expr("max(votes) / (sum(votes) + 1) AS score"),
        )
    )


def predict_types(model: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Predict a type and score for each distinct ``column_name`` from its most specific feature known to the model.

    ``rule_type`` is the baseline: the most frequent type for the exact name, or else the most frequent type overall.
    """
    # Every name has the fallback feature, so its single row is left out of the join to avoid skew. Others, such as an
    # ID suffix, are also hot keys; materializing the model lets Spark broadcast it or split the skewed partitions.
    model = materialize(model)
    is_prior = F.col("vagueness") == len(_FEATURE_EXPRS) - 1
    prior_type, prior_score = map(
        F.lit,
        model.filter(is_prior).select("predicted_type", "score").first() or [None] * 2,
    )
    return (
        _explode_features(columns_df.select("column_name").distinct())
        .filter(~is_prior)
        .join(model, _FEATURE_KEY, "left")
        .groupBy("column_name")
        .agg(
            F.expr(
                "min(struct(vagueness, predicted_type, score)) FILTER (WHERE score IS NOT NULL) AS best"
            ),
            F.expr("min(predicted_type) FILTER (WHERE vagueness = 0) AS own_type"),
        )
        .select(
            "column_name",
            F.coalesce("best.predicted_type", prior_type).alias("predicted_type"),
            F.coalesce("best.score", prior_score).alias("score"),
            F.coalesce("own_type", prior_type).alias("rule_type"),
        )
    )


def _explode_features(names_df: DataFrame) -> DataFrame:
    return names_df.selectExpr(
        "*",
        f"posexplode(array({', '.join(_FEATURE_EXPRS)})) AS ({', '.join(_FEATURE_KEY)})",
    )
