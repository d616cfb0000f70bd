"""Jobs that recommend names, rename rules, data types and foreign keys based on the existing catalog."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from stageloom.conventions import DEFAULTS, Conventions
from stageloom.operators import parent_model, type_model
from stageloom.operators.audits import find_unhandled_affixes
from stageloom.operators.frames import COLUMN
from stageloom.operators.view_changes import find_changed_views
from stageloom.plans.metadata import Options, StagingMetadata
from stageloom.runtime import run_concurrently, materialize

logger = logging.getLogger(__name__)

PARENT_ACCURACY = "reports/parent_suggestion_accuracy"
TYPE_ACCURACY = "reports/type_prediction_accuracy"

PROPOSED_CONVENTIONS = replace(
    DEFAULTS,
    table_rules=(("LICENCE", "LICENSE"), *DEFAULTS.table_rules),
    date_word="EXPIRY",
    unaliased_tables=("USERS", "RECRUITER"),
    viewless_tables=("TARIFF_GRID",),
)
"""The conventions that ``rule_change_impact`` evaluates by default."""

# Hold out entire tables so that models are evaluated only on tables unseen during training.
_IS_HELD_OUT = "length(table_name) % 5 = 0"


def resolve_name_clashes(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Resolve view and column name collisions, propagate parent key names to foreign keys, and persist the result."""
    return StagingMetadata(spark, data_dir, **options).stored("resolved_names")


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    proposed: Conventions = PROPOSED_CONVENTIONS,
    conventions: Conventions = DEFAULTS,
    raw_dirs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Dry-run the proposed conventions on the full catalog and report each view change and whether it is breaking.

    Both versions are built in scratch space, so the live metadata, scripts and views are not modified.
    """
    current = StagingMetadata(spark, data_dir, None, conventions, raw_dirs)
    return find_changed_views(
        *run_concurrently(
            spark, lambda metadata: metadata.views, [current, current.under(proposed)]
        )
    )


def rename_rule_mining(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Suggest table rename rules from the prefixes and suffixes by which table names differ from their key names."""
    return find_unhandled_affixes(
        StagingMetadata(spark, data_dir, **options).primary_key_columns
    )


def suggest_foreign_key_parents(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Suggest a parent table for each ID column that has no declared parent or is in the holdout set.

    Holdout accuracy is logged and persisted alongside that of a name-matching baseline.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    shared_schema = metadata.conventions.shared_schema
    examples = materialize(
        parent_model.build_id_examples(
            metadata.foreign_keys, metadata.column_map, metadata.primary_key_columns
        )
    )
    is_training = f"labels IS NOT NULL AND NOT {_IS_HELD_OUT}"
    inference_examples = examples.filter(f"NOT ({is_training})")
    suggestions = parent_model.suggest_parents(
        examples.filter(is_training),
        inference_examples.drop("labels"),
        metadata.table_keys,
        shared_schema,
    )
    baseline = parent_model.with_baseline_parent(
        inference_examples, metadata.table_keys, shared_schema
    )
    predictions = materialize(baseline.join(suggestions, COLUMN, "left"))
    hits = predictions.dropna(subset="labels").selectExpr(
        "array_contains(labels, parent) AS model_hit",
        "array_contains(labels, rule_parent) AS rule_hit",
    )
    _report_accuracy(metadata, PARENT_ACCURACY, hits)
    return predictions.selectExpr(
        *COLUMN,
        "if(labels IS NULL, 'undeclared', 'held_out') AS split",
        "parent.table_schema AS parent_schema",
        "parent.table_name AS parent_table",
        "coalesce(score, 0D) AS score",
    )


def predict_column_types(
    spark: SparkSession, data_dir: str, **options: Unpack[Options]
) -> DataFrame:
    """Predict the types of held-out columns from their names, and flag those a name-based rule would mishandle.

    Accuracy is logged and persisted alongside that of an exact-name lookup baseline.
    """
    metadata = StagingMetadata(spark, data_dir, **options)
    held_out = metadata.column_map.filter(_IS_HELD_OUT)
    model = type_model.fit_type_model(metadata.column_map.filter(f"NOT {_IS_HELD_OUT}"))
    predictions = held_out.join(
        materialize(type_model.predict_types(model, held_out)), "column_name", "left"
    )
    hits = predictions.selectExpr(
        "predicted_type = data_type AS model_hit", "rule_type = data_type AS rule_hit"
    )
    _report_accuracy(metadata, TYPE_ACCURACY, hits)
    return predictions.selectExpr(
        *COLUMN,
        "data_type",
        "predicted_type",
        "coalesce(score, 0D) AS score",
        "(predicted_type <> data_type) IS TRUE AS suspicious",
    )


def _report_accuracy(
    metadata: StagingMetadata, report_name: str, hits: DataFrame
) -> None:
    accuracy = hits.selectExpr(
        "count(*) AS held_out",
        "try_divide(count_if(model_hit), count(*)) AS model_accuracy",
        "try_divide(count_if(rule_hit), count(*)) AS rule_accuracy",
    )
    logger.info(
        "%s: %s",
        report_name,
        metadata.store.replace(report_name, accuracy).first().asDict(),
    )
