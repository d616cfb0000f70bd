"""A model that predicts which table an ID column references, trained on the declared foreign keys.

A column's name and its suffixes are matched against primary key names and declared foreign key names
in three scopes: its own schema, the shared schema, and globally. Each lookup is pre-aggregated to its
best parent, so it yields at most one candidate no matter how many tables share a name. The model is
the observed hit rate of each kind of lookup, and the candidate with the highest rate is selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.operators.dependencies import foreign_key_node
from stageloom.operators.frames import CHILD_TABLE, COLUMN, TABLE, renamed, union_all
from stageloom.runtime import materialize

_LOOKUP_KEY = ["scope", "ending"]
_FEATURE_COLUMNS = ["kind", "reach", "words_dropped", "support"]
_GLOBAL_SCOPE = ""


def build_id_examples(
    foreign_keys: DataFrame, column_map: DataFrame, primary_keys: DataFrame
) -> DataFrame:
    """Return the non-primary-key ID columns with their declared parents as ``labels`` (null if there are none)."""
    labels = foreign_keys.groupBy(
        *renamed([*CHILD_TABLE, "fk_column_name"], COLUMN)
    ).agg(F.collect_set(foreign_key_node("pk_", TABLE)).alias("labels"))
    return (
        column_map.filter("endswith(column_name, '_ID')")
        .join(primary_keys, COLUMN, "left_anti")
        .join(labels, COLUMN, "left")
        .select(*COLUMN, "new_column_name", "labels")
    )


def suggest_parents(
    training: DataFrame,
    unlabelled: DataFrame,
    table_keys: DataFrame,
    shared_schema: str,
) -> DataFrame:
    """Predict the best ``parent`` for each ``unlabelled`` column with candidates, with its hit rate as ``score``."""
    lookups = _build_lookups(training, table_keys)
    candidates = materialize(
        _find_candidates(
            union_all([training, unlabelled]), materialize(lookups), shared_schema
        )
    )
    rates = candidates.groupBy(*_FEATURE_COLUMNS).agg(
        F.expr("(count_if(is_hit) + 1) / (count(is_hit) + 2) AS score")
    )
    best_parent = F.expr(
        "min(struct(-score, words_dropped, reach, parent)).parent AS parent"
    )
    return (
        candidates.filter("is_hit IS NULL")
        .join(rates, _FEATURE_COLUMNS)
        .groupBy(*COLUMN)
        .agg(best_parent, F.max("score").alias("score"))
    )


def with_baseline_parent(
    examples: DataFrame, table_keys: DataFrame, shared_schema: str
) -> DataFrame:
    """Add a baseline prediction: the smallest table with a matching key name, in the same or else the shared schema."""
    by_key_name = table_keys.groupBy(
        "table_schema", F.expr("new_primary_key_name AS new_column_name")
    )
    owners = materialize(by_key_name.agg(F.min(F.struct(*TABLE)).alias("own")))
    shared_owners = owners.filter(F.col("table_schema") == shared_schema).selectExpr(
        "new_column_name", "own AS shared"
    )
    return (
        examples.join(owners, ["table_schema", "new_column_name"], "left")
        .join(shared_owners, "new_column_name", "left")
        .select(*examples.columns, F.coalesce("own", "shared").alias("rule_parent"))
    )


def _build_lookups(training: DataFrame, table_keys: DataFrame) -> DataFrame:
    """Return the best ``parent`` for each lookup kind, scope and name suffix.

    Kind ``key`` prefers the table that the key is named after, ``short_key`` does the same for key names
    without their first word, and ``precedent`` picks the most frequent parent in the training data.
    """
    keys = table_keys.dropna(subset="new_primary_key_name").selectExpr(
        "table_schema",
        "struct(table_schema, table_name) AS parent",
        "new_primary_key_name AS new_column_name",
        "if(pk_columns = 1 AND new_primary_key_name = new_table_name || '_ID', 1, 0) AS votes",
    )
    pk_suffixes = _explode_suffixes(keys).filter("words_dropped <= 1")
    fk_suffixes = _explode_suffixes(
        training.select(
            "table_schema", F.explode("labels").alias("parent"), "new_column_name"
        )
    )
    entries = [
        pk_suffixes.withColumn(
            "kind", F.expr("if(words_dropped = 0, 'key', 'short_key')")
        ),
        fk_suffixes.selectExpr("*", "'precedent' AS kind", "1 AS votes"),
    ]
    return (
        union_all(entries)
        .withColumn("scope", F.explode(F.array("table_schema", F.lit(_GLOBAL_SCOPE))))
        .groupBy("kind", *_LOOKUP_KEY, "parent")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("kind", *_LOOKUP_KEY)
        .agg(
            F.expr("min(struct(-votes, parent)).parent AS parent"),
            F.expr("max(votes) AS votes"),
            F.expr("sum(votes) - max(votes) AS rival_votes"),
        )
    )


def _find_candidates(
    examples: DataFrame, lookups: DataFrame, shared_schema: str
) -> DataFrame:
    """Return each example's candidate parents with their features and, if labelled, whether they are correct.

    A labelled example contributed its own vote to the lookups. That vote is subtracted (leave-one-out) to
    avoid target leakage, so the hit rates also hold for columns whose parent is unknown.
    """
    scopes = F.posexplode(
        F.array("table_schema", F.lit(shared_schema), F.lit(_GLOBAL_SCOPE))
    )
    own_vote = "if(kind = 'precedent' AND {}, 1, 0)"
    votes = f"votes - {own_vote.format('is_hit')}"
    other_votes = f"rival_votes - {own_vote.format('NOT is_hit')}"
    return (
        _explode_suffixes(examples)
        .select("*", scopes.alias("reach", "scope"))
        .join(lookups, _LOOKUP_KEY)
        .withColumn("is_hit", F.expr("array_contains(labels, parent)"))
        .filter(f"kind <> 'precedent' OR {votes} > {other_votes}")
        .selectExpr(
            *COLUMN,
            "parent",
            "is_hit",
            "kind",
            "reach",
            "least(words_dropped, 2) AS words_dropped",
            f"if(({other_votes}) * 4 > {votes}, -1, least({votes}, 3)) AS support",
        )
    )


def _explode_suffixes(df: DataFrame) -> DataFrame:
    """Return one row per suffix of ``new_column_name`` that has at least two words or is the full name."""
    words = "split(new_column_name, '_')"
    suffixes = F.expr(f"""transform(
        sequence(1, greatest(size({words}) - 1, 1)),
        start -> array_join(slice({words}, start, size({words})), ''))""")
    return df.select("*", F.posexplode(suffixes).alias("words_dropped", "ending"))
