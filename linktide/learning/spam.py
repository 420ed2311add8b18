"""Spam classification from rank, neighbour and site membership features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null
from linktide.operators.graph import Graph, KeyedGraph
from linktide.operators.surfer import Score, run_steps
from linktide.plans.ordering import with_tie_span
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import materialize

PROPAGATION_STEPS = 5
REGULARIZATION = 0.01
DEFAULT_SPAM_SCORE = 0.5

_FOLDS = (0, 1)
_LABELS_BY_NAME = {"spam": True, "honest": False}


def build_spam_features(
    graph: Graph, pages: DataFrame, known_labels: DataFrame
) -> DataFrame:
    """Return ``(node_id, known_label, features)`` for ``pages``, given known ``(node_id, label)`` rows.

    To avoid label leakage, no feature uses the node's own label. Neighbour and site label counts
    exclude it, and nodes are split into two folds so that seeded ranks use only the other fold's labels.
    """
    keyed = graph.keyed()
    nodes = keyed.nodes.join(
        known_labels.selectExpr("node_id", "label AS known_label"), "node_id", "left"
    )
    nodes = materialize(
        nodes.join(
            pages.selectExpr("node_id", "site_id", "true AS listed"), "node_id", "left"
        )
    )
    labels = nodes.select("id", "known_label")
    sites = nodes.groupBy("site_id").agg(
        F.count("*").alias("site_size"), *_label_counts("site")
    )
    hot_keys = estimate_hot_keys(nodes, "site_id", rows=keyed.node_count)
    with_site_counts = salted_join(
        nodes.filter("listed"), sites, "site_id", "left", hot_keys
    )
    joined = (
        with_site_counts.join(
            _compute_seeded_ranks(keyed, labels).drop("known_label"), "id"
        )
        .join(_count_neighbour_labels(keyed, labels, "sources"), "id", "left")
        .join(
            _count_neighbour_labels(keyed.reversed(), labels, "targets"), "id", "left"
        )
    )
    leave_one_out_counts = {
        f"site_{name}": F.col(f"site_{name}")
        - F.col("known_label").eqNullSafe(label).cast("int")
        for name, label in _LABELS_BY_NAME.items()
    }
    features = [
        F.log(F.col("rank") * keyed.node_count),
        *(
            F.when(_fold_id() == 0, F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))
            / F.col("rank")
            for name in _LABELS_BY_NAME
        ),
        *(
            F.log1p(zero_if_null(f"{prefix}_size"))
            for prefix in ("site", "sources", "targets")
        ),
        *(_log_odds(prefix) for prefix in ("site", "sources", "targets")),
    ]
    return joined.withColumns(leave_one_out_counts).select(
        "node_id", "known_label", F.array(*features).alias("features")
    )


def train_spam_model(features: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression to the rows with a ``known_label``, or return None if either class is missing."""
    labelled = features.dropna(subset="known_label")
    if labelled.select("known_label").distinct().count() < 2:
        return None
    training_df = labelled.select(
        array_to_vector("features"), F.col("known_label").cast("double")
    ).toDF("features", "label")
    return LogisticRegression(regParam=REGULARIZATION).fit(training_df)


def predict_spam_scores(
    features: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return spam probabilities as ``(node_id, spam_score)``, using the default score if there is no model."""
    if model is None:
        return features.select("node_id", F.lit(DEFAULT_SPAM_SCORE).alias("spam_score"))
    scored = model.transform(
        features.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        "node_id", vector_to_array("probability")[1].alias("spam_score")
    )


def evaluate_roc_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the ``spam`` and ``honest`` node counts and the exact area under the ROC curve."""
    labelled = scored.dropna(subset="label").withColumn("group", F.lit(0))
    ranked = with_tie_span(labelled, ["group"], "spam_score", "node_id")
    spam_count = F.count_if("label")
    honest_count = F.count_if(~F.col("label"))
    spam_rank_sum = F.sum(
        F.when(F.col("label"), (F.col("first_position") + F.col("last_position")) / 2)
    )
    inversions = spam_rank_sum - spam_count * (spam_count + 1.0) / 2
    auc = 1 - F.try_divide(inversions, spam_count.cast("double") * honest_count)
    return ranked.agg(
        spam_count.alias("spam"),
        honest_count.alias("honest"),
        auc.alias("area_under_roc"),
    )


def _fold_id() -> Column:
    return F.pmod("id", F.lit(len(_FOLDS)))


def _label_counts(prefix: str) -> list[Column]:
    return [
        F.count_if(F.col("known_label") == label).alias(f"{prefix}_{name}")
        for name, label in _LABELS_BY_NAME.items()
    ]


def _log_odds(prefix: str) -> Column:
    return F.log(
        (zero_if_null(f"{prefix}_spam") + 0.5)
        / (zero_if_null(f"{prefix}_honest") + 0.5)
    )


def _count_neighbour_labels(
    graph: KeyedGraph, labels: DataFrame, prefix: str
) -> DataFrame:
    """Count each node's in-neighbours, in total and per label, ignoring self-links."""
    sources = labels.withColumnRenamed("id", "src")
    links = salted_join(
        graph.links.filter("src <> dst"), sources, "src", hot=graph.hubs("src")
    )
    return links.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias(f"{prefix}_size"), *_label_counts(prefix)
    )


def _compute_seeded_ranks(graph: KeyedGraph, labels: DataFrame) -> DataFrame:
    """Compute each node's ``rank`` and the contributions to it from each fold's spam and honest nodes."""
    scores = [Score("rank", F.lit(graph.even_share))] + [
        Score(
            f"{name}_{fold}",
            zero_if_null(
                F.when(
                    (F.col("known_label") == label) & (_fold_id() == fold),
                    graph.even_share,
                )
            ),
        )
        for name, label in _LABELS_BY_NAME.items()
        for fold in _FOLDS
    ]
    return run_steps(
        graph,
        labels.withColumns({score.name: score.base for score in scores}),
        scores,
        PROPAGATION_STEPS,
    )
