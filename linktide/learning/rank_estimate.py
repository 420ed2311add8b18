"""Estimate a node's rank from its local neighbourhood, so it can be served before the next full run."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.operators.graph import KeyedGraph
from linktide.operators.surfer import Score, with_out_weights
from linktide.plans.loop import LinkLoop

REGULARIZATION = 1e-4
DEFAULT_ESTIMATE = 1.0

# Log transforms with different offsets let a linear model capture non-linearity near zero.
_LOG_FLOORS = (0.001, 0.03, 1.0)
_MAX_LOG_RANK = 700.0


def build_neighbourhood_features(graph: KeyedGraph) -> DataFrame:
    """Return ``(id, features)`` built from the degrees and links in each node's two-hop neighbourhood.

    ``votes`` sums 1 / out-degree over a node's in-links. ``second_votes`` weights each source by its
    own votes, and ``backing`` weights the two-hop sources by their in-degree.
    """
    share = F.col("weight") / F.col("out_weight")
    with LinkLoop(graph.links, graph.size) as loop:
        state = loop.commit(
            with_out_weights(
                graph, loop.align(graph.nodes.select("id")), [Score("votes", 0.0)]
            )
        ).rows
        for messages in (
            {"in_degree": F.col("weight"), "votes": share},
            {
                "second_votes": share * F.col("votes"),
                "source_degrees": share * F.col("in_degree"),
            },
            {"backing": share * F.col("source_degrees")},
        ):
            state = loop.commit(
                loop.deliver(
                    state,
                    state,
                    **{name: F.sum(term) for name, term in messages.items()},
                )
            ).rows
    features = [
        F.log(F.col(name) + offset)
        for name in state.drop("id").columns
        for offset in _LOG_FLOORS
    ]
    return state.fillna(0).select("id", F.array(*features).alias("features"))


def train_rank_model(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit a linear regression of log ``rank`` on ``features``, or return None if there are no examples."""
    if examples.isEmpty():
        return None
    training_df = examples.select(
        array_to_vector("features").alias("features"), F.log("rank").alias("label")
    )
    return LinearRegression(regParam=REGULARIZATION, solver="normal").fit(training_df)


def predict_ranks(df: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Replace ``features`` with a finite, positive ``estimate`` of the rank."""
    if model is None:
        return df.drop("features").withColumn("estimate", F.lit(DEFAULT_ESTIMATE))
    predictions = model.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    log_rank = F.greatest(
        F.lit(-_MAX_LOG_RANK), F.least("prediction", F.lit(_MAX_LOG_RANK))
    )
    return predictions.withColumn("estimate", F.exp(log_rank)).drop(
        "features", "prediction"
    )


def evaluate_estimates(df: DataFrame) -> DataFrame:
    """Return one row with the node count and the R-squared and RMSE of ln(estimate) against ln(rank)."""
    mse = F.avg(F.pow(F.log("estimate") - F.log("rank"), 2))
    r_squared = 1 - F.try_divide(mse, F.var_pop(F.log("rank")))
    return df.agg(
        F.count("*").alias("nodes"),
        r_squared.alias("r_squared"),
        F.sqrt(mse).alias("log_error"),
    )
