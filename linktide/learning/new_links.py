"""Link prediction: suggest the links that a page is likely to add.

Links are modelled as a mixture of four components. A target is sampled from the whole web or from
the page's own site, either in proportion to its in-degree (preferential attachment) or uniformly.
The mixture weights are learned from the crawl.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null
from linktide.operators.graph import without_self_links
from linktide.plans.literals import literal_table
from linktide.plans.ordering import top_per_group, with_skewed_position
from linktide.plans.sieve import sieved
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import materialize, stage

MAX_SUGGESTIONS = 10
WEIGHT_TOLERANCE = 0.002

_WEB_SCOPE = "web"

# Popularity rankings are searched in buckets of this many positions, so that no row holds all targets of a hub.
_STRETCH = 1_000


@dataclass(frozen=True)
class LinkModel:
    """Mixture weights: the fraction of links attributed to each component."""

    web_popular: float = 0.25
    web_blind: float = 0.25
    site_popular: float = 0.25
    site_blind: float = 0.25

    def score(self) -> Column:
        """Return the link probability as the weighted sum of the per-component probability columns."""
        return reduce(
            add,
            (weight * F.col(component) for component, weight in asdict(self).items()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        literal_table(
            spark, list(asdict(self).items()), "habit string, weight double"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinkModel:
        return cls(**dict(spark.read.parquet(path).take(len(fields(cls)))))


POPULARITY_BASELINE = LinkModel(
    web_popular=1.0, web_blind=0.0, site_popular=0.0, site_blind=0.0
)


class LinkSuggester:
    """Fits a :class:`LinkModel` to a crawl and finds the top-scoring new targets for each source."""

    def __init__(
        self, links: DataFrame, nodes: DataFrame, per_source: int = MAX_SUGGESTIONS
    ):
        self._per_source = per_source
        self._graph = graph = without_self_links(links).keyed()
        endpoints = graph.links.selectExpr(
            "stack(2, src, 1, 0, dst, 0, 1) AS (id, out_links, in_links)"
        )
        degrees = endpoints.groupBy("id").agg(
            F.sum("out_links").alias("out_links"), F.sum("in_links").alias("in_links")
        )
        pages = materialize(
            graph.nodes.join(degrees, "id").join(
                nodes.select("node_id", "site_id"), "node_id", "left"
            )
        )
        sites = pages.groupBy("site_id").agg(
            F.count("*").alias("site_pages"), F.sum("in_links").alias("site_in_links")
        )
        hot_keys = estimate_hot_keys(pages, "site_id", rows=graph.node_count)
        self._pages = materialize(
            salted_join(pages, sites, "site_id", "left", hot_keys)
        )

    def fit(self) -> LinkModel:
        """Run expectation maximisation until the weights converge, using leave-one-out link probabilities."""
        graph = self._graph
        sources = self._pages.selectExpr("id AS src", "site_id AS src_site")
        links = salted_join(graph.links, sources, "src", hot=graph.hubs("src"))
        links = links.groupBy("dst", "src_site").count()
        links = salted_join(
            links,
            self._pages.withColumnRenamed("id", "dst"),
            "dst",
            hot=graph.hubs("dst"),
        )
        likelihoods = stage(
            links.groupBy(*self._chances(left_out=1)).agg(F.sum("count").alias("links"))
        )
        model = LinkModel()
        while likelihoods.count:
            weights = asdict(model)
            expected_counts = (
                F.sum(F.col("links") * w * F.col(name) / model.score())
                for name, w in weights.items()
            )
            model = LinkModel(
                *(
                    count / graph.link_count
                    for count in likelihoods.rows.agg(*expected_counts).first()
                )
            )
            if all(
                abs(weight - weights[name]) < WEIGHT_TOLERANCE
                for name, weight in asdict(model).items()
            ):
                break
        return model

    def suggest(self, model: LinkModel) -> DataFrame:
        """Return ``(src, position, dst, score)`` for the exact top-k nodes each source does not link to yet."""
        scored = self._contenders.select("src", "node_id", model.score()).toDF(
            "id", "dst", "score"
        )
        top_targets = top_per_group(
            scored, ["id"], [F.desc("score"), "dst"], self._per_source
        )
        return self._graph.named(top_targets).selectExpr(
            "node_id AS src", "position", "dst", "score"
        )

    @cached_property
    def _contenders(self) -> DataFrame:
        """The candidate targets that can reach a source's top k under any model.

        Both within and outside the site, the score is non-decreasing in in-degree. It is therefore enough
        to scan both popularity rankings just deep enough to skip the source and its existing targets.
        """
        scopes = F.array(F.lit(_WEB_SCOPE), F.col("site_id").cast("string"))
        scoped_pages = self._pages.withColumn("pool", F.explode(scopes)).dropna(
            subset="pool"
        )
        hot_keys = estimate_hot_keys(
            scoped_pages, "pool", rows=2 * self._graph.node_count
        )
        rankings = materialize(
            with_skewed_position(
                scoped_pages, ["pool"], [F.desc("in_links"), "node_id"], hot_keys
            )
        )
        candidates = salted_join(
            self._free_positions(rankings), rankings.drop("id"), ["pool", "position"]
        )
        candidates = candidates.filter(
            ~((F.col("pool") == _WEB_SCOPE) & _is_same_site())
        )
        return materialize(
            candidates.select("src", "node_id", *self._chances(left_out=0))
        )

    def _free_positions(self, rankings: DataFrame) -> DataFrame:
        """Return ``(src, src_site, pool, position)`` for the top positions, excluding the source and its targets."""
        graph = self._graph
        is_web = F.col("pool") == _WEB_SCOPE
        target_positions = rankings.groupBy(F.col("id").alias("dst"), "site_id").agg(
            F.max(F.when(is_web, F.col("position"))).alias("on_web"),
            F.max(F.when(~is_web, F.col("position"))).alias("on_site"),
        )
        depth = f"out_links + {1 + self._per_source} AS depth"
        sources = rankings.filter("out_links > 0").selectExpr(
            "id AS src", "site_id AS src_site", depth, "*"
        )
        links = salted_join(
            graph.links.drop("weight"), target_positions, "dst", hot=graph.hubs("dst")
        )
        depths = sources.filter(is_web).select("src", "src_site", "depth")
        links = salted_join(links, depths, "src", hot=graph.hubs("src"))
        unpivot_expr = f"stack(2, '{_WEB_SCOPE}', on_web, string(site_id), IF(site_id = src_site, on_site, NULL))"
        excluded = links.selectExpr(
            "src", "depth", f"{unpivot_expr} AS (pool, position)"
        )
        excluded = excluded.union(sources.select(*excluded.columns)).filter(
            "position <= depth"
        )
        bucket_start = F.expr(f"position - (position - 1) % {_STRETCH}").alias("first")
        excluded = excluded.groupBy("src", "pool", bucket_start).agg(
            F.collect_list("position").alias("taken")
        )

        sources = sources.withColumn(
            "depth", F.least("depth", F.when(~is_web, F.col("site_pages")))
        )
        buckets = sources.withColumn(
            "first", F.expr(f"explode(sequence(1L, depth, {_STRETCH}L))")
        )
        available = f"array_except(sequence(first, least(first + {_STRETCH - 1}, depth)), nvl(taken, array()))"
        positions = f"explode(slice({available}, 1, {self._per_source})) AS position"
        buckets = buckets.join(excluded, ["src", "pool", "first"], "left")
        return materialize(buckets.selectExpr("src", "src_site", "pool", positions))

    def _chances(self, left_out: int) -> list[Column]:
        """Return a link's probability under each component, excluding ``left_out`` links to its target."""
        in_links = F.col("in_links") - left_out
        probabilities = {
            "web_popular": F.try_divide(
                in_links, F.lit(self._graph.link_count - left_out)
            ),
            "web_blind": F.lit(self._graph.even_share),
            "site_popular": F.when(
                _is_same_site(),
                F.try_divide(in_links, F.col("site_in_links") - left_out),
            ),
            "site_blind": F.when(_is_same_site(), 1 / F.col("site_pages")),
        }
        return [
            zero_if_null(probability).alias(component)
            for component, probability in probabilities.items()
        ]


def count_hits(suggestions: DataFrame, added_links: DataFrame) -> int:
    """Count the suggested ``(src, dst)`` pairs that appear in ``added_links``."""
    added_links = added_links.select("src", "dst")
    candidates = materialize(sieved(suggestions.select("src", "dst"), added_links))
    return candidates.join(
        sieved(added_links, candidates).distinct(), ["src", "dst"], "left_semi"
    ).count()


def _is_same_site() -> Column:
    return (F.col("src_site") == F.col("site_id")).eqNullSafe(True)
