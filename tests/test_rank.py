"""Tests for PageRank on graphs with known results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

import linktide as lt
from linktide.plans.literals import literal_table
from tests import brute_force
from tests.helpers import collect_by_key, make_graph, make_links_df, collect_sorted_rows

MIXED_GRAPH = "a b c / b c d / c a / d / e c"
CYCLE_GRAPH = "a b / b c / c a"
MULTIGRAPH = "a a b b / b a"
STAR_GRAPH = "h / x h / y h / z h"


def make_ranks_df(spark, **ranks):
    return literal_table(spark, list(ranks.items()), "node_id string, rank double")


@pytest.mark.parametrize(
    ("steps", "expected"),
    [
        (1, [0.88, 0.455, 1.73, 0.455, 0.03]),
        (2, [1.5005, 0.404, 0.622875, 0.223375, 0.03]),
        (10, [0.267859821, 0.157206350, 0.255171498, 0.102465148, 0.03]),
    ],
)
def test_rank_fixed_initializes_ranks_to_one_and_drops_dangling_mass(
    spark, steps, expected
):
    run = lt.rank_fixed(make_graph(spark, MIXED_GRAPH), steps)
    assert collect_by_key(run.ranks) == approx(dict(zip("abcde", expected)), abs=1e-9)
    assert (run.iterations, run.converged) == (steps, False)
    assert (run.first_10_seconds is None) == (steps < 10)


@pytest.mark.parametrize(
    ("text", "iterations", "expected"),
    [
        (
            MIXED_GRAPH,
            22,
            {
                "a": 0.184232990,
                "b": 0.108698011,
                "c": 0.180620090,
                "d": 0.076422079,
                "e": 0.03,
            },
        ),
        (CYCLE_GRAPH, 30, dict.fromkeys("abc", 0.338420506)),
        (MULTIGRAPH, 29, {"a": 0.595811964, "b": 0.413165400}),
        (STAR_GRAPH, 3, {"h": 0.133125, "x": 0.0375, "y": 0.0375, "z": 0.0375}),
        ("a", 2, {"a": 0.15}),
    ],
)
def test_run_converges_when_all_rank_changes_are_below_tolerance(
    spark, text, iterations, expected
):
    run = lt.rank_converged(make_graph(spark, text))
    assert (run.iterations, run.converged) == (iterations, True)
    assert collect_by_key(run.ranks) == approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "options"),
    [
        (MIXED_GRAPH, {}),
        (STAR_GRAPH, {}),
        ("a", {}),
        ("a b / b c / c", {}),
        (MIXED_GRAPH, {"max_iterations": 1}),
        (MIXED_GRAPH, {"max_iterations": 3}),
        ("/".join(f"{n} {n} sink" for n in range(200)), {}),
    ],
    ids=[
        "mixed",
        "star",
        "single",
        "chain",
        "one_step",
        "three_steps",
        "dead_end_settles_last",
    ],
)
def test_deferring_dangling_nodes_preserves_ranks_and_iteration_count(
    spark, as_if_large, text, options
):
    graph = make_graph(spark, text)
    baseline_run, deferred_run = (
        lt.rank_converged(graph, dead_ends_last=defer, **options)
        for defer in (False, True)
    )
    assert [step.delta for step in deferred_run.steps] == [None] * (
        baseline_run.iterations - 1
    ) + [baseline_run.steps[-1].delta]
    assert collect_by_key(deferred_run.ranks) == approx(
        collect_by_key(baseline_run.ranks), rel=1e-12
    )


def test_convergence_trace_reports_delta_in_whole_tolerance_units(spark):
    trace = collect_by_key(
        lt.convergence_trace(lt.rank_converged(make_graph(spark, STAR_GRAPH)))
    )
    assert trace == {
        1: (4473, approx(2.7)),
        2: (2454, approx(0.245625)),
        3: (0, approx(0.245625)),
    }
    assert [
        step.delta for step in lt.rank_fixed(make_graph(spark, MULTIGRAPH), 3).steps
    ] == [566, 363, 169]


def test_ranks_part_graph_built_from_consecutive_line_items(spark, data_root):
    parts_df, line_items_df = (
        spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet"))
        for name in ("part", "lineitem")
    )
    # Make three in five parts dangling nodes to mimic a web graph. The src and dst IDs use different integer widths.
    src_df = line_items_df.filter("l_partkey % 5 < 2").selectExpr(
        "l_orderkey", "l_linenumber + 1 AS line", "l_partkey AS src"
    )
    dst_df = line_items_df.selectExpr(
        "l_orderkey", "l_linenumber AS line", "int(l_partkey) AS dst"
    )
    links_df = src_df.join(dst_df, ["l_orderkey", "line"])
    run = lt.rank_converged(
        lt.Graph.from_tables(links_df, parts_df.selectExpr("p_partkey AS node_id"))
    )
    assert [step.delta for step in run.steps] == [
        1319483,
        451332,
        150015,
        50066,
        16023,
        4680,
        907,
        3,
        0,
    ]
    assert [node for _, node, _ in collect_sorted_rows(lt.top_k(run.ranks, 3))] == [
        "509",
        "586",
        "81",
    ]


def test_rank_fixed_continues_after_convergence(spark):
    assert [
        step.delta for step in lt.rank_fixed(make_graph(spark, STAR_GRAPH), 5).steps
    ][2:] == [0, 0, 0]


def test_run_stopped_by_max_iterations_reports_not_converged(spark):
    run = lt.rank_converged(make_graph(spark, CYCLE_GRAPH), max_iterations=5)
    assert (run.iterations, run.converged) == (5, False)


def test_empty_graph_has_no_ranks_or_iterations(spark):
    run = lt.rank_converged(make_graph(spark, ""))
    assert (run.ranks.count(), run.iterations, run.total_seconds) == (0, 0, 0.0)


def test_runs_can_be_chained(spark):
    graph = make_graph(spark, MIXED_GRAPH)
    chained_run = lt.rank_fixed(graph, 2, initial=lt.rank_fixed(graph, 3).ranks)
    assert collect_by_key(chained_run.ranks) == approx(
        collect_by_key(lt.rank_fixed(graph, 5).ranks), rel=1e-12
    )


def test_run_recovers_from_loss_of_all_cache_and_shuffle_data(spark, both_plans):
    evicted_rdd_counts = []

    def simulate_executor_loss(step, ranks):
        cached_rdd_ids = spark.sparkContext._jsc.getPersistentRDDs().keys()
        spark_env = spark.sparkContext._jsc.sc().env()
        for rdd_id in cached_rdd_ids:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        evicted_rdd_counts.append(len(cached_rdd_ids))

    edges = brute_force.random_edges(9, 30, 120, hub_share=0.5)
    run = lt.rank_fixed(
        lt.Graph.from_tables(make_links_df(spark, edges)),
        3,
        after_step=simulate_executor_loss,
    )
    expected = dict.fromkeys(brute_force.edge_endpoints(edges), 1.0)
    for _ in range(3):
        expected = brute_force.step(edges, expected)
    assert all(evicted_rdd_counts) and collect_by_key(run.ranks) == approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize(
    "options", [{"iterations": 0}, {"damping": 1.0}, {"damping": -0.1}, {"tol": 0.0}]
)
def test_invalid_options_are_rejected(spark, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        lt.rank_fixed(make_graph(spark, CYCLE_GRAPH), **{"iterations": 1, **options})


def test_duplicate_links_and_self_loops_each_contribute_rank(spark, both_plans):
    contributions_df = lt.contributions(
        make_graph(spark, "a a b b b b c / b a / c"),
        make_ranks_df(spark, a=6.0, b=1.0, c=9.0),
    )
    assert collect_sorted_rows(contributions_df) == [
        ("a", "a", 1.0),
        *[("a", "b", 1.0)] * 4,
        ("a", "c", 1.0),
        ("b", "a", 1.0),
    ]
    assert collect_by_key(lt.inbound_mass(contributions_df)) == {
        "a": (2, 2.0),
        "b": (4, 4.0),
        "c": (1, 1.0),
    }


def test_node_missing_from_one_snapshot_defaults_to_zero_rank(spark):
    old_df = make_ranks_df(spark, a=0.25, b=0.5)
    new_df = make_ranks_df(spark, a=0.75, c=0.5)
    assert collect_by_key(lt.rank_diff(old_df, new_df)) == {
        "a": (0.25, 0.75, 0.5),
        "b": (0.5, 0.0, 0.5),
        "c": (0.0, 0.5, 0.5),
    }
    assert collect_sorted_rows(lt.convergence_delta(old_df, new_df)) == [(1500,)]


def test_changes_below_tolerance_do_not_accumulate(spark):
    old_df = make_ranks_df(spark, a=0.0, b=0.0, c=0.0)
    new_df = make_ranks_df(spark, a=0.0009, b=0.0009, c=0.0009)
    assert collect_sorted_rows(lt.convergence_delta(old_df, new_df)) == [(0,)]


def test_rank_ties_at_float_precision_are_broken_by_node_id(spark, both_plans):
    ranks_df = make_ranks_df(spark, d=0.1, c=0.3 + 1e-12, b=0.3, e=0.9)
    assert collect_by_key(lt.ranking(ranks_df).select("position", "node_id")) == {
        1: "e",
        2: "b",
        3: "c",
        4: "d",
    }
    assert collect_sorted_rows(lt.top_k(ranks_df, 2)) == [(1, "e", 0.9), (2, "b", 0.3)]
    assert lt.top_k(ranks_df).count() == 4


NODE_ID_STRATEGY = st.sampled_from(
    [
        "7",
        "007",
        "",
        "a b",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    edges=st.lists(
        st.tuples(NODE_ID_STRATEGY, NODE_ID_STRATEGY), min_size=1, max_size=20
    ),
    damping=st.floats(0, 0.99),
)
def test_ranks_match_brute_force_on_arbitrary_graphs(spark, edges, damping):
    graph = lt.Graph.from_tables(make_links_df(spark, edges).repartition(3))
    expected_step_1 = brute_force.step(
        edges, dict.fromkeys(brute_force.edge_endpoints(edges), 2.0), damping
    )
    assert collect_by_key(
        lt.rank_once(graph, lt.init_ranks(graph, 2.0), damping)
    ) == approx(expected_step_1, rel=1e-12)
    expected_step_2 = brute_force.step(edges, expected_step_1, damping)
    assert collect_by_key(
        lt.rank_fixed(graph, 2, damping, initial=2.0).ranks
    ) == approx(expected_step_2, rel=1e-12)
