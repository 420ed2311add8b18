"""Link analysis for very large directed graphs, on Apache Spark.

The top-level API covers loading, ranking and reporting. Further analyses are in ``linktide.operators``,
``linktide.streaming`` and ``linktide.learning``.
"""

from linktide.operators.comparison import convergence_delta, rank_diff
from linktide.operators.degrees import (
    avg_out_degree,
    degree_summary,
    edge_count,
    max_out_degree,
    min_out_degree,
    node_count,
    out_degrees,
)
from linktide.operators.graph import Graph, InvalidGraphError
from linktide.operators.lists import attach_links, explode_edges
from linktide.operators.rank import (
    Run,
    contributions,
    convergence_trace,
    inbound_mass,
    init_ranks,
    rank_converged,
    rank_fixed,
    rank_once,
    run_report,
)
from linktide.operators.ranking import ranking, top_k
from linktide.ranking_job import (
    ForeignSnapshotsError,
    RankSettings,
    rank_text,
    rank_text_restartable,
    resume,
)
from linktide.session import build_session
from linktide.sources.adjacency import read_adjacency, write_adjacency
from linktide.sources.lines import filter_records
from linktide.sources.reports import (
    read_ranking,
    write_graph_report,
    write_ranking,
    write_run_report,
)
from linktide.sources.snapshots import SnapshotFolder, read_rank_state, write_rank_state

__all__ = [
    "ForeignSnapshotsError",
    "Graph",
    "InvalidGraphError",
    "RankSettings",
    "Run",
    "SnapshotFolder",
    "attach_links",
    "avg_out_degree",
    "build_session",
    "contributions",
    "convergence_delta",
    "convergence_trace",
    "degree_summary",
    "edge_count",
    "explode_edges",
    "filter_records",
    "inbound_mass",
    "init_ranks",
    "max_out_degree",
    "min_out_degree",
    "node_count",
    "out_degrees",
    "rank_converged",
    "rank_diff",
    "rank_fixed",
    "rank_once",
    "rank_text",
    "rank_text_restartable",
    "ranking",
    "read_adjacency",
    "read_rank_state",
    "read_ranking",
    "resume",
    "run_report",
    "top_k",
    "write_adjacency",
    "write_graph_report",
    "write_rank_state",
    "write_ranking",
    "write_run_report",
]
