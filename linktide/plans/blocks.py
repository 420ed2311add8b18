"""Block-partitioned message passing, in which blocks of nodes exchange arrays instead of per-node rows.

Spark partitions the nodes into blocks, caches each block's links, and shuffles one message per pair of
blocks. The links between two blocks are grouped into ports by their higher-degree endpoint: values for
one target are summed before the shuffle, and a value from one source is replicated after it. A hub
therefore uses one port per block, and no task holds all of its links.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.plans.loop import LinkLoop
from linktide.session import scoped_settings

MESSAGE_SCHEMA = "block int, peer int, batch int, kind int, load binary"
SENT, KEPT = 0, 1

# Task memory used per link while its values are aggregated.
AGGREGATE_ROW_BYTES = 96

Arrays = dict[str, np.ndarray]
Message = tuple[int, int, int, int, bytes]
Batches = Iterator[tuple[int, pa.Table]]

_OUTGOING, _INCOMING = 1, 2
_ROUTING_BATCH = -1
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20)}


class RoutingTable(NamedTuple):
    """Routes between a block's nodes and its ports, sorted by port. ``first_port`` holds each peer's port offset."""

    node: np.ndarray
    port: np.ndarray
    weight: np.ndarray
    first_port: np.ndarray

    @property
    def ports(self) -> int:
        return int(self.first_port[-1])


class Block(NamedTuple):
    """A block's linked nodes and its routing tables, which refer to nodes by index into the sorted ``ids``."""

    number: int
    ids: np.ndarray
    outgoing: RoutingTable
    incoming: RoutingTable


class BlockLoop(LinkLoop):
    """A :class:`LinkLoop` for algorithms that send many values per link or traverse every link many times.

    ``links`` holds distinct ``(src, dst, weight)`` rows with integer weights. If ``undirected``, each pair is
    listed once and traversed in both directions. Each block is one partition, sized using ``row_bytes``.
    """

    def __init__(
        self,
        links: DataFrame,
        rows: int,
        row_bytes: int = AGGREGATE_ROW_BYTES,
        undirected: bool = False,
    ):
        super().__init__(links, rows, row_bytes)
        self._undirected = undirected

    def __enter__(self) -> BlockLoop:
        super().__enter__()
        with ExitStack() as cleanup:
            cleanup.push(self._cleanup)
            cleanup.enter_context(scoped_settings(self._spark, _ARROW_BATCH_SETTINGS))
            self._wiring = (
                self._wired().repartitionById(self._partitions, "home").persist()
            )
            cleanup.callback(self._wiring.unpersist)
            self._cleanup = cleanup.pop_all()
        return self

    def block_of(self, node_col: str) -> Column:
        return F.pmod(F.col(node_col), F.lit(self._partitions)).cast("int")

    def run(
        self,
        rows: DataFrame,
        step_fn: Callable[[Block, Batches], Iterable[pa.RecordBatch]],
        schema: str = MESSAGE_SCHEMA,
        **derived_cols: Column,
    ) -> DataFrame:
        """Partition ``rows`` by ``block`` and pass them to ``step_fn`` one ``batch`` at a time, ascending from 0.

        ``derived_cols`` are added after the shuffle.
        """
        num_blocks = self._partitions

        def process_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, chunks in groupby(
                _split_by_block_and_batch(record_batches), itemgetter(0)
            ):
                by_batch = groupby(chunks, itemgetter(1))
                batches = (
                    (batch, pa.Table.from_batches([chunk[2] for chunk in group]))
                    for batch, group in by_batch
                )
                ids, *routing = unpack_arrays(
                    next(batches)[1]["wiring"][0].as_py() or _wiring([], num_blocks)
                )
                yield from step_fn(
                    Block(
                        block_id,
                        ids,
                        RoutingTable(*routing[:4]),
                        RoutingTable(*routing[4:]),
                    ),
                    batches,
                )

        # Pickle the modules by value so that executors do not need this package installed.
        for module in (__name__, step_fn.__module__):
            cloudpickle.register_pickle_by_value(sys.modules[module])
        headers = self._spark.range(0, num_blocks, 1, 1).selectExpr(
            "int(id) AS block", f"{_ROUTING_BATCH} AS batch"
        )
        partitioned = headers.unionByName(
            rows, allowMissingColumns=True
        ).repartitionById(num_blocks, "block")
        join_condition = F.expr(f"block = home AND batch = {_ROUTING_BATCH}")
        with_routing = partitioned.join(
            self._wiring.hint("shuffle_hash"), join_condition, "left"
        )
        ordered = with_routing.drop("home").sortWithinPartitions(
            F.expr("shiftleft(bigint(block), 32) + batch")
        )
        return ordered.withColumns(derived_cols).mapInArrow(process_partition, schema)

    def poll(
        self,
        state: DataFrame,
        value_cols: Sequence[str],
        update_fn: Callable[..., Arrays],
        schema: str,
    ) -> DataFrame:
        """Sum each node's incoming link weights by the source's value in ``value_cols[0]``, then update the state.

        ``state`` has one row of integers per node, and the first of ``value_cols`` must determine the others.
        ``update_fn(block_state, node, weight, *values)`` returns a block's next state. It receives the block's
        state columns and the aggregates, sorted by ``node`` (a row index into ``block_state``) and then by value.
        """
        columns = state.columns

        def send_messages(block: Block, batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch, rows in batches:
                rows, routing = rows.select(columns).sort_by("id"), block.outgoing
                block_state = {name: rows[name].to_numpy() for name in columns}
                linked_idx = np.searchsorted(block_state["id"], block.ids)
                port, *aggregates = _aggregate_weights(
                    routing.port,
                    routing.weight,
                    routing.node,
                    [block_state[name][linked_idx] for name in value_cols],
                )
                isolated_ids = np.delete(block_state.pop("id"), linked_idx)
                state_message = keep(block, batch, isolated_ids, *block_state.values())
                yield messages_to_record_batch(
                    [
                        state_message,
                        *build_messages(block, routing, batch, port, aggregates),
                    ]
                )

        def receive_messages(
            block: Block, batches: Batches
        ) -> Iterator[pa.RecordBatch]:
            for _, messages in batches:
                (isolated_ids, *state_arrays), routing = (
                    get_block_state(messages),
                    block.incoming,
                )
                block_state = dict(
                    zip((name for name in columns if name != "id"), state_arrays)
                )
                block_state["id"] = np.sort(np.concatenate([block.ids, isolated_ids]))
                port, weight, *values = decode_messages(messages, routing)
                value_idx, route_idx = fan_out(
                    np.bincount(routing.port, minlength=routing.ports)
                )(port)
                node = np.searchsorted(block_state["id"], block.ids)[
                    routing.node[route_idx]
                ]
                aggregates = _aggregate_weights(
                    node,
                    weight[value_idx] * routing.weight[route_idx],
                    value_idx,
                    values or [port] * len(value_cols),
                )
                yield pa.record_batch(update_fn(block_state, *aggregates))

        cloudpickle.register_pickle_by_value(sys.modules[update_fn.__module__])
        state_with_block = state.withColumns(
            {"block": self.block_of("id"), "batch": F.lit(0)}
        )
        return self.run(
            self.run(state_with_block, send_messages), receive_messages, schema
        )

    def _wired(self) -> DataFrame:
        num_blocks = self._partitions
        undirected = self._undirected

        def build_tile_routes(tile: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [messages_to_record_batch(_build_routing_messages(tile, undirected))]
            )

        def merge_block_routes(messages: pa.Table) -> pa.Table:
            parts = sorted(
                zip(*(messages[name].to_pylist() for name in ("peer", "kind", "load")))
            )
            return pa.table(
                {"home": messages["block"][:1], "wiring": [_wiring(parts, num_blocks)]}
            )

        links = self._links.select("src", "dst", "weight")
        if undirected:
            endpoints = [
                F.struct(self.block_of(name).alias("block"), F.col(name).alias("id"))
                for name in ("src", "dst")
            ]
            links = links.withColumns(
                {"src": F.least(*endpoints)["id"], "dst": F.greatest(*endpoints)["id"]}
            )
        tiles = links.withColumns(
            {"sender": self.block_of("src"), "receiver": self.block_of("dst")}
        )
        routing_messages = tiles.groupBy("sender", "receiver").applyInArrow(
            build_tile_routes, MESSAGE_SCHEMA
        )
        return routing_messages.groupBy("block").applyInArrow(
            merge_block_routes, "home int, wiring binary"
        )


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays with lossless compression."""
    raw = pickle.dumps(
        [
            (array.dtype.str, array.tobytes())
            for array in map(_downcast_integers, arrays)
        ]
    )
    return len(raw).to_bytes(8) + pa.compress(raw, "zstd", asbytes=True)


def unpack_arrays(payload: bytes) -> list[np.ndarray]:
    """Deserialize packed arrays, upcasting signed integers to int64. Arrays of other types are read-only."""
    raw = pa.decompress(memoryview(payload)[8:], int.from_bytes(payload[:8]), "zstd")
    arrays = (np.frombuffer(data, dtype) for dtype, data in pickle.loads(raw))
    return [
        array.astype(np.int64) if array.dtype.kind == "i" else array for array in arrays
    ]


def messages_to_record_batch(messages: Iterable[Message]) -> pa.RecordBatch:
    *header_columns, payloads = list(zip(*messages)) or [()] * 5
    arrays = [
        *(pa.array(column, pa.int32()) for column in header_columns),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(arrays, names=["block", "peer", "batch", "kind", "load"])


def get_payloads(messages: pa.Table, kind: int) -> list[tuple[int, bytes]]:
    """Return ``(peer, payload)`` for messages of the given kind, sorted by sender."""
    matching = messages.select(["peer", "load"]).filter(
        messages["kind"].to_numpy() == kind
    )
    return sorted(zip(matching["peer"].to_pylist(), matching["load"].to_pylist()))


def keep(block: Block, batch: int, *arrays: np.ndarray, kind: int = KEPT) -> Message:
    """Build a message from a block to itself, to preserve its state across a shuffle."""
    return block.number, block.number, batch, kind, pack_arrays(*arrays)


def get_block_state(messages: pa.Table, kind: int = KEPT) -> list[np.ndarray]:
    """Return the arrays that a block sent to itself, or an empty list if there are none."""
    return [
        array
        for _, payload in get_payloads(messages, kind)
        for array in unpack_arrays(payload)
    ]


def build_messages(
    block: Block,
    routing: RoutingTable,
    batch: int,
    slots: np.ndarray,
    values: list[np.ndarray],
    slots_per_port: int = 1,
    kind: int = SENT,
) -> Iterator[Message]:
    """Yield per-peer messages for the ``values`` at the sorted ``slots``. Each port's slots are consecutive."""
    slot_offsets = routing.first_port * slots_per_port
    for peer, (start, end) in enumerate(
        pairwise(np.searchsorted(slots, slot_offsets).tolist())
    ):
        if start < end:
            deltas = slots[start:end] - np.concatenate(
                [slot_offsets[peer : peer + 1], slots[start : end - 1]]
            )
            yield peer, block.number, batch, kind, pack_arrays(
                deltas, *(column[start:end] for column in values)
            )


def decode_messages(
    messages: pa.Table, routing: RoutingTable, slots_per_port: int = 1, kind: int = SENT
) -> list[np.ndarray]:
    """Decode received messages into slots and values. Return two empty arrays if there are none."""
    parts = []
    for peer, payload in get_payloads(messages, kind):
        deltas, *values = unpack_arrays(payload)
        parts.append(
            [routing.first_port[peer] * slots_per_port + deltas.cumsum(), *values]
        )
    return [np.concatenate(column) for column in zip(*parts)] or [_joined([])] * 2


def fan_out(
    route_counts: np.ndarray,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Return a function that expands an array of origins into paired input indices and route indices.

    ``route_counts`` holds the number of consecutive routes for each origin.
    """
    end_offsets = route_counts.cumsum()

    def expand(origins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        repeats = route_counts[origins]
        input_idx = np.repeat(np.arange(len(origins)), repeats)
        route_idx = (end_offsets[origins] - repeats.cumsum())[input_idx]
        route_idx += np.arange(len(input_idx))
        return input_idx, route_idx

    return expand


def _aggregate_weights(
    key: np.ndarray, weight: np.ndarray, value_idx: np.ndarray, values: list[np.ndarray]
) -> list[np.ndarray]:
    """Return ``(key, weight, *values)``, with weights summed by ``key`` and ``values[0][value_idx]``."""
    distinct, codes = np.unique(values[0], return_inverse=True)
    row_by_code = np.empty(len(distinct), np.int64)
    num_codes = max(len(distinct), 1)
    row_by_code[codes] = np.arange(len(codes))
    group_keys, group_idx = np.unique(
        key * num_codes + codes[value_idx], return_inverse=True
    )
    value_rows = row_by_code[group_keys % num_codes]
    return [
        group_keys // num_codes,
        np.bincount(group_idx, weight).astype(np.int64),
        *(column[value_rows] for column in values),
    ]


def _build_routing_messages(tile: pa.Table, undirected: bool) -> Iterator[Message]:
    """Assign ports to the links from one block to another, and yield a routing message for each block."""
    sender = tile["sender"][0].as_py()
    receiver = tile["receiver"][0].as_py()
    src, dst, weight = (
        tile[name].to_numpy().astype(np.int64) for name in ("src", "dst", "weight")
    )
    if undirected and sender == receiver:
        src, dst, weight = _joined([src, dst]), _joined([dst, src]), np.tile(weight, 2)
    sources, src, out_degree = np.unique(src, return_inverse=True, return_counts=True)
    targets, dst, in_degree = np.unique(dst, return_inverse=True, return_counts=True)
    group_by_source = out_degree[src] >= in_degree[dst]
    port = np.unique(
        np.where(group_by_source, src, len(sources) + dst), return_inverse=True
    )[1]
    for block, peer, kind, ids, node, weights in (
        (
            sender,
            receiver,
            _OUTGOING,
            sources,
            src,
            np.where(group_by_source, 1, weight),
        ),
        (
            receiver,
            sender,
            _INCOMING,
            targets,
            dst,
            np.where(group_by_source, weight, 1),
        ),
    ):
        routes, link_idx = np.unique(port * len(ids) + node, return_index=True)
        kind = _OUTGOING | _INCOMING if undirected and sender != receiver else kind
        yield block, peer, 0, kind, pack_arrays(
            ids, routes % len(ids), np.bincount(routes // len(ids)), weights[link_idx]
        )


def _wiring(parts: Sequence[tuple[int, int, bytes]], num_blocks: int) -> bytes:
    """Merge a block's per-peer routes and serialize its node IDs and its outgoing and incoming routing tables."""
    peer_routes = [
        (peer, kind, *unpack_arrays(payload)) for peer, kind, payload in parts
    ]
    ids = np.unique(_joined([routes[2] for routes in peer_routes]), return_counts=True)[
        0
    ]
    routing_arrays = []
    for direction in (_OUTGOING, _INCOMING):
        port_counts = np.zeros(num_blocks + 1, np.int64)
        nodes = []
        route_counts = []
        weights = []
        for peer, kind, tile_node_ids, node, routes_per_port, weight in peer_routes:
            if kind & direction:
                port_counts[peer + 1] = len(routes_per_port)
                nodes.append(np.searchsorted(ids, tile_node_ids)[node])
                route_counts.append(routes_per_port)
                weights.append(weight)
        routing_arrays += [
            _joined(nodes),
            np.repeat(np.arange(port_counts.sum()), _joined(route_counts)),
            _joined(weights),
            port_counts.cumsum(),
        ]
    return pack_arrays(ids, *routing_arrays)


def _split_by_block_and_batch(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split sorted record batches wherever the ``block`` or ``batch`` value changes."""
    for rows in filter(len, record_batches):
        block = rows["block"].to_numpy()
        batch = rows["batch"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(block) | np.diff(batch)) + 1), len(rows)]
        ):
            yield int(block[start]), int(batch[start]), rows.slice(start, end - start)


def _joined(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *arrays])


def _downcast_integers(array: np.ndarray) -> np.ndarray:
    if array.dtype.kind != "i":
        return array
    return array.astype(
        np.min_scalar_type(min(int(array.min(initial=0)), ~int(array.max(initial=0))))
    )
