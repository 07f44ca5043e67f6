"""Links packed into tiles, along which per-vertex values travel as bare arrays.

A step over ``layout.Routes`` shuffles an id with every value, and a row per target from every task.
Here ids are turned into places once. The vertices are hashed into *parts*, which form a grid of
*blocks* and *strips*; a tile holds the links from one block to one strip. A block's values are
shuffled once, so a target gets one number per block, however many tasks share the links. Every
tile is packed by a task of its own. It is then so small that a step takes a whole *band* of strips
in one task per block, which reads the block's values once for all of them. The links to a hot
target are dealt over several strips, and it gets a number from each of those tiles.

A *state* has one row per part. Its matrices have a row for each value and a column for each vertex.
"""

import math
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from linkrank.functions.totals import total
from linkrank.operators.layout import (
    TARGET_TASK_ROWS,
    Layout,
    LoadDirection,
    task_count,
)
from linkrank.operators.lineage import (
    cached_scan,
    checkpoint,
    checkpoint_with_metrics,
    transient,
)

# With fewer edges than this, starting Python in every step costs more than packing saves.
MIN_EDGES = 2_000_000
BLOCK_BYTES = 128 * 2**20
PART_BYTES = 16 * 2**20
MIN_BLOCKS = 2
# A further block adds a message per target, and a further band only a branch to a step's plan.
# So a step's tasks come from bands of strips first, up to this many.
DEFAULT_STRIPS = 32
MIN_WIDTH = 4
# A packed link takes about five bytes, so this many tiles weigh as much as a full block.
TILES_PER_BAND = 6
# How many bytes of links a task gathers before it sorts them into bundles.
SORTING_BYTES = 32 * 2**20

HEADER_FORMAT = "<8sqq"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
PART = ("part", pa.int32())
BLOCK = ("block", pa.int32())
TILE = ("tile", pa.int32())
STATE_SCHEMA = pa.schema(
    [
        PART,
        ("sent", pa.binary()),
        ("kept", pa.binary()),
        ("totals", pa.list_(pa.float64())),
    ]
)
MESSAGE_SCHEMA = pa.schema([PART, TILE, ("values", pa.binary())])
BUNDLE_SCHEMA = pa.schema([TILE, BLOCK, ("strip", pa.int32()), ("links", pa.binary())])


class PartitionState(NamedTuple):
    """A part's state: what is ``sent`` along the links, what is ``kept``, and sums to observe."""

    sent: np.ndarray | None = None
    kept: np.ndarray | None = None
    totals: Sequence[float] = ()


class Inbox(NamedTuple):
    """What a part of ``size`` vertices has received, with an entry per tile in each list.

    Attributes:
        places: the vertices that the tile links to.
        counts: how many edges of the tile lead to each of them.
    """

    size: int
    places: list[np.ndarray]
    counts: list[np.ndarray]
    values: list[np.ndarray]

    def folded(
        self, width: int, dtype: type = np.float64, fold: np.ufunc = np.add
    ) -> np.ndarray:
        """Combine messages that have one entry per target; a vertex without any gets 0."""
        arrived = np.zeros((width, self.size), dtype)
        for places, values in zip(self.places, self.values):
            for row, more in zip(arrived, values):
                row[places] = fold(row[places], more)
        return arrived


def should_use_tiles(graph: Layout) -> bool:
    """Tell whether a loop over this graph is cheaper on tiles than on rows."""
    return graph.edge_rows >= MIN_EDGES


def optimal_width(graph: Layout) -> int:
    """Return how many independent values to send at once; more would need smaller blocks."""
    return max(MIN_WIDTH, MIN_BLOCKS * BLOCK_BYTES // (8 * max(graph.vertex_count, 1)))


def weighted_sums(
    values: np.ndarray, weights: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Add up what the links carry to each target, whose links begin at one of the ``starts``."""
    if values.dtype == np.float32:
        return np.add.reduceat(values.astype(np.float64) * weights, starts).astype(
            np.float32
        )
    return np.add.reduceat(values * weights, starts)


def aggregate_totals(*names: str) -> list[Column]:
    """Return the aggregates that add up, and name, the ``totals`` of a state."""
    return [
        total(F.col("totals")[index]).alias(name) for index, name in enumerate(names)
    ]


def downcast_integers(numbers: np.ndarray) -> np.ndarray:
    """Return integers in the smallest signed type that holds them."""
    return numbers.astype(np.min_scalar_type(-1 - int(np.abs(numbers).max(initial=0))))


def _serialise_matrix(matrix: np.ndarray | None) -> bytes | None:
    """Serialise a matrix, padded so that those after it in an Arrow buffer stay aligned."""
    if matrix is None:
        return None
    matrix = np.ascontiguousarray(np.atleast_2d(matrix))
    header = struct.pack(HEADER_FORMAT, matrix.dtype.str.encode(), *matrix.shape)
    return b"".join([header, matrix.data, bytes(-matrix.nbytes % 8)])


def _deserialise_matrix(cell: pa.Scalar) -> np.ndarray:
    buffer = cell.as_buffer()
    dtype, *shape = struct.unpack_from(HEADER_FORMAT, buffer)
    flat = np.frombuffer(
        buffer, dtype.rstrip(b"\0").decode(), math.prod(shape), HEADER_BYTES
    )
    return flat.reshape(shape)


def _deserialise_sorted_matrices(
    rows: pa.Table, column: str, order: str
) -> list[np.ndarray]:
    return [
        _deserialise_matrix(rows[column][row])
        for row in np.argsort(rows[order].to_numpy())
    ]


def _find_indices(wanted: pa.Array | pa.ChunkedArray, ids: pa.ListScalar) -> np.ndarray:
    return pc.index_in(wanted, ids.values).fill_null(-1).to_numpy()


def _run_starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(ordered, prepend=-1))


def _cogrouped(
    left: DataFrame, right: DataFrame, key: str, rows_of: Callable, schema: pa.Schema
) -> DataFrame:
    """Give both sides' rows of each key on the left to a function that yields lists of columns."""

    def apply(one: pa.Table, other: pa.Table) -> pa.Table:
        found = rows_of(one, other) if len(one) else ()
        tables = [pa.table(columns, schema=schema) for columns in found]
        return pa.concat_tables(tables) if tables else schema.empty_table()

    both = left.groupBy(key).cogroup(right.groupBy(key))
    return both.applyInArrow(apply, from_arrow_schema(schema))


def _build_state_row(
    part: pa.Table, update: Callable, arrived: Inbox | np.ndarray
) -> list:
    own = [_deserialise_matrix(part["kept"][0])] if "kept" in part.column_names else []
    sent, kept, totals = update(arrived, *own)
    return [
        part["part"],
        [_serialise_matrix(sent)],
        [_serialise_matrix(kept)],
        [list(map(float, totals))],
    ]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SORTING_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _compress_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_table(rows)
    return sink.getvalue().to_pybytes()


def _bundle_links(
    strips: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort links by their ``tile``, a bounded number at a time, into a compressed row for each."""
    for links in _coalesce_batches(batches):
        keys = [
            downcast_integers(links[name].to_numpy())
            for name in ("src_part", "dst_part", "tile")
        ]
        links = links.take(np.lexsort(keys))
        starts = _run_starts(links["tile"].to_numpy())
        tiles = links["tile"].to_numpy()[starts]
        links, runs = links.drop_columns("tile"), pairwise([*starts, len(links)])
        cells = [_compress_rows(links[start:end]) for start, end in runs]
        yield pa.record_batch(
            [tiles, *np.divmod(tiles, strips), cells], schema=BUNDLE_SCHEMA
        )


def _pack_tile(bundles: pa.Table, parts: pa.Table) -> Iterator[list]:
    """Pack a tile into a row per part of targets, merging repeats and dropping cancelled pairs."""
    streams = (pa.ipc.open_stream(cell.as_buffer()) for cell in bundles["links"])
    links = pa.concat_tables(stream.read_all() for stream in streams)
    src_parts = links["src_part"].to_numpy()
    dst_parts = links["dst_part"].to_numpy()
    columns = [
        links[name].to_numpy()
        for name in links.column_names
        if name.startswith("weight")
    ]
    sources = np.full(len(links), -1, np.int32)
    block_size = 0
    for row in np.argsort(parts["part"].to_numpy()):
        chosen = src_parts == parts["part"][row].as_py()
        places = _find_indices(links["src"].filter(chosen), parts["ids"][row])
        sources[chosen] = np.where(places < 0, -1, places + block_size)
        block_size += len(parts["ids"][row])
    for part in pc.unique(pa.array(dst_parts[sources >= 0])).to_pylist():
        chosen = (dst_parts == part) & (sources >= 0)
        ids = links["dst"].filter(chosen).combine_chunks().dictionary_encode()
        pairs = ids.indices.to_numpy().astype(np.int64) * block_size + sources[chosen]
        order = np.argsort(pairs)
        firsts = _run_starts(pairs[order])
        weights = np.stack(
            [np.add.reduceat(column[chosen][order], firsts) for column in columns]
        )
        remains = weights.any(axis=0)
        if remains.any():
            targets, origins = np.divmod(pairs[order[firsts[remains]]], block_size)
            starts, weights = _run_starts(targets), weights[:, remains]
            counts = np.add.reduceat(weights[0], starts)
            named = pa.ListArray.from_arrays(
                [0, len(starts)], ids.dictionary.take(targets[starts])
            )
            packed = (
                [_serialise_matrix(downcast_integers(one))]
                for one in (origins, starts, weights, counts)
            )
            yield [[part], bundles["block"][:1], bundles["tile"][:1], named, *packed]


class Grid:
    """A graph's vertices dealt into parts, for states that send up to ``width`` numbers each."""

    def __init__(self, graph: Layout, width: int = 1, links_per_edge: int = 1) -> None:
        rows = graph.vertex_count + graph.edge_rows * links_per_edge
        tasks = task_count(graph.edges.sparkSession, rows)
        size = 8 * width * graph.vertex_count
        # The messages of a wide state outweigh the links, so its bands hold fewer tiles.
        step_tasks = task_count(
            graph.edges.sparkSession, rows, max(TILES_PER_BAND // width, 1)
        )
        self.graph = graph
        self.blocks = math.ceil(
            max(MIN_BLOCKS, size / BLOCK_BYTES, step_tasks / DEFAULT_STRIPS)
        )
        for_hubs = graph.heaviest[LoadDirection.TWO_WAY] / TARGET_TASK_ROWS
        self.strips = math.ceil(
            max(max(tasks, size / PART_BYTES) / self.blocks, for_hubs)
        )
        self.bands = math.ceil(max(step_tasks, size / PART_BYTES) / self.blocks)
        members = self.by_part(
            graph.vertices.select(self.part_of("id").alias("part"), "id")
        )
        ids = F.sort_array(F.collect_list("id")).alias("ids")
        self.ids = checkpoint(members.groupBy("part").agg(ids))
        self.block_ids = graph.cache(self.by_block(self.ids))

    def part_of(self, column: str) -> Column:
        """Return the part of the id in a column."""
        return F.pmod(F.xxhash64(column), F.lit(self.blocks * self.strips)).cast("int")

    def by_part(self, rows: DataFrame) -> DataFrame:
        """Give the rows of each ``part`` a task of their own."""
        return rows.repartitionById(self.blocks * self.strips, "part")

    def by_block(self, rows: DataFrame, part: str = "part") -> DataFrame:
        """Add the ``block`` of each row's part, and give each block a task of its own."""
        blocked = rows.selectExpr(f"int({part} DIV {self.strips}) AS block", "*")
        return blocked.repartitionById(self.blocks, "block")

    def kept(self, state: DataFrame) -> DataFrame:
        """Return what a state keeps, ready to be passed as ``own``; cache it if it is constant."""
        return self.by_part(state.select("part", "kept"))

    def pack(
        self,
        rows: DataFrame,
        start: Callable[..., PartitionState],
        own: DataFrame | None = None,
    ) -> DataFrame:
        """Return the state that ``start`` makes of the columns after ``id``, and of ``own``.

        A vertex has one row at most, and zeros without one. Other ids are ignored.
        """
        names = [f"value_{index}" for index in range(len(rows.columns) - 1)]

        def packed(part: pa.Table, given: pa.Table) -> Iterator[list]:
            places = _find_indices(given["id"], part["ids"][0])
            values = np.stack([given[name].to_numpy() for name in names])
            matrix = np.zeros((len(names), len(part["ids"][0])), values.dtype)
            matrix[:, places[places >= 0]] = values[:, places >= 0]
            yield _build_state_row(part, start, matrix)

        rows = rows.toDF("id", *names).withColumn(
            "id", F.col("id").try_cast(self.graph.id_type)
        )
        placed = self.by_part(rows.select(self.part_of("id").alias("part"), "*"))
        return _cogrouped(
            _join_partition_state(self.ids, own), placed, "part", packed, STATE_SCHEMA
        )

    def unpack(
        self,
        states: Sequence[DataFrame],
        names: Sequence[str],
        dtype: type = np.float64,
        read: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Return ``id`` and the named values that the states keep, or that ``read`` finds there.

        The rows depend on no cache, so they stay readable as long as the states do.
        """

        def unpacked(part: pa.Table, kept: pa.Table) -> Iterator[list]:
            values = read(np.vstack(_deserialise_sorted_matrices(kept, "kept", "turn")))
            yield [part["ids"][0].values, *values.astype(dtype, copy=False)]

        fields = [(name, pa.from_numpy_dtype(dtype)) for name in names]
        schema = pa.schema([("id", to_arrow_type(self.graph.id_type)), *fields])
        return _cogrouped(self.ids, self._in_turns(states), "part", unpacked, schema)

    def total(
        self, states: Sequence[DataFrame], measure: Callable[[np.ndarray], float]
    ) -> float:
        """Add up over the parts what ``measure`` finds in the values that the states keep."""

        def measured(kept: pa.Table) -> pa.Table:
            amount = measure(
                np.vstack(_deserialise_sorted_matrices(kept, "kept", "turn"))
            )
            return pa.table({"amount": [float(amount)]})

        amounts = (
            self._in_turns(states)
            .groupBy("part")
            .applyInArrow(measured, "amount double")
        )
        with transient():
            return checkpoint_with_metrics(amounts, total("amount").alias("all"))[1][
                "all"
            ]

    def _in_turns(self, states: Sequence[DataFrame]) -> DataFrame:
        turns = [
            one.selectExpr("part", "kept", f"{turn} turn")
            for turn, one in enumerate(states)
        ]
        return self.by_part(reduce(DataFrame.union, turns))


def _join_partition_state(parts: DataFrame, own: DataFrame | None) -> DataFrame:
    return parts if own is None else parts.join(own.hint("merge"), "part")


class Tiles:
    """Links between a grid's vertices, cached until the graph's ``laid_out`` block ends.

    Args:
        weights: SQL for the links' integer weights, one for all values or one for each.
    """

    def __init__(
        self, grid: Grid, links: DataFrame, weights: Sequence[str] = ("1",)
    ) -> None:
        self.grid = grid
        ends = [F.col(end).cast(grid.graph.id_type) for end in ("src", "dst")]
        numbers = [
            f"bigint(coalesce({one}, 0)) AS weight_{at}"
            for at, one in enumerate(weights)
        ]
        bundled = self._bundled(links.select(*ends, *map(F.expr, numbers)))
        try:
            bundles = cached_scan(bundled)
            # The strips start together, and on different executors each would fill the cache.
            bundles.count()
            bands = [self._packed_band(bundles, band) for band in range(grid.bands)]
            self._bands = [band.drop("targets", "counts") for band in bands]
            arrivals = [
                band.select("part", "tile", "targets", "counts") for band in bands
            ]
            self._inboxes = self._resolved(reduce(DataFrame.union, arrivals))
            # This fills every cache, so that the bundles can go.
            self._inboxes.count()
        finally:
            bundled.unpersist()

    def _bundled(self, links: DataFrame) -> DataFrame:
        """Read the links once, into bundles from which every strip picks its own."""
        grid = self.grid
        links = links.withColumns(
            {f"{end}_part": grid.part_of(end) for end in ("src", "dst")}
        )
        # Dealing by source keeps the rows of a pair together, so that they still merge or cancel.
        shift = F.pmod(
            F.hash("src"),
            grid.graph.hot_vertices(LoadDirection.TWO_WAY).slice_count("dst"),
        )
        block = F.floor(F.col("src_part") / grid.strips)
        strip = (F.col("dst_part") + shift) % grid.strips
        placed = links.withColumn("tile", (block * grid.strips + strip).cast("int"))
        return placed.mapInArrow(
            partial(_bundle_links, grid.strips), from_arrow_schema(BUNDLE_SCHEMA)
        )

    def _packed_strip(self, bundles: DataFrame, strip: int) -> DataFrame:
        grid = self.grid
        placed = bundles.where(F.col("strip") == strip).repartitionById(
            grid.blocks, "block"
        )
        targets = ("targets", pa.list_(to_arrow_type(grid.graph.id_type)))
        arrays = [
            (name, pa.binary()) for name in ("sources", "starts", "weights", "counts")
        ]
        schema = pa.schema([PART, BLOCK, TILE, targets, *arrays])
        return _cogrouped(placed, grid.block_ids, "block", _pack_tile, schema)

    def _packed_band(self, bundles: DataFrame, band: int) -> DataFrame:
        grid = self.grid
        strips = [
            self._packed_strip(bundles, at)
            for at in range(band, grid.strips, grid.bands)
        ]
        rows = reduce(DataFrame.union, strips).repartitionById(grid.blocks, "block")
        return grid.graph.cache(rows.sortWithinPartitions("block"))

    def _resolved(self, arrivals: DataFrame) -> DataFrame:
        """Cache with each part which of its vertices the entries of a tile's message are for."""

        def resolved(part: pa.Table, heard: pa.Table) -> Iterator[list]:
            heard, ids = heard.sort_by("tile"), part["ids"][0]
            places = [
                _serialise_matrix(_find_indices(targets.values, ids))
                for targets in heard["targets"]
            ]
            yield [part["part"], [len(ids)], [places], [heard["counts"].to_pylist()]]

        grid, lists = self.grid, pa.list_(pa.binary())
        schema = pa.schema(
            [PART, ("size", pa.int64()), ("places", lists), ("counts", lists)]
        )
        rows = _cogrouped(grid.ids, grid.by_part(arrivals), "part", resolved, schema)
        return grid.graph.cache(grid.by_part(rows).sortWithinPartitions("part"))

    def step(
        self,
        state: DataFrame,
        update: Callable[..., PartitionState],
        own: DataFrame | None = None,
        carry: Callable[..., np.ndarray] = weighted_sums,
    ) -> DataFrame:
        """Send a stored state along the links; ``update`` gets each part's ``Inbox`` and ``own``.

        Args:
            carry: makes a message of the sources' values, link by link, like ``weighted_sums``.
        """

        def send(band: pa.Table, block: pa.Table) -> Iterator[list]:
            arrays = [
                map(_deserialise_matrix, band[name])
                for name in ("sources", "weights", "starts")
            ]
            rows = [([], *links) for links in zip(*arrays)]
            for index, pieces in enumerate(
                zip(*_deserialise_sorted_matrices(block, "sent", "part"))
            ):
                values = np.concatenate(pieces)
                for message, (sources,), weights, (starts,) in rows:
                    weight = weights[index % len(weights)]
                    message.append(carry(values.take(sources), weight, starts))
            yield [
                band["part"],
                band["tile"],
                [_serialise_matrix(np.stack(row[0])) for row in rows],
            ]

        def receive(part: pa.Table, messages: pa.Table) -> Iterator[list]:
            lists = [part[name][0].values for name in ("places", "counts")]
            places, counts = (
                [_deserialise_matrix(cell)[0] for cell in cells] for cells in lists
            )
            values = _deserialise_sorted_matrices(messages, "values", "tile")
            yield _build_state_row(
                part, update, Inbox(part["size"][0].as_py(), places, counts, values)
            )

        blocks = self.grid.by_block(state.select("part", "sent"))
        sent = [
            _cogrouped(band, blocks, "block", send, MESSAGE_SCHEMA)
            for band in self._bands
        ]
        messages = self.grid.by_part(reduce(DataFrame.union, sent))
        return _cogrouped(
            _join_partition_state(self._inboxes, own),
            messages,
            "part",
            receive,
            STATE_SCHEMA,
        )
