"""Sparse HyperLogLog sketches for sending along edges, using about one byte per nonzero register.

Register indices are delta-encoded: a byte's upper five bits advance the index, and its lower three
bits add to the register at that index. Larger deltas and values take additional bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.layout import Layout, LoadDirection
from linkrank.operators.lineage import materialize
from linkrank.operators.skew import HotKeys

VALUE_BITS = 3
MAX_VALUE = 2**VALUE_BITS - 1
MAX_MOVE = 2 ** (8 - VALUE_BITS) - 1
# Sized so that the registers of all vertices in one group fit in the CPU cache.
GROUP_REGISTERS = 2**21
BATCH_ROWS = 2048


def encode(rows: np.ndarray, registers: np.ndarray, values: np.ndarray) -> pa.Array:
    """Encode sketches 0, 1, ... from their nonzero registers, sorted by row and register index."""
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    deltas = np.diff(registers, prepend=0)
    deltas[row_starts] = registers[row_starts] + 1
    extra_delta_bytes, delta_remainders = np.divmod(
        deltas.astype(np.int32) - 1, MAX_MOVE
    )
    extra_value_bytes, value_remainders = np.divmod(
        values.astype(np.int32) - 1, MAX_VALUE
    )
    ends = np.cumsum(extra_delta_bytes + 1 + extra_value_bytes)
    codes = np.full(ends[-1], MAX_MOVE << VALUE_BITS, np.uint8)
    codes[ends - 1 - extra_value_bytes] = (delta_remainders + 1) << VALUE_BITS | (
        value_remainders + 1
    )
    for i in range(extra_value_bytes.max()):
        codes[ends[extra_value_bytes > i] - 1 - i] = MAX_VALUE
    offsets = np.r_[0, ends[row_starts[1:] - 1], ends[-1]].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
    return pa.Array.from_buffers(pa.binary(), len(row_starts), buffers)


def merge_into(registers: np.ndarray, rows: np.ndarray, sketches: pa.Array) -> None:
    """Merge encoded sketches into the given rows of ``registers`` in place, by element-wise max."""
    lengths = pc.binary_length(sketches).to_numpy()
    sketch_list = pa.ListArray.from_arrays([0, len(sketches)], sketches)
    concatenated = pc.binary_join(sketch_list, pa.scalar(b"", sketches.type))[0]
    codes = np.frombuffer(concatenated.as_buffer(), np.uint8)
    deltas = (codes >> VALUE_BITS).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    register_ends = np.flatnonzero(np.r_[codes[1:] > MAX_VALUE, True])
    values = np.diff(
        np.cumsum(codes & MAX_VALUE, dtype=np.uint8)[register_ends], prepend=np.uint8(0)
    )
    row_offsets = rows.astype(np.int64) * registers.shape[1] - 1
    deltas[starts] += (
        row_offsets - np.r_[0, (row_offsets + np.add.reduceat(deltas, starts))[:-1]]
    )
    np.maximum.at(registers.reshape(-1), np.cumsum(deltas)[register_ends], values)


def _estimate_cardinalities(
    rows: np.ndarray, values: np.ndarray, width: int
) -> np.ndarray:
    """Estimate each sketch's cardinality, using linear counting for small cardinalities."""
    zeros = width - np.bincount(rows)
    harmonic_sums = zeros + np.bincount(rows, np.ldexp(1.0, -values.astype(np.int32)))
    raw = 0.7213 / (1 + 1.079 / width) * width**2 / harmonic_sums
    linear = width * np.log(width / np.maximum(zeros, 1))
    return np.rint(np.where((zeros > 0) & (raw <= 2.5 * width), linear, raw)).astype(
        np.int64
    )


def _singleton_sketch(bits: int) -> Column:
    @F.arrow_udf("binary")
    def encode_hashes(hashes: pa.Array) -> pa.Array:
        hash_values = hashes.to_numpy()
        high_bits = hash_values >> bits | 1 << (63 - bits)
        return encode(
            np.arange(len(high_bits)),
            hash_values % 2**bits,
            np.bitwise_count(high_bits ^ (high_bits - 1)),
        )

    return encode_hashes(F.xxhash64("id"))


def _union_sketches(
    graph: Layout, sketches: DataFrame, bits: int, hot_keys: HotKeys
) -> DataFrame:
    """Merge ``(id, ball)`` by id into ``(id, ball, size)``; hot keys get one row per salt value."""

    def merge_group(group: pa.Table) -> pa.Table:
        ids = pc.unique(group["id"])
        registers = np.zeros((len(ids), 2**bits), np.uint8)
        indexed = group.append_column("row", pc.index_in(group["id"], ids))
        for batch in indexed.to_batches(BATCH_ROWS):
            merge_into(registers, batch["row"].to_numpy(), batch["ball"])
        nonzero = np.flatnonzero(registers > 0)
        rows = nonzero >> bits
        values = registers.take(nonzero)
        encoded = encode(rows, nonzero & (2**bits - 1), values).cast(group["ball"].type)
        return pa.table(
            {
                "id": ids,
                "ball": encoded,
                "size": _estimate_cardinalities(rows, values, 2**bits),
            }
        )

    group_count = graph.tasks * (
        graph.vertex_count * 2**bits // (GROUP_REGISTERS * graph.tasks) + 1
    )
    group_id = (
        F.pmod(F.xxhash64(*hot_keys.join_columns("id")), F.lit(group_count))
        .cast("int")
        .alias("group")
    )
    bucketed = hot_keys.deal(sketches, "id").select(group_id, "id", "ball")
    grouped = bucketed.repartitionById(graph.tasks, "group").groupBy("group")
    schema = sketches.selectExpr("id", "ball", "0L AS size").schema
    return grouped.applyInArrow(merge_group, schema)


def ball_sizes(graph: Layout, max_hops: int, bits: int) -> Iterator[DataFrame]:
    """Yield ``(id, size)`` for each radius from 1 to ``max_hops``.

    ``size`` estimates how many vertices can reach ``id`` within that many hops, including itself.
    """
    edges = graph.edges.filter("src != dst").select("src", "dst")
    routes = graph.routes(edges, LoadDirection.FORWARD, F.lit(True).alias("is_linked"))
    hot_keys = graph.hot_vertices(LoadDirection.BACKWARD)
    is_hot = hot_keys.slice_count("id") > 1
    sketches = graph.vertices.select("id", _singleton_sketch(bits).alias("ball"))
    for hops in range(1, max_hops + 1):
        current = sketches.select("id", "ball")
        merged = _union_sketches(
            graph,
            current.union(routes.send(current).select("dst", "ball")),
            bits,
            hot_keys,
        )
        if hops == max_hops:
            merged = merged.withColumn("ball", F.when(is_hot, F.col("ball")))
        sketches = materialize(merged)
        if hot_keys:
            hot_sketches = materialize(
                _union_sketches(graph, sketches.filter(is_hot), bits, HotKeys())
            )
            sketches = sketches.filter(~is_hot).union(hot_sketches)
        yield sketches.select("id", "size")
