"""Bin packing of document pieces into as few training sequences as possible.

Pieces are hash-partitioned into shards, so each shard reflects the corpus's length distribution,
and each shard is packed by bin completion. Most of a shard's unused capacity is in its least-filled
sequence, so those sequences are pooled across shards and repacked. Packing uses only the lengths.
"""

import logging
import math
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.errors import BadInputError
from linkrank.llm.common.arrays import lengths_to_bounds, row_numbers
from linkrank.llm.common.frames import join_narrow
from linkrank.llm.text.bin_completion import pack_bins
from linkrank.operators.lineage import (
    ScratchTables,
    materialize,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)

KEY_COLUMN = "piece_key"
PLACEMENTS_SCHEMA = f"{KEY_COLUMN} long, length long, sequence_id long, offset long, is_emptiest boolean, gap long"


def _pack_shard(shard: pa.Table, capacity: int, fillings_per_piece: float) -> pa.Table:
    """Pack one shard, using the key of each sequence's first piece as its ``sequence_id``.

    The shard's optimality ``gap`` is stored on the first row only, so the column can be summed.
    """
    shard = shard.sort_by([("length", "ascending"), (KEY_COLUMN, "ascending")])
    bins, gap = pack_bins(shard["length"].to_pylist(), capacity, fillings_per_piece)

    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    keys = np.empty_like(lengths)
    keys[np.argsort(lengths, kind="stable")] = shard[KEY_COLUMN]
    bin_bounds = lengths_to_bounds([len(items) for items in bins])
    token_offsets = lengths_to_bounds(lengths)
    bin_indices = row_numbers(bin_bounds)
    return pa.table(
        {
            KEY_COLUMN: keys,
            "length": lengths,
            "sequence_id": keys[bin_bounds[bin_indices]],
            "offset": token_offsets[:-1] - token_offsets[bin_bounds[bin_indices]],
            "is_emptiest": bin_indices == np.diff(token_offsets[bin_bounds]).argmin(),
            "gap": gap * (np.arange(len(keys)) == 0),
        }
    )


def _count_sequences(placements: DataFrame) -> int:
    return placements.filter("offset = 0").count()


def _compute_placements(
    items: DataFrame, pack_shard: Callable, shard_pieces: int, scratch: ScratchTables
) -> DataFrame:
    """Assign items (keys and lengths) to sequences; return rows matching ``PLACEMENTS_SCHEMA``."""
    item_count = items.count()
    shard_count = max(math.ceil(item_count / shard_pieces), 1)
    placements = scratch.keep(
        items.select(
            KEY_COLUMN,
            "length",
            F.pmod(F.xxhash64(KEY_COLUMN), shard_count).alias("shard"),
        )
        # Rows are small but expensive to pack, so prevent AQE from coalescing partitions by size.
        .repartition(shard_count, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, PLACEMENTS_SCHEMA)
    )
    items_to_repack = placements.filter("is_emptiest")
    if shard_count == 1 or 2 * items_to_repack.count() > item_count:
        return placements
    repacked = _compute_placements(items_to_repack, pack_shard, shard_pieces, scratch)
    if _count_sequences(repacked) >= _count_sequences(items_to_repack):
        return placements
    return placements.filter("NOT is_emptiest").union(repacked)


def pack(
    pieces: DataFrame,
    capacity: int,
    *,
    shard_pieces: int = 20_000,
    fillings_per_piece: float = 4,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, placing pieces contiguously from 0.

    No shard uses more sequences than best-fit decreasing would. Every row is placed, including
    duplicates, and pieces of equal length are interchangeable. Existing ``sequence_id`` and
    ``offset`` columns are overwritten and ``piece_key`` is dropped; other columns pass through
    unchanged, including nulls. Empty input produces empty output.

    Args:
        fillings_per_piece: the search budget, which most length distributions never exhaust. With
            ``math.inf`` every shard is packed optimally. If the budget is exhausted, a warning
            gives an upper bound on the number of extra sequences; see also ``packing_report``.

    Raises:
        BadInputError: if a ``length`` is null or not between 1 and ``capacity``. The output of
            ``tokens.tokenize_documents`` always passes this check.
    """
    keyed_pieces = pieces.drop("sequence_id", "offset").withColumn(
        KEY_COLUMN, F.monotonically_increasing_id()
    )
    # Materialize the generated keys so they stay stable if tasks are rerun.
    keyed_pieces = materialize(keyed_pieces)
    items = keyed_pieces.select(
        KEY_COLUMN, F.col("length").cast("long").alias("length")
    )
    if not items.filter(f"(length BETWEEN 1 AND {capacity}) IS NOT TRUE").isEmpty():
        raise BadInputError(f"every piece needs a length between 1 and {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, fillings_per_piece)

    full_sequences = items.filter(F.col("length") == capacity).selectExpr(
        KEY_COLUMN, KEY_COLUMN, "0L", "0L"
    )
    with ScratchTables() as scratch:
        placements = _compute_placements(
            items.filter(F.col("length") < capacity), pack_shard, shard_pieces, scratch
        )
        placements, metrics = materialize_with_metrics(
            placements.select(KEY_COLUMN, "sequence_id", "offset", "gap").union(
                full_sequences
            ),
            F.expr("sum(gap) gap"),
        )
    if metrics["gap"]:
        logger.warning(
            "the search ran out of budget, at most %d sequences short", metrics["gap"]
        )
    return join_narrow(keyed_pieces, placements.drop("gap"), KEY_COLUMN, "inner").drop(
        KEY_COLUMN
    )


def packing_report(packed: DataFrame, capacity: int) -> DataFrame:
    """Return the number of ``sequences``, its lower bound ``fewest``, and the ``gap`` between them."""
    counts = packed.agg(
        F.count_if(F.col("offset") == 0).alias("sequences"),
        F.expr(f"(coalesce(sum(length), 0) + {capacity - 1}) DIV {capacity} AS fewest"),
    )
    return counts.withColumn("gap", F.col("sequences") - F.col("fewest"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, length, ids, offsets)`` rows.

    ``offsets`` holds the start of each piece and can be used to build attention masks.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
