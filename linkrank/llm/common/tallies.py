"""Corpus-wide aggregation for high-cardinality keys, roughly one per word in the corpus.

One row per key would be several times larger than the text. Instead, each block of documents
pre-aggregates its keys and sends them as packed requests, one row per hash bucket. Each bucket's
task aggregates the values by key and responds in request order, so responses can omit the keys.

A bucket serves one *cohort* (a bounded group of blocks). With multiple cohorts this becomes a tree
aggregation: each bucket acts as a block and sends its partial aggregates to a parent level of
buckets. Even a hot key present in every document therefore reaches a task at most
``COHORT_BLOCKS`` times, and each row holds many keys regardless of corpus size.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero, total
from linkrank.llm.common.arrays import lengths_to_bounds, mix64, is_run_start
from linkrank.llm.common.frames import compute_partition_count
from linkrank.llm.common.packed import (
    decode_hashes,
    decode_varints,
    encode_hashes,
    encode_varints,
)
from linkrank.llm.common.words import ROW_BYTES
from linkrank.operators.layout import MAX_TASKS

BLOCKS_PER_BUCKET = 2
COHORT_BLOCKS = 4096

# Builds responses from a bucket's request rows, their key offsets and the totals for each key.
ResponseBuilder = Callable[[pa.Table, np.ndarray, Mapping[str, np.ndarray]], pa.Table]


@dataclass(frozen=True)
class KeyGroups:
    """A sort-based grouping of keys.

    Attributes:
        distinct: the distinct keys in ascending order.
        order: the indices that sort the input keys.
        starts: the start offset of each distinct key in ``order``.
    """

    distinct: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyGroups":
        """Group 64-bit keys."""
        order = np.argsort(keys)
        sorted_keys = keys[order]
        starts = np.flatnonzero(is_run_start(sorted_keys))
        return cls(sorted_keys[starts], order, starts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of occurrences of each distinct key."""
        return np.diff(self.starts, append=len(self.order))

    def reduce(self, combiner: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce values by key, returning one result per distinct key."""
        return combiner.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key to one per input key, in input order."""
        expanded = np.empty(len(self.order), values.dtype)
        expanded[self.order] = np.repeat(values, self.sizes)
        return expanded


def _group_round_robin(rows: DataFrame, number: Column, count: int) -> GroupedData:
    """Group rows by a number below ``count``, using one task per group up to ``MAX_TASKS``."""
    num_tasks = min(count, MAX_TASKS)
    assigned = rows.withColumns(
        {"task": (number % num_tasks).cast("int"), "number": number}
    )
    return assigned.repartitionById(num_tasks, "task").groupBy("task", "number")


def packed_schema(*columns: str) -> str:
    """Return the schema of rows exchanged by blocks and buckets, with the given binary columns."""
    return "block long, bucket long" + "".join(f", {name} binary" for name in columns)


def request_schema(*columns: str) -> str:
    """Return the output schema of ``BlockCounter.questions`` for the given value columns."""
    return packed_schema("keys", *columns)


def _build_totals_response(
    rows: pa.Table, bounds: np.ndarray, totals: Mapping[str, np.ndarray]
) -> pa.Table:
    packed = {name: encode_varints(values, bounds) for name, values in totals.items()}
    return pa.table({"block": rows["block"], "bucket": rows["bucket"], **packed})


@dataclass(frozen=True)
class BucketAggregator:
    """The reduce side of the exchange, which aggregates requests per bucket.

    Attributes:
        count: the number of buckets each block partitions its keys into.
        key_bytes: the number of bytes sent per key. Values below 8 require well-mixed hashes. The
            full key selects the bucket, so truncated keys only need to be unique within a bucket.
        lanes: the number of lower-level buckets sharing this level, each with its own key space.
    """

    block_count: int
    count: int
    key_bytes: int
    lanes: int = 1

    @property
    def cohorts(self) -> int:
        """The number of cohorts the blocks are split into."""
        return math.ceil(self.block_count / COHORT_BLOCKS)

    def by_block(self, rows: DataFrame) -> GroupedData:
        """Group texts or responses by ``block`` so they can be cogrouped."""
        return _group_round_robin(rows, F.col("block"), self.block_count)

    def by_bucket(self, rows: DataFrame, bucket: str = "bucket") -> GroupedData:
        """Group rows by the SQL expression ``bucket`` and by the cohort of their ``block``."""
        number = F.expr(f"({bucket}) * {self.cohorts} + block % {self.cohorts}")
        return _group_round_robin(rows, number, self.lanes * self.count * self.cohorts)

    def answer(self, requests: DataFrame, **combiners: np.ufunc) -> DataFrame:
        """Return ``(block, bucket)`` and the given columns, aggregated by key across all blocks."""
        return self.respond(
            requests, combiners, _build_totals_response, packed_schema(*combiners)
        )

    def respond(
        self,
        requests: DataFrame,
        combiners: Mapping[str, np.ufunc],
        builder: ResponseBuilder,
        schema: str,
    ) -> DataFrame:
        """Aggregate the given columns by key across all blocks and respond using ``builder``."""
        cohorts = self.cohorts
        lanes = self.lanes * self.count
        parent = BucketAggregator(
            cohorts, min(cohorts, COHORT_BLOCKS), self.key_bytes, lanes
        )

        def build_responses(
            rows: pa.Table, totals: Mapping[str, np.ndarray]
        ) -> pa.Table:
            key_counts = np.asarray(pc.binary_length(rows["keys"])) // self.key_bytes
            return builder(rows, lengths_to_bounds(key_counts), totals)

        def reduce_by_key(rows: pa.Table, groups: KeyGroups) -> dict[str, np.ndarray]:
            return {
                n: groups.reduce(op, decode_varints(rows[n]))
                for n, op in combiners.items()
            }

        def aggregate_bucket(rows: pa.Table) -> pa.Table:
            groups = KeyGroups.of(decode_hashes(rows["keys"], self.key_bytes))
            return build_responses(
                rows,
                {n: groups.spread(v) for n, v in reduce_by_key(rows, groups).items()},
            )

        def build_parent_requests(rows: pa.Table) -> pa.Table:
            counter = BlockCounter(decode_hashes(rows["keys"], self.key_bytes), parent)
            block, lane = (rows[name][0].as_py() for name in ("block", "bucket"))
            partials = counter.questions(
                block % cohorts, **reduce_by_key(rows, counter.groups)
            )
            return partials.set_column(
                1, "bucket", pc.add(partials["bucket"], lane * parent.count)
            )

        def forward_parent_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            counter = BlockCounter(decode_hashes(rows["keys"], self.key_bytes), parent)
            return build_responses(
                rows, {name: counter.read(responses, name) for name in combiners}
            )

        buckets = self.by_bucket(requests)
        if cohorts == 1:
            return buckets.applyInArrow(aggregate_bucket, schema)
        parent_requests = buckets.applyInArrow(
            build_parent_requests, request_schema(*combiners)
        )
        responses = self.by_bucket(
            parent.answer(parent_requests, **combiners), f"bucket DIV {parent.count}"
        )
        return buckets.cogroup(responses).applyInArrow(forward_parent_responses, schema)


def group_into_blocks(
    texts: DataFrame, block_bytes: int, key_bytes: int = 8
) -> tuple[GroupedData, BucketAggregator]:
    """Group ``(doc_id, text)`` into blocks of about ``block_bytes``, with a matching aggregator.

    ``block`` is assigned by hashing the id, so a retried task sees the same documents. Spark
    shuffles the texts only once, no matter how many steps of a query read the blocks.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(
        total(coalesce_zero(F.octet_length("text")) + ROW_BYTES)
    ).first()[0]
    block_count = compute_partition_count(spark, total_bytes, block_bytes)
    cohorts = math.ceil(block_count / COHORT_BLOCKS)
    buckets = BucketAggregator(
        block_count,
        count=compute_partition_count(spark, block_count, cohorts * BLOCKS_PER_BUCKET),
        # Parent levels merge keys from all cohorts, so widen truncated keys to avoid collisions.
        key_bytes=min(key_bytes + math.ceil(math.log(cohorts, 256)), 8),
    )
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), block_count))
    return buckets.by_block(blocks), buckets


class BucketedKeys:
    """A block's keys, hash-partitioned into one row per bucket. Each row preserves input order.

    Attributes:
        order: the indices that sort the keys by bucket.
        bounds: the row offsets into ``order``.
    """

    def __init__(self, keys: np.ndarray, buckets: BucketAggregator) -> None:
        # Seed the hash with the block count, which differs per level, to redistribute the keys.
        bucket_ids = mix64(keys + np.uint64(buckets.block_count)) % np.uint64(
            buckets.count
        )
        self.order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets.count)), kind="stable"
        )
        bucket_sizes = np.bincount(bucket_ids.view(np.int64))
        self._buckets = np.flatnonzero(bucket_sizes)
        self.bounds = lengths_to_bounds(bucket_sizes[self._buckets])
        self._keys = keys
        self._key_bytes = buckets.key_bytes

    def rows(self, block: int, **columns: pa.Array) -> pa.Table:
        """Build rows matching ``request_schema`` from already packed columns."""
        keys = encode_hashes(self._keys[self.order], self.bounds, self._key_bytes)
        block_ids = np.full(len(self._buckets), block)
        return pa.table(
            {"block": block_ids, "bucket": self._buckets, "keys": keys, **columns}
        )


class BlockCounter:
    """The map side of the exchange. Rebuild it from the same keys to decode a block's responses."""

    def __init__(self, keys: np.ndarray, buckets: BucketAggregator) -> None:
        self.groups = KeyGroups.of(keys)
        self._parcels = BucketedKeys(self.groups.distinct, buckets)

    def questions(self, block: int, **columns: np.ndarray) -> pa.Table:
        """Build one request row per bucket from columns holding one value per distinct key."""
        bucketed = self._parcels
        packed = {
            name: encode_varints(v[bucketed.order], bucketed.bounds)
            for name, v in columns.items()
        }
        return bucketed.rows(block, **packed)

    def read(self, responses: pa.Table, column: str) -> np.ndarray:
        """Decode a response column into one value per input key, in input order."""
        values = np.empty(len(self.groups.distinct), np.int64)
        sorted_responses = responses.select(["bucket", column]).sort_by("bucket")
        values[self._parcels.order] = decode_varints(sorted_responses[column])
        return self.groups.spread(values)
