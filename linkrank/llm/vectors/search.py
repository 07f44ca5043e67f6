"""Exact top-k search by integer inner product, using MaxScore (Turtle and Flood, 1995).

Each vector dimension is a term. A term's posting list holds every candidate's value in that
dimension, and the min and max over a short range of the list bound the term's score contribution
in that range. Once a query has k candidates it has a score threshold, which rises as better ones
are found. The terms with the smallest bounds, which together cannot exceed the threshold, are
*non-essential*. Only the essential lists are traversed. The others are probed in descending order
of bound, and only for candidates that can still enter the top k.

The corpus is split into shards and the queries into blocks. Each task indexes one shard and
searches it for one block. Shards are searched in waves of increasing size, each starting from the
thresholds of earlier waves. Results are merged by a top-k that Spark starts before the shuffle.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.common.tiles import group_by_tile, split_tile, tiled
from linkrank.llm.vectors.matrices import as_matrix, is_finite, deduplicate_by_id
from linkrank.operators.lineage import ScratchTables, materialize

RANGE_ROWS = 256
QUERY_BATCH_SIZE = 1024
# Maximum sum of the non-essential bounds, in quarters of the threshold. Any value gives exact
# results, but at four, half of the candidates in dense lists would survive pruning and need probing.
NON_ESSENTIAL_QUARTERS = 3
TILE_SIDE_BYTES = 16 * 2**20
MIN_SHARD_ROWS = 4096
WAVE_GROWTH_FACTOR = 32
HITS_SCHEMA = "query_id long, vec_id long, size int, digits binary, score long"

# Hits for a batch of queries, as parallel arrays: query row index, candidate id and score.
SearchHits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Postings:
    """The posting lists of a range of candidates. Embeddings are dense, so zeros are stored too.

    Attributes:
        scored: number of postings scored so far, across all queries.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.scored = ids, 0
        self.lists = np.ascontiguousarray(vectors.T)
        self.highest = self.lists.max(axis=1, initial=0)
        self.lowest = self.lists.min(axis=1, initial=0)

    def above(self, queries: np.ndarray, thresholds: np.ndarray) -> SearchHits:
        """Return the candidates scoring above each query's threshold, pruning by upper bound."""
        bounds = np.maximum(queries * self.highest, queries * self.lowest)
        active_queries = np.flatnonzero(bounds.sum(axis=1) > thresholds)
        weights = queries[active_queries]
        bounds = bounds[active_queries]
        thresholds = thresholds[active_queries]
        term_order = np.argsort(bounds, axis=1)
        # prefix_bounds[q, n] is the sum of the n smallest term bounds of query q.
        prefix_bounds = np.insert(
            np.take_along_axis(bounds, term_order, axis=1), 0, 0, 1
        ).cumsum(axis=1)
        is_non_essential = (
            4 * prefix_bounds[:, 1:] <= NON_ESSENTIAL_QUARTERS * thresholds[:, None]
        )
        is_essential = np.empty_like(is_non_essential)
        np.put_along_axis(is_essential, term_order, ~is_non_essential, axis=1)

        traversed = is_essential.any(axis=0)
        remaining_terms = is_non_essential.sum(axis=1)
        partial_scores = (weights * is_essential)[:, traversed] @ self.lists[traversed]
        self.scored += is_essential.sum() * len(self.ids)
        max_scores = partial_scores + np.take_along_axis(
            prefix_bounds, remaining_terms[:, None], axis=1
        )
        query_idx, candidate_idx = np.nonzero(max_scores > thresholds[:, None])
        scores = partial_scores[query_idx, candidate_idx]
        remaining_terms = remaining_terms[query_idx]
        pending = np.flatnonzero(remaining_terms)
        while len(pending):
            probe_queries = query_idx[pending]
            term_pos = remaining_terms[pending] - 1
            term = term_order[probe_queries, term_pos]
            new_scores = (
                scores[pending]
                + weights[probe_queries, term]
                * self.lists[term, candidate_idx[pending]]
            )
            scores[pending], remaining_terms[pending] = new_scores, term_pos
            self.scored += len(pending)
            pending = pending[
                (term_pos > 0)
                & (
                    new_scores + prefix_bounds[probe_queries, term_pos]
                    > thresholds[probe_queries]
                )
            ]
        is_hit = (remaining_terms == 0) & (scores > thresholds[query_idx])
        return (
            active_queries[query_idx[is_hit]],
            self.ids[candidate_idx[is_hit]],
            scores[is_hit],
        )


class Shard:
    """An index of candidates in id order. Early ranges are short, as thresholds rise fast at first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.k, self.ranges, start = k, [], 0
        while start < len(ids):
            end = start + min(max(start, k), RANGE_ROWS)
            self.ranges.append(Postings(ids[start:end], vectors[start:end]))
            start = end

    def search(self, queries: np.ndarray, initial_thresholds: np.ndarray) -> SearchHits:
        """Return each query's top k hits above its initial threshold. Earlier candidates win ties."""
        top_hits = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.dtype),
        )
        thresholds = initial_thresholds.copy()
        for postings in self.ranges:
            query_idx, ids, scores = map(
                np.concatenate, zip(top_hits, postings.above(queries, thresholds))
            )
            order = np.argsort(-scores, kind="stable")
            order = order[np.argsort(query_idx[order], kind="stable")]
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            kth_idx = order[rank == self.k - 1]
            top_idx = order[rank < self.k]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            top_hits = query_idx[top_idx], ids[top_idx], scores[top_idx]
        return top_hits


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that represents every score, bound and their difference exactly."""
    with np.errstate(over="ignore"):
        max_l1_norm = np.abs(queries, dtype=float).sum(axis=1).max(initial=1)
        max_magnitude = 2 * max_l1_norm * np.abs(candidates, dtype=float).max(initial=1)
    return (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else object
    )


def _cast_vectors(vectors: np.ndarray, kind: type) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(vectors) if kind is object else vectors.astype(kind)


def _split_by_magnitude(vectors: np.ndarray) -> list[np.ndarray]:
    """Return row masks by magnitude, so only pairs with a large vector need slow Python integers."""
    limit = math.sqrt(2**52 / max(vectors.shape[1], 1))
    is_large = np.abs(vectors, dtype=float).max(axis=1, initial=0) >= limit
    return [~is_large, is_large] if is_large.any() else [~is_large]


def _encode_sortable_scores(scores: np.ndarray) -> dict[str, pa.Array]:
    """Encode scores as ``(size, digits, score)`` columns that preserve their exact sort order.

    A score that fits in a long has size 0 and null digits. On overflow, ``score`` is null,
    ``digits`` holds its two's complement bytes, and ``size`` is the byte count with the score's sign.
    """
    overflows = (scores < -(2**63)) | (scores >= 2**63)
    sizes = np.zeros(len(scores), np.int32)
    digits = [None] * len(scores)
    for row in np.flatnonzero(overflows):
        size = scores[row].bit_length() // 8 + 1
        sizes[row] = size if scores[row] > 0 else -size
        digits[row] = scores[row].to_bytes(size, "big", signed=True)
    return {
        "size": pa.array(sizes),
        "digits": pa.array(digits, pa.binary()),
        "score": pa.array(
            np.where(overflows, 0, scores).astype(np.int64), mask=overflows
        ),
    }


def _search_shard(
    query_table: pa.Table, queries: np.ndarray, shard: Shard, kind: type
) -> Iterator[pa.Table]:
    query_ids = np.asarray(query_table["id"])
    # Subtract 1 to keep ties with an earlier wave's k-th score, which may win the tie-break on id.
    thresholds = [
        -math.inf if kth_score is None else kth_score - 1
        for kth_score in query_table["kth"].to_pylist()
    ]
    for start in range(0, max(len(queries), 1), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        weights = _cast_vectors(queries[batch], kind)
        query_idx, ids, scores = shard.search(
            weights, np.array(thresholds[batch], kind)
        )
        yield pa.table(
            {"query_id": query_ids[batch][query_idx], "vec_id": ids}
            | _encode_sortable_scores(scores)
        )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    left, right = split_tile(tile.sort_by("id"))
    queries = as_matrix(left["query"])
    candidates = as_matrix(right["candidate"])
    # Dimensions missing from either side contribute nothing to the score.
    num_dims = min(queries.shape[1], candidates.shape[1])
    queries = queries[:, :num_dims]
    candidates = candidates[:, :num_dims]
    hits = []
    for query_mask, candidate_mask in product(
        _split_by_magnitude(queries), _split_by_magnitude(candidates)
    ):
        kind = _select_exact_dtype(queries[query_mask], candidates[candidate_mask])
        shard = Shard(
            np.asarray(right["id"])[candidate_mask],
            _cast_vectors(candidates[candidate_mask], kind),
            k,
        )
        hits += _search_shard(
            left.select(["id", "kth"]).filter(query_mask),
            queries[query_mask],
            shard,
            kind,
        )
    return pa.concat_tables(hits)


def _floor(x: Column) -> Column:
    """Round down and return a double. Spark's built-in floor clamps to the range of a long."""
    return (
        F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double"))
        .when(F.abs(x) < math.inf, x)
        .otherwise(F.raise_error("a scaled component does not fit a double"))
    )


def quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``(vec_id, embedding)`` with each component x mapped to ``floor(scale * x)`` as a double.

    Vectors that are null or contain a null or non-finite component are dropped. The job fails if
    ``scale * x`` overflows a double.
    """
    quantised = F.transform("embedding", lambda x: _floor(x.cast("double") * scale))
    valid_vectors = vectors.filter(is_finite(F.col("embedding")))
    return valid_vectors.select("vec_id", quantised.alias("embedding"))


def _tag_side(vectors: DataFrame, is_left: bool) -> DataFrame:
    """Tag vectors as queries or candidates, in separate columns to avoid lossy long/double casts."""
    is_floating = vectors.select("embedding").dtypes[0][1] in (
        "array<float>",
        "array<double>",
    )
    element_type = "double" if is_floating else "long"
    column_name = "query" if is_left else "candidate"
    valid_vectors = vectors.filter(is_finite(F.col("embedding").cast("array<double>")))
    return deduplicate_by_id(valid_vectors, "embedding").selectExpr(
        "0 AS group",
        f"{is_left} AS is_left",
        "id",
        "1 AS weight",
        f"cast(embedding AS array<{element_type}>) AS {column_name}",
    )


def _with_thresholds(
    queries: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    """Add a ``kth`` column with each query's k-th best score so far, or null."""
    if top_hits is None:
        return queries.selectExpr("*", "bigint(NULL) AS kth")
    kth_scores = top_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS kth"
    )
    return queries.join(kth_scores, "id", "left")


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_rows: int | None = None,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top matches per query.

    Both DataFrames need ``vec_id`` and an integer-valued ``embedding``; other columns are ignored.
    Ties go to the smaller id. Missing components count as 0, so an empty vector scores 0. A pair
    whose inner product overflows a long gets its exact rank and a null ``score``. Rows with a null
    id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id.
    If either input is empty, so is the result.

    Args:
        skip_own_id: exclude the corpus row with the same id as the query.
        block_rows, shard_rows: approximate number of queries and candidates per task. Defaults to
            ``TILE_SIDE_BYTES`` of each, or less if that would leave cores idle.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    score_order = map(F.desc, ["size", "digits", "score"])
    rank_window = Window.partitionBy("query_id").orderBy(*score_order, "vec_id")
    rank = F.row_number().over(rank_window)
    with ScratchTables() as scratch:
        tagged_queries = scratch.keep(_tag_side(queries, True))
        candidates, metrics = scratch.keep_measured(
            _tag_side(corpus, False),
            F.expr("count(*) rows"),
            F.expr("avg(size(candidate)) width"),
        )
        rows_per_side = math.ceil(TILE_SIDE_BYTES / 8 / (metrics["width"] or 1))
        rows_per_core = (
            metrics["rows"] / corpus.sparkSession.sparkContext.defaultParallelism
        )
        shard_rows = shard_rows or min(
            rows_per_side, max(math.ceil(rows_per_core), MIN_SHARD_ROWS)
        )
        shard_count = max(math.ceil(metrics["rows"] / shard_rows), 1)
        shard_id = F.pmod(F.xxhash64(F.lit("wave"), "id"), shard_count)

        top_hits, shards_searched = None, 0
        while shards_searched < shard_count:
            wave_candidates = candidates.filter(
                shard_id.between(shards_searched, shards_searched * WAVE_GROWTH_FACTOR)
            )
            combined = _with_thresholds(tagged_queries, top_hits, k).unionByName(
                wave_candidates, allowMissingColumns=True
            )
            tiles = group_by_tile(
                tiled(combined, block_rows or rows_per_side, shard_rows, scratch)
            )
            hits = tiles.applyInArrow(
                lambda tile: _search_tile(tile, k + skip_own_id), HITS_SCHEMA
            )
            if skip_own_id:
                hits = hits.filter("vec_id != query_id")
            if top_hits is not None:
                hits = hits.union(top_hits.drop("rank"))
            top_hits = scratch.keep(
                hits.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
            shards_searched = shards_searched * WAVE_GROWTH_FACTOR + 1
        return materialize(top_hits.select("query_id", "rank", "vec_id", "score"))
