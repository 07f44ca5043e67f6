"""Near-duplicate detection using banded MinHash LSH, verified on full shingle sets.

Documents with identical shingle sets are first deduplicated to one representative. The LSH buckets
are then processed in two passes that together cover every pair in a bucket:

1. Each member is compared with the bucket's leader (its minimum id). This connects a cluster of
   near-duplicates of any size in linear time.
2. If a bucket still spans several connected components, the members outside its largest component
   are compared with all other members.

Comparisons run in tiles of bounded size, which emit only the edges that merge components.

Pages built from the same template share buckets without being near-duplicates, which would make
the second pass quadratic. Such oversized groups are therefore rebucketed by their rarest shingles,
at least one of which any similar pair must share (prefix filtering; Xiao, Wang, Lin and Yu, 2008).
This introduces no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from linkrank.llm.common.arrays import (
    lengths_to_bounds,
    to_list_array,
    ranges,
    row_numbers,
    row_sums,
)
from linkrank.llm.common.frames import (
    select_texts_with_id,
    join_narrow,
    limit_arrow_batch_size,
)
from linkrank.llm.common.tallies import (
    KeyGroups,
    BlockCounter,
    group_into_blocks,
    request_schema,
)
from linkrank.llm.common.tiles import TILE, tiled
from linkrank.llm.common.words import ROW_BYTES, text_slices
from linkrank.llm.text.signatures import CirculantHasher, MinHashSettings, shingle_sets
from linkrank.operators.islands import weakly_connected
from linkrank.operators.lineage import ScratchTables, materialize
from linkrank.operators.skew import lookup_join

DEFAULTS = MinHashSettings()
TILE_SIDE_BYTES = 2 * 2**20
# A group is oversized if its left side exceeds this fraction of TILE_SIDE_BYTES.
LARGE_BUCKET_FRACTION = 0.5
SKETCHES_SCHEMA = (
    "id long, n_shingles long, weight long, fingerprint binary, buckets array<long>"
)


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantHasher(settings)
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            sets = shingle_sets(docs["text"], settings.shingle_words)
            keys = hasher.band_keys(sets).ravel()
            yield pa.record_batch(
                {
                    "id": docs["id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "weight": np.asarray(pc.binary_length(docs["text"]), np.int64)
                    + ROW_BYTES,
                    "fingerprint": [xxh3_128_digest(shingles) for shingles in sets],
                    "buckets": to_list_array(
                        keys, np.arange(0, len(keys) + 1, settings.bands)
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, SKETCHES_SCHEMA)


class _JaccardVerifier:
    """Exact Jaccard similarity checks between a tile's documents in different components.

    A shingle that occurs in only one component cannot be in a cross-component intersection. It
    counts towards its set's size but is otherwise pruned; the number of remaining shingles is an
    upper bound on the overlap.
    """

    def __init__(
        self, sets: list[np.ndarray], components: np.ndarray, min_percent: int
    ) -> None:
        self._min_percent = min_percent
        self._sizes = np.array([len(shingles) for shingles in sets])
        groups = KeyGroups.of(np.concatenate(sets))
        component_ids = np.repeat(components, self._sizes)
        is_shared = groups.reduce(np.minimum, component_ids) != groups.reduce(
            np.maximum, component_ids
        )
        shingle_ids = groups.spread(np.arange(len(is_shared)))
        self._shared = shingle_ids[is_shared[shingle_ids]]
        self._counts = row_sums(is_shared[shingle_ids], lengths_to_bounds(self._sizes))
        self._bounds = lengths_to_bounds(self._counts)
        self._marked = np.zeros(len(is_shared), bool)

    def _suffices(
        self, overlaps: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[row] + self._sizes[others] - overlaps
        return (overlaps > 0) & (100 * overlaps >= self._min_percent * union_sizes)

    def similar(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the rows in ``others`` whose Jaccard similarity to ``row`` meets the threshold."""
        max_overlaps = np.minimum(self._counts[row], self._counts[others])
        others = others[self._suffices(max_overlaps, row, others)]
        if not len(others):
            return others
        row_shingles = self._shared[self._bounds[row] : self._bounds[row + 1]]
        other_shingles = self._shared[
            ranges(self._bounds[others], self._counts[others])
        ]
        self._marked[row_shingles] = True
        overlaps = row_sums(
            self._marked[other_shingles], lengths_to_bounds(self._counts[others])
        )
        self._marked[row_shingles] = False
        return others[self._suffices(overlaps, row, others)]


def _find_tile_links(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Compare a tile's left and right rows, skipping pairs that are already connected."""
    components = np.asarray(tile["component"])
    is_left = np.asarray(tile["is_left"])
    sets = shingle_sets(tile["text"], settings.shingle_words)
    verifier = _JaccardVerifier(sets, components, settings.min_percent)
    right_rows = np.flatnonzero(~is_left)
    merged = components.copy()
    for row in np.flatnonzero(is_left):
        matches = verifier.similar(row, right_rows[merged[right_rows] != merged[row]])
        if len(matches):
            merged[np.isin(merged, merged[matches])] = merged[row]
    is_changed = merged != components
    sources, first_indices = np.unique(components[is_changed], return_index=True)
    return pa.table({"src": sources, "dst": merged[is_changed][first_indices]})


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``(src, dst)`` edges connecting the components of all similar left and right rows."""
    tiles = tiled(scratch.keep(candidates), TILE_SIDE_BYTES, TILE_SIDE_BYTES, scratch)
    edges = (
        tiles.join(texts, "id")
        .groupBy(*TILE)
        .applyInArrow(
            lambda tile: _find_tile_links(tile, settings), "src long, dst long"
        )
    )
    return scratch.keep(edges)


def _bucket_members(representatives: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``(bucket, id, weight, leader, size)`` for the buckets with two or more members."""
    entries = representatives.select(
        "id", "weight", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    return scratch.keep(
        lookup_join(entries, scratch.keep(buckets.filter("size > 1")), "bucket")
    )


def _build_leader_candidates(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "leader AS group", "id = leader AS is_left", "id", "weight", "id AS component"
    ).distinct()


def _build_unresolved_pairs(members: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Build second-pass comparison groups by merging buckets with the same largest component.

    Every unresolved pair has a member outside that component and a member with ``can_lead`` set.
    The smaller of these two subsets in each bucket is compared with all of the bucket's members.
    """
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"), F.count_if("can_lead").alias("leading"))
        .groupBy("bucket")
        .agg(
            F.expr("min(struct(-size, component)).component AS group"),
            F.expr("sum(size) - max(size) AS outsiders"),
            F.expr("sum(leading) AS leading"),
        )
        .filter("outsiders > 0 AND leading > 0")
    )
    is_left = "if(leading < outsiders, can_lead, component != group)"
    return scratch.keep(
        lookup_join(members, scratch.keep(unresolved_buckets), "bucket")
        .groupBy("group", "id", "weight", "component")
        .agg(
            F.expr(f"if(bool_or({is_left}), array(false, true), array(false)) AS roles")
        )
        .selectExpr("group", "id", "weight", "component", "explode(roles) AS is_left")
    )


def _find_rare_shingles(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``(bucket, id, can_lead)`` for each text's prefix shingles shared with another text.

    Shingles are sorted in one global order, rarest first, so the intersection of two sets lies in
    the suffix starting at their first common shingle. For a similar pair, that suffix covers at
    least ``min_percent`` of each set. A stricter bound applies to the smaller set, and ``can_lead``
    flags the shingles that satisfy it.
    """
    blocks, buckets = group_into_blocks(
        texts.withColumnRenamed("id", "doc_id"), TILE_SIDE_BYTES
    )
    min_percent = settings.min_percent

    def count_shingles(block: pa.Table) -> pa.Table:
        counter = BlockCounter(
            np.concatenate(shingle_sets(block["text"], settings.shingle_words)), buckets
        )
        return counter.questions(
            block["block"][0].as_py(), holders=counter.groups.sizes
        )

    def select_prefix_shingles(block: pa.Table, totals: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"], settings.shingle_words)
        shingles = np.concatenate(sets)
        bounds = lengths_to_bounds([len(shingle_set) for shingle_set in sets])
        doc_freqs = BlockCounter(shingles, buckets).read(totals, "holders")
        rows = row_numbers(bounds)
        order = np.lexsort((shingles, doc_freqs, rows))
        sizes = np.diff(bounds)[rows]
        suffix_lengths = bounds[rows + 1] - np.arange(len(rows))
        is_shared_prefix = (100 * suffix_lengths >= min_percent * sizes) & (
            doc_freqs[order] > 1
        )
        return pa.table(
            {
                "bucket": shingles[order].view(np.int64),
                "id": np.asarray(block["doc_id"])[rows],
                "can_lead": (100 + min_percent) * suffix_lengths
                >= 2 * min_percent * sizes,
            }
        ).filter(is_shared_prefix)

    shingle_totals = buckets.answer(
        blocks.applyInArrow(count_shingles, request_schema("holders")), holders=np.add
    )
    with_totals = blocks.cogroup(buckets.by_block(shingle_totals))
    return with_totals.applyInArrow(
        select_prefix_shingles, "bucket long, id long, can_lead boolean"
    )


def _build_second_pass_candidates(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the left and right candidate rows for pairs that the first pass left unresolved."""
    non_leaders = (
        members.filter("size > 2 AND id != leader")
        .join(components, "id", "left")
        .selectExpr(
            "bucket",
            "id",
            "weight",
            "coalesce(component, id) component",
            "true can_lead",
        )
    )
    candidates = _build_unresolved_pairs(scratch.keep(non_leaders), scratch)
    left_sizes = (
        candidates.filter("is_left")
        .groupBy("group")
        .agg(F.sum("weight").alias("left_weight"))
    )
    large_groups = left_sizes.filter(
        F.col("left_weight") > LARGE_BUCKET_FRACTION * TILE_SIDE_BYTES
    )
    large_groups, metrics = scratch.keep_measured(
        large_groups, F.count("*").alias("crowds")
    )
    if not metrics["crowds"]:
        return candidates
    large_group_members = lookup_join(
        candidates, large_groups, "group", "semi"
    ).groupBy("id", "component")
    docs_to_rebucket = scratch.keep(
        large_group_members.agg(F.max("weight").alias("weight"))
    )
    rare_shingles = _find_rare_shingles(
        join_narrow(texts, docs_to_rebucket.select("id"), "id", "semi"), settings
    )
    rebucketed = _build_unresolved_pairs(
        scratch.keep(rare_shingles.join(docs_to_rebucket, "id")), scratch
    )
    return lookup_join(candidates, large_groups, "group", "anti").unionByName(
        rebucketed
    )


def near_duplicates(docs: DataFrame, settings: MinHashSettings = DEFAULTS) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Every edge is verified on the complete shingle sets of the full texts, and the threshold is
    inclusive. A text that is null or has no words has an empty set and matches nothing. Rows with a
    null ``doc_id`` are dropped. Rows with the same ``doc_id`` form one document with the edges of
    all its texts. Other columns are ignored, and empty input produces empty output.

    Returns:
        One ``(doc_id, n_shingles, component_id, kept, n_rows)`` row per document, with the size of
        its largest shingle set, the minimum id in its cluster, whether it has that id, and its
        input row count.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_texts_with_id(docs).withColumnRenamed("doc_id", "id")
    with ScratchTables() as scratch:
        sketches = scratch.keep(_compute_sketches(texts, settings))
        representatives = scratch.keep(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                *map(
                    F.expr,
                    ["min(id) id", "max(weight) weight", "first(buckets) buckets"],
                )
            )
        )
        representative_ids = representatives.selectExpr("fingerprint", "id AS original")
        rows = lookup_join(
            sketches.drop("buckets"), representative_ids, "fingerprint", "left"
        )
        agg_exprs = [
            "max(n_shingles) n_shingles",
            "count(*) n_rows",
            "min(original) first",
        ]
        doc_stats, metrics = scratch.keep_measured(
            rows.groupBy("id").agg(*map(F.expr, agg_exprs)),
            F.max("n_rows").alias("most_rows"),
        )

        members = _bucket_members(representatives, scratch)
        candidate_ids = scratch.keep(members.select("id").distinct())
        texts = scratch.keep(join_narrow(texts, candidate_ids, "id", "semi"))
        edges = _verify_candidates(
            _build_leader_candidates(members), texts, settings, scratch
        )
        # Exact duplicates inherit their representative's component. Extra edges between
        # representatives are needed only when one id has several texts.
        if metrics["most_rows"] not in (None, 1):
            same_id_rows = lookup_join(
                rows.select("id", "original"), doc_stats.filter("n_rows > 1"), "id"
            )
            same_id_edges = (
                same_id_rows.select("original", "first")
                .filter("original != first")
                .distinct()
            )
            edges = edges.union(scratch.keep(same_id_edges))
        components = weakly_connected(edges)
        candidates = _build_second_pass_candidates(
            members, components, texts, settings, scratch
        )
        second_pass_edges = _verify_candidates(candidates, texts, settings, scratch)
        if not second_pass_edges.isEmpty():
            components = weakly_connected(edges.union(second_pass_edges))

        return materialize(
            lookup_join(
                doc_stats, components.withColumnRenamed("id", "first"), "first", "left"
            ).selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(component, first, id) AS component_id",
                "coalesce(component, first, id) = id AS kept",
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULTS
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id`` in each cluster, preserving all columns.

    Ties are broken by the minimum ``text``. Rows with a null ``doc_id`` are always kept.
    """
    clusters = near_duplicates(docs, settings)
    duplicate_ids = clusters.filter("NOT kept OR n_rows > 1").select("doc_id")
    deduplicated = join_narrow(docs, duplicate_ids, "doc_id", "anti")
    multi_row_ids = clusters.filter("kept AND n_rows > 1").select("doc_id")
    if not multi_row_ids.isEmpty():
        min_text_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
        selected_rows = (
            join_narrow(docs, multi_row_ids, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(min_text_row)
        )
        deduplicated = deduplicated.unionByName(selected_rows.select("row.*"))
    return deduplicated.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )
