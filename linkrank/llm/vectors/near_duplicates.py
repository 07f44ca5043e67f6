"""Near-duplicate detection for embeddings with a product-quantised inverted index (IVF-PQ).

Exact duplicates are indexed once. Each vector is sent as a query to the inverted lists it probes,
where lookup tables give its distance to every member's PQ code. A member is pruned only if that
distance minus its quantisation error exceeds the threshold, so a link can only be missed by not
probing its list. Candidates are reranked by exact cosine similarity.

The probe radius is calibrated on a sample and then audited: additional rows are compared with all
rows by brute force, and the radius is increased until it meets the target recall on their links.

For any two lists, only vectors in the lower-numbered one probe the other, so each pair is compared
at most once. Tiles can then return link counts and a spanning forest instead of the pairs.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero, total
from linkrank.llm.common.arrays import lengths_to_bounds, to_list_array
from linkrank.llm.common.frames import bounded_sample
from linkrank.llm.common.tiles import group_by_tile, split_tile, tiled
from linkrank.llm.vectors.matrices import (
    Directions,
    is_finite,
    deduplicate_by_id,
    unit_rows,
)
from linkrank.llm.vectors.quantiser import (
    BATCH_ROWS,
    IndexSettings,
    Quantiser,
    fit_quantiser,
    link_radius,
)
from linkrank.operators.islands import weakly_connected
from linkrank.operators.lineage import ScratchTables, materialize
from linkrank.operators.skew import lookup_join

logger = logging.getLogger(__name__)

DEFAULTS = IndexSettings()
# This percentile of vector sizes sets the index dimension. Longer vectors are truncated in the
# index, which can only underestimate distances. Reranking uses the full vectors.
WIDTH_PERCENTILE = 0.99
REACH_STEPS = 256
TILE_SIDE_ROWS = 1024
# Upper bound on the rounding error of single-precision distance tables.
ROUNDING_TOLERANCE = 5e-3
INDEX_SCHEMA = "id long, home long, codes binary, error double, probes array<long>"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null label and a finite, non-zero vector; no others can be linked."""
    vector = F.col("embedding")
    is_valid_vector = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    return vectors.filter(F.col("label").isNotNull() & is_valid_vector)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.Table.from_batches([batch]).to_batches(BATCH_ROWS)


def _estimate_dimension(vectors: DataFrame) -> int:
    return (
        vectors.agg(F.approx_percentile(F.size("embedding"), WIDTH_PERCENTILE)).first()[
            0
        ]
        or 1
    )


def _audited(
    quantiser: Quantiser,
    audit_sample: pa.Table,
    vectors: DataFrame,
    min_cosine: float,
    recall: float,
) -> Quantiser:
    """Find the audit sample's true links and increase the probe radius to meet ``recall``."""
    step = link_radius(min_cosine) / REACH_STEPS
    audit_vectors = Directions.of(audit_sample["embedding"], quantiser.width)
    audit_ids, audit_labels = (
        np.asarray(audit_sample[name])[:, None] for name in ("id", "label")
    )

    def count_links_by_radius(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            batch_vectors = Directions.of(batch["embedding"], quantiser.width)
            linked = (audit_vectors.cosines(batch_vectors) >= min_cosine) & (
                audit_ids != np.asarray(batch["id"])
            )
            linked &= audit_labels == np.asarray(batch["label"])
            audit_mask = linked.any(axis=1)
            batch_mask = linked.any(axis=0)
            required_radii = quantiser.needed_reaches(
                audit_vectors.heads[audit_mask], batch_vectors.heads[batch_mask]
            )
            histogram = np.unique(
                np.ceil(required_radii[linked[np.ix_(audit_mask, batch_mask)]] / step),
                return_counts=True,
            )
            yield pa.record_batch({"reach": histogram[0] * step, "links": histogram[1]})

    partial_counts = vectors.mapInArrow(
        count_links_by_radius, "reach double, links long"
    )
    if not (histogram := partial_counts.groupBy("reach").sum("links").collect()):
        return quantiser
    radii, link_counts = np.array(histogram).T
    radius = max(
        quantiser.reach,
        np.quantile(radii, recall, weights=link_counts, method="inverted_cdf"),
    )
    logger.info(
        "probes reach %d of %d audited links",
        link_counts[radii <= radius].sum(),
        link_counts.sum(),
    )
    return replace(quantiser, reach=float(radius))


def _fit_quantiser(
    unique_vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> Quantiser:
    """Fit an index with up to sqrt(n) lists, where n is the largest label's vector count."""
    max_label_count = (
        unique_vectors.groupBy("label")
        .count()
        .agg(coalesce_zero(F.max("count")))
        .first()[0]
    )
    dim = (
        math.ceil(_estimate_dimension(unique_vectors) / settings.subspaces)
        * settings.subspaces
    )
    if not max_label_count:
        return fit_quantiser(unit_rows(np.ones((1, dim))), 1, min_cosine, settings)
    vectors = unique_vectors.select(
        "id", F.xxhash64("label").alias("label"), "embedding"
    )
    eligible = vectors.filter(F.size("embedding") <= dim)
    sample = bounded_sample(
        eligible, "id", settings.sample_rows + settings.audit_rows
    ).toArrow()
    train_vectors = Directions.of(
        sample["embedding"][: settings.sample_rows], dim
    ).heads
    quantiser = fit_quantiser(
        train_vectors, math.isqrt(max_label_count), min_cosine, settings
    )
    return _audited(
        quantiser, sample[-settings.audit_rows :], vectors, min_cosine, settings.recall
    )


def _index_vectors(unique_vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            vectors = Directions.of(batch["embedding"], quantiser.width).heads
            list_ids = quantiser.homes(vectors)
            codes, errors = quantiser.encode(vectors, list_ids)
            probe_mask = (
                quantiser.border_distances(vectors, list_ids) <= quantiser.reach
            )
            probe_mask &= np.arange(probe_mask.shape[1]) >= list_ids[:, None]
            probes = to_list_array(
                probe_mask.nonzero()[1], lengths_to_bounds(probe_mask.sum(axis=1))
            )
            columns = [
                batch["id"],
                list_ids,
                [row.tobytes() for row in codes],
                errors,
                probes,
            ]
            yield pa.record_batch(columns, ["id", "home", "codes", "error", "probes"])

    return unique_vectors.join(
        unique_vectors.select("id", "embedding").mapInArrow(
            index_batches, INDEX_SCHEMA
        ),
        "id",
    )


def _local_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return, for each row of a tile, the id of the first row in its connected component."""
    roots = np.arange(len(ids))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return ids[roots]


def _find_tile_links(
    tile: pa.Table, quantiser: Quantiser, min_cosine: float
) -> pa.Table:
    """Return ``(id, links, root)`` for each vector with at least one link in the tile."""
    members, queries = split_tile(tile)
    list_id = tile["group"][0]["list"].as_py()
    member_vectors, query_vectors = (
        Directions.of(side["embedding"], quantiser.width) for side in (members, queries)
    )
    codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8)
    codes = codes.reshape(len(members), len(quantiser.codebooks))
    max_distances = (
        link_radius(min_cosine) + np.asarray(members["error"]) + ROUNDING_TOLERANCE
    )
    linked = (
        quantiser.coded_distances(query_vectors.heads, list_id, codes)
        <= max_distances[:, None]
    )
    member_ids = np.asarray(members["id"])
    query_ids = np.asarray(queries["id"])
    linked &= (np.asarray(queries["home"]) != list_id) | (
        query_ids < member_ids[:, None]
    )

    rows = np.flatnonzero(linked.any(axis=1))
    columns = np.flatnonzero(linked.any(axis=0))
    cosines = member_vectors.take(rows).cosines(query_vectors.take(columns))
    linked[np.ix_(rows, columns)] &= cosines >= min_cosine

    rows, columns = linked.nonzero()
    columns += len(members)
    ids = np.concatenate([member_ids, query_ids])
    copy_counts = np.concatenate([members["copies"], queries["copies"]])
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, rows, copy_counts[columns])
    np.add.at(link_counts, columns, copy_counts[rows])
    result = pa.table(
        {
            "id": ids,
            "links": link_counts,
            "root": _local_component_roots(ids, rows, columns),
        }
    )
    return result.filter(link_counts > 0)


def _find_similarity_links(
    unique_vectors: DataFrame,
    min_cosine: float,
    settings: IndexSettings,
    scratch: ScratchTables,
) -> DataFrame:
    quantiser = _fit_quantiser(unique_vectors, min_cosine, settings)
    indexed = scratch.keep(_index_vectors(unique_vectors, quantiser))
    shared_cols = ("id", "1 AS weight", "home", "copies", "embedding")
    members = indexed.selectExpr(
        "struct(label, home AS list) AS group",
        "true AS is_left",
        *shared_cols,
        "codes",
        "error",
    )
    queries = indexed.withColumn("list", F.explode("probes")).selectExpr(
        "struct(label, list) AS group", "false AS is_left", *shared_cols
    )
    combined = members.unionByName(queries, allowMissingColumns=True)
    tiles = group_by_tile(tiled(combined, TILE_SIDE_ROWS, TILE_SIDE_ROWS, scratch))
    return scratch.keep(
        tiles.applyInArrow(
            lambda tile: _find_tile_links(tile, quantiser, min_cosine),
            "id long, links long, root long",
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings = DEFAULTS
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``min_cosine``.

    There are no false positives, and with ``IndexSettings(recall=1)`` no false negatives. A row is
    never linked if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite component. Missing components are treated as 0, and an oversized vector is compared
    in full without padding the others. Rows with a null ``vec_id`` are dropped, and the rest are
    deduplicated by id. Other columns are ignored, and empty input gives empty output.

    Returns:
        ``(vec_id, n_links, component_id, kept)`` per vector: its number of direct links, the
        minimum id in its connected component, and whether that id is its own.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}")
    hashes = [
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    ]
    with ScratchTables() as scratch:
        deduplicated = scratch.keep(deduplicate_by_id(vectors, "embedding", "label"))
        valid_vectors = _filter_valid_vectors(deduplicated).withColumn(
            "fingerprint", F.struct(*hashes)
        )
        unique_vectors = scratch.keep(
            valid_vectors.groupBy("fingerprint", "label").agg(
                *map(
                    F.expr,
                    ["min(id) id", "count(*) copies", "first(embedding) embedding"],
                )
            )
        )
        links = _find_similarity_links(unique_vectors, min_cosine, settings, scratch)
        components = scratch.keep(
            unique_vectors.join(
                links.groupBy("id").agg(F.expr("sum(links) AS links")), "id", "left"
            )
            .join(
                weakly_connected(links.selectExpr("id AS src", "root AS dst")),
                "id",
                "left",
            )
            .selectExpr(
                "fingerprint",
                "coalesce(links, 0) + copies - 1 AS links",
                "coalesce(component, id) AS component",
            )
        )
        assignments = lookup_join(
            valid_vectors.select("id", "fingerprint"), components, "fingerprint"
        )
        return materialize(
            deduplicated.join(assignments, "id", "left").selectExpr(
                "id AS vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(component, id) AS component_id",
                "coalesce(component, id) = id AS kept",
            )
        )


def estimate_link_recall(
    vectors: DataFrame, result: DataFrame, min_cosine: float, sample_rows: int = 1000
) -> float:
    """Estimate link recall by comparing each sampled row with every row that has the same label."""

    def count_true_links(tile: pa.Table) -> pa.Table:
        left, right = split_tile(tile)
        left_vectors, right_vectors = (
            Directions.of(side["embedding"], dim) for side in (left, right)
        )
        ids_differ = np.asarray(left["id"])[:, None] != np.asarray(right["id"])
        return pa.table(
            {
                "links": [
                    (
                        ids_differ & (left_vectors.cosines(right_vectors) >= min_cosine)
                    ).sum()
                ]
            }
        )

    with ScratchTables() as scratch:
        valid_vectors = scratch.keep(
            _filter_valid_vectors(deduplicate_by_id(vectors, "embedding", "label"))
        )
        sample = scratch.keep(bounded_sample(valid_vectors, "id", sample_rows))
        dim = _estimate_dimension(valid_vectors)
        combined = sample.selectExpr("*", "true AS is_left").union(
            valid_vectors.selectExpr("*", "false")
        )
        combined = combined.selectExpr(
            "label AS group", "is_left", "id", "1 AS weight", "embedding"
        )
        tiles = group_by_tile(tiled(combined, TILE_SIDE_ROWS, TILE_SIDE_ROWS, scratch))
        n_true_links = (
            tiles.applyInArrow(count_true_links, "links long")
            .agg(total("links"))
            .first()[0]
        )
        sampled_result = result.join(sample.selectExpr("id AS vec_id"), "vec_id")
        return (
            sampled_result.agg(total("n_links")).first()[0] / n_true_links
            if n_true_links
            else 1.0
        )
