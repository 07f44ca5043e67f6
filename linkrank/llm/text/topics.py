"""Unsupervised topic modelling with the DataFrame API only.

Each content word is hashed, and each hash bit adds 1 or -1 to one of the text's 64 dimensions,
giving a random projection of its word counts. Vectors are L2-normalised and mean-centred per
language, so that topics do not simply mirror languages. They are then projected onto their
principal components (latent semantic analysis; Deerwester et al., 1990) and clustered with k-means.
Only a 64 x 64 matrix, the centroids and a small initialisation sample are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero
from linkrank.llm.common.frames import bounded_sample, join_narrow
from linkrank.operators.lineage import ScratchTables, materialize
from linkrank.operators.skew import lookup_join

KEY_COLUMN = "topic_key"
WHITE_SPACE = r"[\x20\x09-\x0D]"
HASH_BITS = 64
# Shorter words are mostly stop words, which are common to all topics.
MIN_WORD_BYTES = 6
NO_TOPIC = "none"

# These only affect k-means initialisation. The iterations run on all texts.
SEED_ROWS = 2048
SEED_TRIALS = 16
# k-means stops when an iteration reduces the sum of squared distances by less than this fraction.
MIN_IMPROVEMENT = 0.02


def _project_texts(keyed_docs: DataFrame) -> DataFrame:
    """Return ``(topic_key, lang, n_words, vector)`` for each distinct text.

    The vector is null for texts without content words.
    """
    tokenised = keyed_docs.select(
        KEY_COLUMN, "lang", F.split("text", WHITE_SPACE).alias("words")
    )
    with_counts = tokenised.withColumn(
        "n_words", F.size(F.array_remove("words", "")).cast("long")
    )
    group_cols = [KEY_COLUMN, "lang", "n_words"]
    is_content = F.octet_length("word") >= MIN_WORD_BYTES
    hashed = (
        with_counts.select(*group_cols, F.posexplode("words").alias("place", "word"))
        .filter(is_content | (F.col("place") == 0))
        .select(
            *group_cols,
            F.when(is_content, F.xxhash64("word")).otherwise(0).alias("hash"),
        )
    )
    bit_counts = [f"sum(shiftright(hash, {bit}) & 1)" for bit in range(HASH_BITS)]
    signed_sums = ", ".join(
        f"2D * {count} - count_if(hash != 0)" for count in bit_counts
    )
    summed = hashed.groupBy(*group_cols).agg(F.expr(f"array({signed_sums}) AS sums"))
    norm_expr = "explode(array(sqrt(aggregate(sums, 0D, (total, x) -> total + x * x)))) AS length"
    vector_expr = "if(length > 0, transform(sums, x -> x / length), NULL) AS vector"
    return summed.selectExpr("*", norm_expr).selectExpr(
        KEY_COLUMN, "nvl(lang, '') lang", "n_words", vector_expr
    )


def _aggregate_elementwise(agg_template: str, dim: int) -> Column:
    """Aggregate ``vector`` element-wise; ``{}`` in the SQL template is the element placeholder."""
    return F.expr(
        f"array({', '.join(agg_template.format(f'vector[{i}]') for i in range(dim))})"
    )


def _dot_products(matrix: np.ndarray) -> Column:
    """Return an array of the dot products of ``vector`` with each row of a small matrix."""
    matrix_col = F.from_json(F.lit(str(matrix.tolist())), "array<array<double>>")

    def dot_product(row: Column) -> Column:
        terms = F.zip_with("vector", row, lambda x, y: x * y)
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(matrix_col, dot_product)


def _reduce_dimensions(
    projections: DataFrame, n_components: int, scratch: ScratchTables
) -> DataFrame:
    """Mean-centre the vectors per language and project them onto the top principal components."""
    means = scratch.keep(
        projections.groupBy("lang").agg(
            _aggregate_elementwise("avg({})", HASH_BITS).alias("mean")
        )
    )
    centred = lookup_join(projections, means, "lang").selectExpr(
        KEY_COLUMN, "explode(array(zip_with(vector, mean, (x, y) -> x - y))) AS vector"
    )
    by_row = centred.select("vector", F.posexplode("vector").alias("row", "x")).groupBy(
        "row"
    )
    scatter = np.zeros((HASH_BITS, HASH_BITS))
    for row, sums in by_row.agg(
        _aggregate_elementwise("sum(x * {})", HASH_BITS)
    ).collect():
        scatter[row] = sums
    pca_scores = _dot_products(np.linalg.eigh(scatter).eigenvectors.T[-n_components:])
    # Round off floating-point noise from the summation order, which would otherwise break ties.
    return scratch.keep(
        centred.select(
            KEY_COLUMN,
            F.transform(pca_scores, lambda x: F.rint(x * 1e6)).alias("vector"),
        )
    )


def _init_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Initialise centroids with greedy k-means++, taking the best of several candidates for each."""
    rng = np.random.default_rng(0)
    centroids = [points[0]]
    min_sq_dists = ((points - points[0]) ** 2).sum(axis=1)
    while len(centroids) < n_clusters and min_sq_dists.any():
        candidates = points[
            rng.choice(len(points), SEED_TRIALS, p=min_sq_dists / min_sq_dists.sum())
        ]
        new_sq_dists = np.minimum(
            min_sq_dists, ((points - candidates[:, None]) ** 2).sum(axis=2)
        )
        best = new_sq_dists.sum(axis=1).argmin()
        centroids = [*centroids, candidates[best]]
        min_sq_dists = new_sq_dists[best]
    return np.array(centroids)


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``number``, the 1-based index of each point's nearest centroid."""
    half_sq_norms = F.lit(((centroids**2).sum(axis=1) / 2).tolist())
    scores = F.zip_with(_dot_products(centroids), half_sq_norms, lambda x, y: x - y)
    scored = points.withColumn("nearness", F.explode(F.array(scores)))
    return scored.withColumn(
        "number", F.expr("array_position(nearness, array_max(nearness))")
    )


def _run_kmeans(points: DataFrame, n_clusters: int) -> DataFrame:
    sample = [
        row.vector for row in bounded_sample(points, KEY_COLUMN, SEED_ROWS).collect()
    ]
    centroids = _init_centroids(np.array(sample or [[0.0]]), n_clusters)
    prev_inertia = np.inf
    dim = centroids.shape[1]
    while sample:
        clusters = _assign_clusters(points, centroids).groupBy("number")
        stats = clusters.agg(
            _aggregate_elementwise("avg({})", dim),
            _aggregate_elementwise("var_pop({}) * count(*)", dim),
        )
        _, centroids, squared_errors = map(np.array, zip(*sorted(stats.collect())))
        if squared_errors.sum() >= (1 - MIN_IMPROVEMENT) * prev_inertia:
            break
        prev_inertia = squared_errors.sum()
    return _assign_clusters(points, centroids)


def with_topics(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Fit up to ``n_topics`` topics on all ``(lang, text)`` rows and add a ``topic`` column.

    Also adds the word count ``n_words``, computed in the same pass over the words.

    Topics are named ``topic-1`` and so on. Texts are never truncated. Null texts and texts without
    content words get ``NO_TOPIC``; a null language is treated as a separate language. Duplicate
    rows count once and get the same topic, and distance ties go to the first topic. All rows are
    preserved, and empty input gives empty output. Existing ``topic`` and ``n_words`` columns are
    overwritten, and ``topic_key`` is dropped.
    """
    if n_topics < 1:
        raise ValueError(f"count must be positive, not {n_topics}")
    key = F.xxhash64(F.isnull("lang"), "lang", "text")
    keyed_docs = docs.drop("topic", "n_words").withColumn(KEY_COLUMN, key)
    with ScratchTables() as scratch:
        projections = scratch.keep(_project_texts(keyed_docs))
        points = _reduce_dimensions(
            projections.filter("vector IS NOT NULL"), n_topics, scratch
        )
        assignments = _run_kmeans(points, n_topics).select(KEY_COLUMN, "number")
        topic_lookup = materialize(
            projections.select(KEY_COLUMN, "n_words").join(
                assignments, KEY_COLUMN, "left"
            )
        )
    joined = join_narrow(
        keyed_docs,
        topic_lookup.withColumnRenamed("number", "topic"),
        KEY_COLUMN,
        "left",
    )
    topic = F.coalesce(F.concat(F.lit("topic-"), "topic"), F.lit(NO_TOPIC))
    return joined.drop(KEY_COLUMN).withColumns(
        {"topic": topic, "n_words": coalesce_zero("n_words")}
    )
