"""Tests for the corpus queries and pipeline, using the sample corpus."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkrank.llm import queries, queries_sql, recipe
from linkrank.llm.common.frames import BATCH_SETTING
from linkrank.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import ConcurrentJobRunner, make_df, collect_sorted

STATEMENTS = {
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.top_inner_products: queries_sql.TOP_INNER_PRODUCTS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS,
}


@pytest.fixture(scope="module")
def database(medium_crawl):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings", "pages"):
            connection.read_parquet(table_path(medium_crawl, name)).create_view(name)
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(database.sql("SELECT doc_id, text FROM documents").fetchall())


def base_spans(text):
    assignment_pattern = (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = dict(
        assign=(assignment_pattern, 12),
        access=("(AKIA[A-Z0-9]+)", 18),
        hex=("([0-9a-f]+)", 16),
    )
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )


def tokenised_pieces(documents):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{recipe.TOKENIZER_FILE}"
    )
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            yield doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk)


def test_held_out_labels_do_not_affect_scores(spark, small_crawl):
    docs, labels = (
        recipe.read_corpus_table(spark, small_crawl, n) for n in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "quality", F.abs(recipe.is_held_out().cast("int") - labels.quality)
    )
    assert collect_sorted(recipe.with_quality(docs, labels)) == collect_sorted(
        recipe.with_quality(docs, flipped)
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, small_crawl, texts):
    rows = [
        (n % 15 or None, text, None, "ab"[n % 2], None) for n, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"

    def make_input_df(session):
        return with_conflicting_columns(make_df(session, rows, schema)).withColumn(
            "a`b.c", F.lit("mine")
        )

    def make_job(stage):
        return lambda session, path: stage(session, make_input_df(session), path)

    def collect_matching(df, condition):
        return collect_sorted(df.filter(condition).select(base_df.columns))

    *filter_jobs, packing_job = jobs = [
        make_job(stage) for _, stage in corpus_pipeline.STAGES
    ]
    runner = ConcurrentJobRunner(spark, jobs, small_crawl)
    base_df = make_df(spark, rows, schema)
    labels = recipe.read_corpus_table(spark, small_crawl, "labels")
    # Deduplication keeps rows with a null ID or no words, plus each group's minimum (ID, text) row.
    deduplicated = [
        row for n, row in enumerate(rows) if n in (0, 15, 1, 2, 18, 5, 10, 11, 12)
    ]
    expected = [
        collect_matching(recipe.with_quality(base_df, labels), "predicted = 1"),
        deduplicated,
        rows,
        collect_matching(recipe.with_mixture_sample(base_df), "sampled"),
    ]
    extra_values = ("mine",) * (
        len(make_input_df(spark).columns) - len(base_df.columns)
    )
    for job, expected_rows in zip(filter_jobs, expected, strict=True):
        assert Counter(runner.rows(job)) == Counter(
            row + extra_values for row in expected_rows
        )
    expected_chunks = tokenised_pieces(row[:2] for row in rows if row[0])
    assert [chunk[:5] for chunk in runner.rows(packing_job)] == sorted(expected_chunks)
