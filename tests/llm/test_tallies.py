"""Tests for the shuffle of packed keys between blocks and buckets."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm.common import tallies
from linkrank.llm.common.arrays import lengths_to_bounds
from linkrank.llm.common.packed import decode_deltas, encode_deltas
from linkrank.llm.common.tallies import BlockCounter, group_into_blocks, request_schema
from linkrank.llm.recipe import read_corpus_table
from linkrank.llm.text.cross_entropy import cross_entropy_difference
from linkrank.llm.text.phrases import frequent_phrases
from linkrank.llm.text.repeats import remove_repeats
from linkrank.session import session_settings
from tests.llm.support import make_docs_df, get_executed_plan, generate_text
from tests.support import assert_same_rows

SHARED_PASSAGE = generate_text("shared", 30)
ROWS = [
    (n, f"{generate_text(n, 40)} {SHARED_PASSAGE} {generate_text(n % 9, 20)}")
    for n in range(120)
]
BLOCK_BYTES = 8_000


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**40)).map(sorted)))
def test_delta_encoding_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    encoded = encode_deltas(
        values, lengths_to_bounds(np.array(list(map(len, rows)), np.int64))
    )
    assert decode_deltas(encoded).tolist() == values.tolist()


def test_hot_key_fan_in_is_bounded_by_cohort_size(spark, monkeypatch):
    monkeypatch.setattr(tallies, "COHORT_BLOCKS", 3)
    blocks, buckets = group_into_blocks(
        make_docs_df(spark, ROWS).select("doc_id", "text"), BLOCK_BYTES
    )
    df_class = type(spark.range(0))
    shuffle_inputs = []
    repartition = df_class.repartitionById
    monkeypatch.setattr(
        df_class,
        "repartitionById",
        lambda *args: shuffle_inputs.append(args[0]) or repartition(*args),
    )

    def build_requests(rows):
        counter = BlockCounter(np.ones(len(rows), np.uint64), buckets)
        return counter.questions(
            rows["block"][0].as_py(), documents=counter.groups.sizes
        )

    def build_response(rows, bounds, totals):
        return pa.table(totals)

    requests = blocks.applyInArrow(build_requests, request_schema("documents"))
    totals = buckets.respond(
        requests, {"documents": np.add}, build_response, "documents long"
    )
    assert (
        totals.collect() == [(len(ROWS),)] * buckets.block_count
        and buckets.block_count > 9
    )
    for level_df in shuffle_inputs[:3]:
        assert (
            max(size for _, size in level_df.groupBy("number").count().collect()) <= 3
        )


def cut(docs):
    return remove_repeats(docs, 13, block_bytes=BLOCK_BYTES).drop("repeats")


def scored(docs):
    return cross_entropy_difference(
        docs, docs.filter("doc_id < 30"), block_bytes=BLOCK_BYTES
    )


@pytest.mark.parametrize("operator", [cut, scored])
def test_extra_aggregation_levels_do_not_change_results(spark, monkeypatch, operator):
    docs = make_docs_df(spark, ROWS)
    expected = operator(docs).toArrow()
    monkeypatch.setattr(tallies, "COHORT_BLOCKS", 6)
    assert_same_rows(operator(docs).toArrow(), expected)


@pytest.mark.parametrize("operator", [remove_repeats, frequent_phrases])
def test_all_steps_reuse_one_text_shuffle(spark, small_crawl, operator):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(
            operator(read_corpus_table(spark, small_crawl, "documents"))
        )
    assert plan.count("FileScan") == 1
