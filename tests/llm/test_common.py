"""Tests for the shared utilities in linkrank.llm.common."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm.common import frames
from linkrank.llm.common.arrays import lengths_to_bounds
from linkrank.llm.common.frames import bounded_sample, join_narrow
from linkrank.llm.common.packed import (
    decode_hashes,
    decode_varints,
    encode_hashes,
    encode_varints,
)
from linkrank.llm.common.tiles import TILE, group_by_tile, tiled
from linkrank.llm.common.word_table import KEY_BYTES, WordTable
from linkrank.llm.common.words import Words, text_slices
from linkrank.operators.lineage import ScratchTables
from linkrank.session import session_settings
from tests.llm.support import get_executed_plan, split_words
from tests.support import make_df, collect_sorted


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaaab\0é \t\n\x1c", max_size=60), max_size=8))
def test_word_hashes_match_iff_words_are_equal(texts):
    parsed = Words.of(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    hashes = parsed.hashes().tolist()
    assert parsed.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_long_word_hashes_depend_on_suffix_and_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    text = f"{a}{b}{c} {a}{c}{b} {b}{a}{c} {a * 900}x {a * 900}y"
    assert len(set(Words.of(pa.array([text])).hashes())) == 5


VARINT_BOUNDARIES = [2**bits + offset for bits in range(7, 63, 7) for offset in (-1, 0)]
LONGS = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(VARINT_BOUNDARIES)


@settings(deadline=None)
@given(st.lists(st.lists(LONGS)), st.integers(1, 8))
def test_varints_and_hashes_round_trip_per_row(rows, width):
    values = np.array(sum(rows, []), np.int64)
    bounds = lengths_to_bounds(np.fromiter(map(len, rows), int))
    varints = encode_varints(values, bounds)
    hashes = encode_hashes(values, bounds, width)
    assert decode_varints(varints).tolist() == values.tolist()
    for index, row in enumerate(rows):
        assert decode_varints(varints.slice(index, 1)).tolist() == row
        assert decode_hashes(hashes.slice(index, 1), width).tolist() == [
            n % 256**width for n in row
        ]


def test_slices_cover_every_text_once():
    texts = pa.array(
        ["x" * size for size in (10, 5000, 0, 300, 300, 300, 300)] + [None]
    )
    slices = list(text_slices(texts, 1000))
    assert len(slices) > 1
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts


def test_tiles_are_bounded_and_cover_each_group_pair_once(spark, as_if_large):
    sizes = {
        ("hot", True): 30,
        ("hot", False): 90,
        ("cold", True): 1,
        ("cold", False): 2,
    }
    sizes["lonely", True] = 5
    rows = [
        (*side, row_id, 1) for side, size in sizes.items() for row_id in range(size)
    ]
    schema = "group string, is_left boolean, id long, weight long"
    with ScratchTables() as scratch:
        tiles = tiled(make_df(spark, rows, schema), 10, 10, scratch)
        left_df = tiles.filter("is_left").withColumnRenamed("id", "left_id")
        pairs = left_df.join(tiles.filter("NOT is_left"), list(TILE)).select(
            "group", "left_id", "id"
        )
        pair_counts = Counter(collect_sorted(pairs))
        assert max(row["count"] for row in tiles.groupBy(*TILE).count().collect()) <= 40
    assert len(pair_counts) == 30 * 90 + 2 and set(pair_counts.values()) == {1}


def test_tiles_of_one_group_span_multiple_partitions(spark):
    df = spark.range(200).selectExpr(
        "*", "id DIV 999 AS group", "id < 99 AS is_left", "1 weight"
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with ScratchTables() as scratch, session_settings(spark, no_broadcast_conf):
        tile_sizes = group_by_tile(tiled(df, 10, 10, scratch)).count()
        assert len(set(tile_sizes.selectExpr("spark_partition_id()").collect())) > 4


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted(bounded_sample(spark.range(0, 9000, 1, n), "id", 50))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert bounded_sample(spark.range(5), "id", 50).count() == 5


def test_join_narrow_does_not_broadcast_large_input(spark, without_broadcasts):
    assert "Broadcast" not in get_executed_plan(
        join_narrow(spark.range(9), spark.range(3), "id", "semi")
    )


@settings(deadline=None)
@given(st.lists(st.text("aaaaaaab\0é ", max_size=60), max_size=4))
def test_word_table_assigns_unique_ids_and_deduplicates_short_words(texts):
    table, vocabulary = WordTable(128), []
    for text in texts:
        parsed, words = Words.of(pa.array([text])), split_words(text)
        word_ids, new_indices = table.number(parsed.data, parsed.starts, parsed.ends)
        vocabulary += [words[index] for index in new_indices]
        assert [vocabulary[word_id] for word_id in word_ids] == words
    short_words = [word for word in vocabulary if len(word.encode()) <= KEY_BYTES]
    assert len(set(short_words)) == len(short_words) and table.count == len(vocabulary)


def test_arrow_batch_size_is_limited_without_truncating_texts(spark):
    session, megabyte = spark.newSession(), 2**20
    frames.limit_arrow_batch_size(session)
    text_expr = f"repeat('x', if(id = 19, 9, 1) * {megabyte}) AS text"

    def get_text_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    texts = session.range(20, numPartitions=1).selectExpr(text_expr)
    batches = [
        row.sizes
        for row in texts.mapInArrow(get_text_sizes, "sizes array<long>").collect()
    ]
    assert sum(batches, []) == [megabyte] * 19 + [9 * megabyte]
    assert all(sum(sizes[:-1]) <= frames.BATCH_BYTES for sizes in batches)


def test_configured_arrow_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(frames.BATCH_SETTING, "32m")
    frames.limit_arrow_batch_size(session)
    assert session.conf.get(frames.BATCH_SETTING) == "32m"
