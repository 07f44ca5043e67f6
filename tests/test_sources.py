"""Tests for text formats, invalid-row handling and stored tables. Malformed lines are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linkrank import (
    BadInputError,
    StoredStateError,
    parse_edges,
    read_edge_list,
    read_edge_table,
    read_ranking,
    read_state,
    write_ranking,
    write_state,
)
from linkrank.session import session_settings
from linkrank.sources.stored import SUCCESS_MARKER, PartitionedTable, VersionedTable
from tests.support import (
    make_df,
    collect_sorted,
    read_versioned_table,
    write_lines,
    read_output_lines,
)

STATE_SCHEMA = "id string, rank double, links array<string>"


def make_lines_df(spark, *lines):
    return make_df(spark, [(line,) for line in lines], "line string")


@pytest.mark.parametrize(
    ("line", "edges"),
    [
        ("1\t2", [("1", "2")]),
        ("\t 01 \f 1\t", [("01", "1")]),
        ("a b c d", [("c", "d")]),
        ("a@x b,c", [("a@x", "b,c")]),
        ("a b c\vd", [("a b", "c\vd")]),
        (" # note", [("#", "note")]),
        ("# note", []),
        ("# five tokens in here", []),
        (" \t", []),
    ],
)
def test_parses_well_formed_edge_lines(spark, line, edges):
    assert collect_sorted(parse_edges(make_lines_df(spark, line), strict=True)) == edges


def test_comment_skipping_can_be_disabled(spark):
    assert collect_sorted(
        parse_edges(make_lines_df(spark, "# note"), comment=None)
    ) == [("#", "note")]


def test_malformed_edge_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    source = write_lines(tmp_path / "in", "links.txt", ["1 2", "7", "", "1 2 3"])
    assert collect_sorted(
        read_edge_list(spark, source, quarantine=f"{tmp_path}/bad")
    ) == [("1", "2")]
    quarantined = collect_sorted(
        read_versioned_table(spark, tmp_path / "bad").select("line", "file_name")
    )
    assert [(line, Path(file_name).name) for line, file_name in quarantined] == [
        ("1 2 3", "links.txt"),
        ("7", "links.txt"),
    ]
    with pytest.raises(BadInputError, match="links.txt"):
        read_edge_list(spark, source, strict=True)


def test_null_endpoints_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    path = f"{tmp_path}/edges"
    make_df(spark, [(1, 2), (None, 2), (1, None)], "src int, dst int").write.parquet(
        path
    )
    edges_df = read_edge_table(spark, path, quarantine=f"{tmp_path}/bad")
    assert (collect_sorted(edges_df), edges_df.dtypes) == (
        [(1, 2)],
        [("src", "int"), ("dst", "int")],
    )
    assert collect_sorted(read_versioned_table(spark, tmp_path / "bad")) == [
        (None, 2),
        (1, None),
    ]
    with pytest.raises(BadInputError):
        read_edge_table(spark, path, strict=True)


@pytest.mark.parametrize(
    "schema", ["src int, to int", "src int, dst string", "src float, dst float"]
)
def test_read_edge_table_rejects_invalid_schema(spark, tmp_path, schema):
    make_df(spark, [], schema).write.parquet(f"{tmp_path}/edges")
    with pytest.raises(BadInputError):
        read_edge_table(spark, f"{tmp_path}/edges")


def test_every_snapshot_line_is_parsed_or_quarantined(spark, tmp_path):
    valid = ["1\t0.2@3,2,2", "2 2.5E-1@,4,,", "3\t7@"]
    invalid = [
        "",
        "4",
        "4\tNaN@1",
        "4\t1e999@1",
        "4\t-1@1",
        "4\t0,5@1",
        "4\t1@2@3",
        "\t1@2",
    ]
    source = write_lines(tmp_path / "in", "state.txt", valid + invalid)
    state_df = read_state(spark, source, "text", quarantine=f"{tmp_path}/bad")
    assert collect_sorted(state_df) == [
        ("1", 0.2, ["3", "2", "2"]),
        ("2", 0.25, ["4"]),
        ("3", 7.0, []),
    ]
    quarantined = read_versioned_table(spark, tmp_path / "bad").collect()
    assert sorted(row.line for row in quarantined) == sorted(invalid)
    with pytest.raises(BadInputError):
        read_state(spark, source, "text", strict=True)


@pytest.mark.parametrize("form", ["parquet", "text"])
def test_snapshot_round_trip_preserves_double_precision(spark, tmp_path, form):
    rng = random.Random(1)
    ranks = [
        0.0,
        5e-324,
        1.7976931348623157e308,
        *(rng.random() ** 40 for _ in range(200)),
    ]
    state = [
        (f"v{i:03}", rank, ["b", "a", "a"][: i % 4]) for i, rank in enumerate(ranks)
    ]
    write_state(make_df(spark, state, STATE_SCHEMA), f"{tmp_path}/state", form)
    assert (
        collect_sorted(read_state(spark, f"{tmp_path}/state", form, strict=True))
        == state
    )


@pytest.mark.parametrize(
    "row",
    [
        ("a@b", 0.5, []),
        ("a b", 0.5, []),
        ("a", 0.5, ["b,c"]),
        ("a", 0.5, [""]),
        ("a", 0.5, [None]),
    ],
)
def test_text_snapshot_rejects_unserializable_ids(spark, tmp_path, row):
    with pytest.raises(PySparkException, match="cannot hold"):
        write_state(make_df(spark, [row], STATE_SCHEMA), f"{tmp_path}/state", "text")
    assert not (tmp_path / "state" / SUCCESS_MARKER).exists()


@pytest.mark.parametrize("single_file", [False, True])
def test_ranking_is_globally_sorted_across_part_files(
    spark, tmp_path, as_if_large, single_file
):
    rng = random.Random(2)
    ranks = [
        (f"v{i}", rng.choice([0.25, 0.2500001, rng.random() ** 9])) for i in range(300)
    ]
    expected = sorted(ranks, key=lambda row: (-row[1], row[0]))
    output_dir = tmp_path / "ranking"
    unsorted_df = make_df(spark, ranks, "id string, rank double")
    write_ranking(unsorted_df, str(output_dir), single_file=single_file)

    assert (len(list(output_dir.glob("part-*"))) == 1) == single_file
    fields = [line.split("\t") for line in read_output_lines(output_dir)]
    assert [(vertex, float(rank)) for vertex, rank in fields] == expected
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        actual = collect_sorted(read_ranking(spark, str(output_dir)))
    assert actual == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]


def test_versioned_table_replace_is_atomic(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    with pytest.raises(StoredStateError):
        table.read()
    table.replace(spark.range(2))
    old_version_df = table.read()
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert table.read().count() == 2
    table.replace(spark.range(3))
    assert (old_version_df.count(), table.read().count()) == (2, 3)


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/table")
    for partition, value in [("a", 1), ("b", 2), ("a", 3)]:
        table.part(partition).replace(spark.range(value, value + 1))
    assert collect_sorted(table.read()) == [(2,), (3,)]
