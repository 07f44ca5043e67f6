"""Tests for the file-to-file jobs, run through the CLI. Malformed lines are synthetic."""

from pathlib import Path
from unittest import mock

import pytest

from linkrank import BadInputError, RankSettings
from linkrank.cli import main
from linkrank.plans import text_jobs
from linkrank.plans.restartable import iteration_part
from linkrank.sources import snapshots
from linkrank.sources.stored import VersionedTable
from tests import brute_force
from tests.support import (
    make_df,
    collect_sorted,
    read_versioned_table,
    write_lines,
    read_output_lines,
)

EDGES = [
    tuple(pair) for pair in ["12", "13", "24", "31", "34", "35", "51", "54", "54", "61"]
]


@pytest.fixture
def source(spark, tmp_path):
    lines = [f"{src}\t{dst}" for src, dst in EDGES]
    write_lines(tmp_path / "edges", "a.txt", ["# made-up links", *lines[:3], ""])
    return write_lines(tmp_path / "edges", "b.txt", [*lines[3:], "broken"])


def assert_ranking(output_dir, expected):
    rows = [line.split("\t") for line in read_output_lines(output_dir)]
    assert {vertex: float(rank) for vertex, rank in rows} == pytest.approx(
        expected, abs=1e-12
    )
    assert rows == sorted(rows, key=lambda fields: (-float(fields[1]), fields[0]))


def test_rank_writes_ranking_and_quarantines_malformed_lines(spark, source, tmp_path):
    assert main(["rank", source, f"{tmp_path}/out_"]) == 0
    assert_ranking(tmp_path / "out_vf", brute_force.ranks(EDGES))
    quarantined_df = read_versioned_table(spark, tmp_path / "out_vf-quarantine/lines")
    assert collect_sorted(quarantined_df.select("line")) == [("broken",)]


def test_long_ids_are_ranked_using_dictionary_encoding(spark, tmp_path):
    edges = [
        tuple(f"https://pages.example/archive/{vertex}" for vertex in edge)
        for edge in EDGES
    ]
    source = write_lines(tmp_path / "edges", "a.txt", map(" ".join, edges))
    assert (
        main(["rank", source, f"{tmp_path}/out_", "--iterations", "2", "--no-saves"])
        == 0
    )
    assert_ranking(tmp_path / "out_vf", brute_force.ranks(edges, 2))
    assert main(["ingest", source, f"{tmp_path}/two_"]) == 0
    assert (
        main(
            [
                "resume",
                f"{tmp_path}/two_v0",
                "0",
                f"{tmp_path}/two_",
                "--iterations",
                "2",
            ]
        )
        == 0
    )
    assert_ranking(tmp_path / "two_vf", brute_force.ranks(edges, 2))


def test_interrupted_rank_command_resumes_without_repeating_iterations(
    source, tmp_path, monkeypatch
):
    command = ["rank", source, f"{tmp_path}/out_", "--iterations", "4"]
    original_replace = VersionedTable.replace

    def fail_at_third_checkpoint(table, df):
        if table.path.endswith(iteration_part(3)):
            raise InterruptedError
        return original_replace(table, df)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "replace", fail_at_third_checkpoint)
        assert main(command) == 1
    assert not (tmp_path / "out_vf").exists()
    assert main([*command, "--damping", "0.5"]) == 1
    assert main(["rank", f"{source}/a.txt", *command[2:]]) == 1
    with mock.patch.object(
        VersionedTable, "replace", autospec=True, side_effect=original_replace
    ) as replace_spy:
        assert main(command) == 0
    assert_ranking(tmp_path / "out_vf", brute_force.ranks(EDGES, 4))
    assert (
        sum("/iteration-" in call.args[0].path for call in replace_spy.call_args_list)
        == 2
    )
    assert [path.name for path in tmp_path.glob("out_saves/iteration-*")] == [
        iteration_part(2)
    ]

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert main(command) == 0 and set(tmp_path.rglob("*")) == paths_before_rerun


def test_top_prints_highest_ranked_vertices(source, capsys):
    assert main(["top", source, "--count", "2", "--iterations", "3"]) == 0
    ranks = brute_force.ranks(EDGES, 3)
    output_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [vertex for vertex, _ in output_rows] == sorted(
        ranks, key=ranks.get, reverse=True
    )[:2]
    assert all(
        float(rank) == pytest.approx(ranks[vertex]) for vertex, rank in output_rows
    )


def test_snapshots_handle_skewed_source(spark, tmp_path, as_if_large):
    edges = [("hub", str(n % 70)) for n in range(100)] + [
        (str(n), "hub") for n in range(200)
    ]
    source = write_lines(tmp_path / "edges", "a.txt", map(" ".join, edges))
    prefix = f"{tmp_path}/out_"
    text_jobs.ingest(spark, source, prefix)
    text_jobs.spread_and_damp(spark, f"{prefix}v0", f"{prefix}v1")
    text_jobs.resume(spark, f"{prefix}v0", 0, prefix, RankSettings(iterations=1))
    assert_ranking(f"{prefix}vf", brute_force.ranks(edges, 1))
    for version in ("v0", "v1", "v2"):
        (line,) = [
            line
            for line in read_output_lines(prefix + version)
            if line.startswith("hub")
        ]
        assert line.partition("@")[2] == ",".join(sorted(dst for _, dst in edges[:100]))


def test_oversized_line_fails_before_any_iteration(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_LINE_BYTES", 100)
    monkeypatch.delattr(text_jobs, "rank_text_edges")
    source = write_lines(tmp_path / "state", "a.txt", ["hub\t1.0@a,b,c,d,e,f"])
    with pytest.raises(BadInputError, match="vertex hub"):
        text_jobs.resume(spark, source, 0, f"{tmp_path}/out_")


def test_oversized_line_fails_before_aggregation(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(snapshots, "MAX_LINE_BYTES", 100)
    source = write_lines(tmp_path / "state", "a.txt", ["hub\t1.0@a,b,c,d,e,f"])
    with pytest.raises(BadInputError, match="vertex hub"):
        text_jobs.spread_and_damp(spark, source, f"{tmp_path}/out")


def test_parquet_snapshot_splits_long_adjacency_lists_and_supports_resume(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "LINKS_PER_ROW", 20)
    links = [1] * 100 + list(range(100))
    prefix = f"{tmp_path}/out_"
    rows = [(0, 0.01, links), (1, 0.01, [2])]
    make_df(spark, rows, "id long, rank double, links array<long>").write.parquet(
        f"{prefix}v0"
    )
    options = ["--form", "parquet", "--iterations"]
    assert main(["resume", f"{prefix}v0", "0", prefix, *options, "1"]) == 0
    assert (
        max(len(row.links) for row in spark.read.parquet(f"{prefix}v2").collect()) <= 40
    )
    assert main(["resume", f"{prefix}v2", "1", f"{prefix}more_", *options, "2"]) == 0
    edges = [("0", str(dst)) for dst in links] + [("1", "2")]
    actual = dict(line.split("\t") for line in read_output_lines(f"{prefix}more_vf"))
    assert {vertex: float(rank) for vertex, rank in actual.items()} == pytest.approx(
        brute_force.ranks(edges, 2)
    )


def test_stages_run_in_sequence_and_resume_completes_ranking(source, tmp_path):
    prefix = f"{tmp_path}/out_"
    assert main(["ingest", source, prefix]) == 0
    assert f"5\t{1 / 6}@1,4,4" in read_output_lines(f"{prefix}v0")
    assert main(["spread", f"{prefix}v0", f"{prefix}v1", "--damping", "0.5"]) == 0
    assert main(["restore", f"{prefix}v1", f"{prefix}v2"]) == 0
    assert main(["report", f"{prefix}v2", f"{prefix}first", "--single-file"]) == 0
    assert_ranking(f"{prefix}first", brute_force.ranks(EDGES, 1, 0.5))

    assert (
        main(
            [
                "resume",
                f"{prefix}v2",
                "1",
                prefix,
                "--damping",
                "0.5",
                "--iterations",
                "3",
            ]
        )
        == 0
    )
    assert_ranking(f"{prefix}vf", brute_force.ranks(EDGES, 3, 0.5))
    links = {
        line[0]: line.partition("@")[2] for line in read_output_lines(f"{prefix}v6")
    }
    assert links == {
        "1": "2,3",
        "2": "4",
        "3": "1,4,5",
        "4": "",
        "5": "1,4,4",
        "6": "1",
    }


def test_ingest_quarantines_ids_containing_snapshot_delimiters(spark, tmp_path):
    source = write_lines(tmp_path / "edges", "a.txt", ["a b", "a b,c", "x@y a"])
    assert main(["ingest", source, f"{tmp_path}/strict_", "--strict"]) == 1
    assert main(["ingest", source, f"{tmp_path}/out_"]) == 0
    assert read_output_lines(tmp_path / "out_v0") == ["a\t0.5@b"]
    quarantined_df = read_versioned_table(spark, tmp_path / "out_v0-quarantine/edges")
    assert collect_sorted(quarantined_df) == [("a", "b,c"), ("x@y", "a")]


def test_convert_commands_write_typed_tables(spark, tmp_path):
    edges_dir = write_lines(tmp_path / "edges", "a.txt", ["# b", "a b"])
    assert (
        main(["convert-edges", edges_dir, f"{tmp_path}/edge_table", "--no-comments"])
        == 0
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/edge_table")) == [
        ("#", "b"),
        ("a", "b"),
    ]
    state_dir = write_lines(tmp_path / "state", "a.txt", ["a\t0.5@b,b"])
    assert main(["convert-snapshot", state_dir, f"{tmp_path}/state_table"]) == 0
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/state_table")) == [
        ("a", 0.5, ["b", "b"])
    ]


def test_failed_job_returns_1_and_writes_no_ranking(source, tmp_path):
    assert main(["rank", source, f"{tmp_path}/out_", "--strict"]) == 1
    assert main(["rank", f"{tmp_path}/missing", f"{tmp_path}/out_"]) == 1
    assert not (tmp_path / "out_vf").exists()


def test_existing_output_is_not_overwritten(source, tmp_path):
    existing_output = write_lines(tmp_path / "out_vf", "part-0", ["kept"])
    assert main(["rank", source, f"{tmp_path}/out_"]) == 1
    assert [path.name for path in Path(existing_output).iterdir()] == ["part-0"]


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "rank in",
        "rank in out extra",
        "rank in out --damping 2",
        "resume in 21 out",
        "sort a b",
    ],
)
def test_invalid_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
