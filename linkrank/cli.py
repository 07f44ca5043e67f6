"""The command line for the jobs that go from text files to text files.

The exit status is 0 on success, 1 if the job fails and 2 if the arguments are wrong.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linkrank.functions.edge_text import COMMENT_MARK
from linkrank.plans import text_jobs
from linkrank.plans.restartable import rank_files_restartably
from linkrank.plans.stored_graph import rank_store, store_files
from linkrank.session import get_session
from linkrank.settings import DEFAULTS, RankSettings
from linkrank.sources.snapshots import FORMATS

logger = logging.getLogger(__name__)


def _run_rank_job(spark: SparkSession, *, no_saves: bool, **options) -> None:
    job = text_jobs.rank_files if no_saves else rank_files_restartably
    job(spark, **options)


def _show_top(spark: SparkSession, **options) -> None:
    for _, vertex, rank in sorted(text_jobs.top_of_files(spark, **options).collect()):
        print(vertex, rank, sep="\t")


ARGUMENTS = {
    "source": {"help": "the input file or folder"},
    "prefix": {"help": "the start of the output folders' names"},
    "output": {"help": "the output folder, which must not exist"},
    "iteration": {
        "type": int,
        "help": "the iteration after which the snapshot was taken",
    },
    "--damping": {
        "type": float,
        "default": DEFAULTS.damping,
        "help": "default: %(default)s",
    },
    "--iterations": {
        "type": int,
        "default": DEFAULTS.iterations,
        "help": "default: %(default)s",
    },
    "--vertex-count": {
        "type": int,
        "help": "use this N instead of counting the vertices",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write a small ranking as one file",
    },
    "--no-saves": {
        "action": "store_true",
        "help": "save no iterations; a stopped run starts over",
    },
    "--count": {
        "type": int,
        "default": 10,
        "help": "how many vertices; default: %(default)s",
    },
    "--quarantine": {"help": "the folder for bad lines"},
    "--form": {
        "choices": FORMATS,
        "default": "text",
        "help": "the format of the snapshots",
    },
    "--no-comments": {
        "dest": "comment",
        "action": "store_const",
        "const": None,
        "default": COMMENT_MARK,
        "help": f"read lines that start with {COMMENT_MARK} as edges",
    },
}

COMMANDS: dict[str, tuple[Callable, str, str]] = {
    "rank": (
        _run_rank_job,
        "rank edge lists into <prefix>vf, or continue such a run after a stop",
        "source prefix --damping --iterations --vertex-count --no-comments --single-file"
        " --no-saves",
    ),
    "top": (
        _show_top,
        "rank edge lists and show the best vertices",
        "source --count --damping --iterations --vertex-count --no-comments --quarantine",
    ),
    "ingest": (
        text_jobs.ingest,
        "turn edge lists into the start snapshot <prefix>v0",
        "source prefix --vertex-count --no-comments",
    ),
    "spread": (
        text_jobs.spread_and_damp,
        "send a snapshot's rank along its links and damp it",
        "source output --damping --vertex-count",
    ),
    "restore": (
        text_jobs.restore_leak,
        "give a damped snapshot its leaked rank back",
        "source output --vertex-count",
    ),
    "report": (
        text_jobs.report,
        "write a snapshot's ranking",
        "source output --single-file",
    ),
    "resume": (
        text_jobs.resume,
        "finish a run from a snapshot",
        "source iteration prefix --damping --iterations --vertex-count --single-file --form",
    ),
    "store": (
        store_files,
        "store edge lists as a graph that can be ranked again and again without a shuffle of links",
        "source output --no-comments",
    ),
    "rank-stored": (
        rank_store,
        "rank a stored graph into <prefix>vf",
        "source prefix --damping --iterations --vertex-count --single-file",
    ),
    "convert-edges": (
        text_jobs.convert_edges,
        "store edge lists as Parquet",
        "source output --no-comments",
    ),
    "convert-snapshot": (
        text_jobs.convert_snapshot,
        "store a text snapshot as Parquet",
        "source output",
    ),
}

SETTING_NAMES = ("damping", "iterations", "vertex_count")


def _parse_args(argv: Sequence[str] | None) -> tuple[Callable, dict]:
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, description, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        supports_strict = job is not rank_store
        for argument in arguments.split() + ["--strict"] * supports_strict:
            subparser.add_argument(argument, **ARGUMENTS[argument])

    options = vars(parser.parse_args(argv))
    if (
        "iteration" in options
        and not 0 <= options["iteration"] <= options["iterations"]
    ):
        parser.error("iteration must lie between 0 and --iterations")
    if options.get("count", 0) < 0:
        parser.error("--count must not be negative")
    settings = {name: options.pop(name) for name in SETTING_NAMES if name in options}
    if settings:
        try:
            options["settings"] = RankSettings(**settings)
        except ValueError as error:
            parser.error(str(error))
    return options.pop("job"), options


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Invalid arguments exit before Spark starts."""
    job, options = _parse_args(argv)
    try:
        job(get_session(), **options)
    except Exception:
        logger.exception("the job failed")
        return 1
    return 0
