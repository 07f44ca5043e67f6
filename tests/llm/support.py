"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sé", "ta", "vo", "ßu", "zen")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id block bucket group weight score predicted secrets probability sampled topic component kept"
    " length offset sequence_id values digest payload refers_to rank document n_rows in_target"
).split()


def generate_text(seed: Hashable, n_words: int) -> str:
    """Generate random sentences totalling ``n_words`` words, with skewed word frequencies."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 3, 4))))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two\twords",
    "no break   and \x00 nul \x1c 𝔘𝔫𝔦 😀",
    "x" * 70_000,
    "again " * 5_000,
    generate_text("long", 60_000),
]


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def mutate_text(text: str, n_edits: int, seed: Hashable) -> str:
    rng = random.Random(str(seed))
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def label_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {vertex: {vertex} for vertex in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(members) for vertex, members in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
