"""A sort-merge range join of keys to their matching prefixes, with the DataFrame API only.

In byte order, the keys that start with a prefix form one interval, and any two such intervals are
either disjoint or nested. Keys and interval endpoints are sorted together and processed in one
sweep-line pass: an interval's start pushes its rule onto a stack and its end pops it, so at each
key the stack holds exactly the matching rules. Neither side is broadcast, and non-matching pairs
are never generated.

The key space is range-partitioned into bins that are swept independently. An interval is replicated
to every bin it overlaps, so the extra rows per bin are bounded by the stack depth.
"""

import json
import math
from base64 import b64encode

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero
from linkrank.llm.common.frames import bounded_sample
from linkrank.session import get_shuffle_partitions

BIN_ROWS = 250_000
BINS_PER_TASK = 8
# These three limit the sample used to choose bin boundaries. Boundaries do not affect the result.
MAX_BINS = 32_768
SAMPLES_PER_BIN = 4
BOUNDARY_BYTES = 512

# This byte never occurs in UTF-8, so prefix + sentinel sorts after every key with that prefix.
MAX_KEY_SENTINEL = b"\xff"
PUSH, PROBE, POP = 1, 0, -1


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy("place", F.desc("move"))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _last_pushed(condition: Column, *partition_cols: str) -> Column:
    pushed_rule = F.when((F.col("move") == PUSH) & condition, F.col("rule"))
    return F.last(pushed_rule, ignorenulls=True).over(
        _cumulative_window(*partition_cols)
    )


def _borders(keys: DataFrame) -> list[bytes]:
    min_bins = BINS_PER_TASK * get_shuffle_partitions(keys.sparkSession)
    n_bins = min(max(math.ceil(keys.count() / BIN_ROWS), min_bins), MAX_BINS)
    sample = bounded_sample(keys, "key", n_bins * SAMPLES_PER_BIN)
    prefixes = sample.select(
        F.substring(F.col("key").cast("binary"), 1, BOUNDARY_BYTES)
    ).collect()
    return sorted(bytes(prefix) for (prefix,) in prefixes)[
        SAMPLES_PER_BIN::SAMPLES_PER_BIN
    ]


class PrefixJoiner:
    """Joins probe rows on a string ``key`` to the ``(key, rule)`` rows whose key is a prefix of it.

    Keys must be non-null, and rule keys must be unique. Equal keys land in the same bin, so
    deduplicate first to avoid skew. Both DataFrames are scanned several times.
    """

    def __init__(self, probes: DataFrame, rules: DataFrame) -> None:
        self._probes, self._rules = probes, rules
        self._borders = _borders(probes.select("key").union(rules.select("key")))

    def _bin_of(self, sort_key: Column) -> Column:
        """Return the bin index, the number of boundaries <= ``sort_key``, by binary search."""
        encoded = json.dumps(
            [b64encode(boundary).decode() for boundary in self._borders]
        )
        boundaries = F.from_json(F.lit(encoded), "array<binary>")
        strides = [2**power for power in range(len(self._borders).bit_length(), -1, -1)]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.get(boundaries, index + stride - 1) <= sort_key
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    def _interval_ends(self) -> DataFrame:
        start = F.col("key").cast("binary")
        end = F.concat(start, F.lit(MAX_KEY_SENTINEL))
        bins = F.explode(F.sequence(self._bin_of(start), self._bin_of(end))).alias(
            "bin"
        )
        return self._rules.select(
            "rule", start.alias("start"), end.alias("end"), bins
        ).selectExpr(
            "rule", "bin", f"stack(2, start, {PUSH}, end, {POP}) AS (place, move)"
        )

    def _swept(self) -> DataFrame:
        """Union probes and interval endpoints, adding the stack depth after each as ``height``."""
        sort_key = F.col("key").cast("binary")
        probes = self._probes.withColumns(
            {"bin": self._bin_of(sort_key), "place": sort_key, "move": F.lit(PROBE)}
        )
        events = probes.drop("key").unionByName(
            self._interval_ends(), allowMissingColumns=True
        )
        return events.withColumn(
            "height", F.sum("move").over(_cumulative_window("bin"))
        )

    def _read_off(self, output_col: str, match_expr: Column) -> DataFrame:
        matched = (
            self._swept()
            .withColumn(output_col, match_expr)
            .filter(f"move = {PROBE} AND height > 0")
        )
        return matched.select(*self._probes.drop("key").columns, output_col)

    def innermost(self) -> DataFrame:
        """Return the matched probes, each with its longest prefix match as ``rule``."""
        return self._read_off("rule", _last_pushed(F.lit(True), "bin", "height"))

    def stacks(self) -> DataFrame:
        """Return the matched probes, each with all matching rules in ``stack``, shortest first."""
        depths = self._interval_ends().select(
            F.sum("move").over(_cumulative_window("bin")).alias("height")
        )
        max_depth = depths.agg(coalesce_zero(F.max("height"))).first()[0]
        depth = F.col("height")
        slots = [
            _last_pushed(depth == level + 1, "bin")
            for level in range(max(max_depth, 1))
        ]
        return self._read_off("stack", F.slice(F.array(*slots), 1, depth.cast("int")))
