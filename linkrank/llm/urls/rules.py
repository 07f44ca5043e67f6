"""URL allowlists and blocklists of any size, applied without Python UDFs or broadcast joins.

A rule consists of a host prefix and a path prefix. With its labels reversed, a host is a prefix of
all its subdomains: ``net.example.`` of ``net.example.www.``. One prefix join finds the listed hosts
that match each URL. A second finds the longest matching path under each of those hosts. Both sort
by host and path together, so a host that dominates the crawl or the rules does not cause skew.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.errors import BadInputError
from linkrank.llm.urls.sweep import PrefixJoiner
from linkrank.operators.lineage import ScratchTables, materialize
from linkrank.operators.skew import lookup_join

ALLOW, BLOCK = VERDICTS = ("allow", "block")
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
USER_PORT_OR_FINAL_DOT = r"(?s)^.*@|\.?(:[0-9]*)?\z"
RULE_LINE = r"(?s)^\s*(\S*)\s*([^/]*?)(/.*?)?\s*\z"
# This delimiter cannot occur in a host or path, so a prefix never matches across key parts.
PART_END = "#"


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host(host: Column | str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _key(*parts: Column | str) -> Column:
    return F.concat_ws(PART_END, *parts).alias("key")


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, such as ``block example.com/de/``, into ``(verdict, host, path)``.

    Null lines, blank lines and comments starting with ``#`` are skipped.
    """
    parts = [F.regexp_extract("line", RULE_LINE, group) for group in (1, 2, 3)]
    is_rule = F.col("line").rlike(r"^\s*[^\s#]")
    return lines.filter(is_rule).select(parts).toDF("verdict", "host", "path")


def parse_rule_strings(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Parse a small list of rules given as Python strings."""
    lines_array = F.lit(list(lines)).cast("array<string>")
    return parse_rules(
        spark.range(1, numPartitions=1).select(F.explode(lines_array).alias("line"))
    )


def _validate_rules(rules: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Deduplicate rules by ``(host, path)``, raising ``BadInputError`` if any is malformed."""
    host, verdict = F.col("host"), F.col("verdict")
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        host.rlike(r"^[^/?#]+\z")
        & path.rlike(r"^(/[^?#]*)?\z")
        & verdict.isin(*VERDICTS)
    )
    if invalid_rule := rules.filter(~F.coalesce(is_valid, F.lit(False))).first():
        raise BadInputError(
            f"a rule needs a verdict, a host and maybe a path, unlike {invalid_rule}"
        )
    grouped = rules.groupBy(_lowercase_host(host).alias("host"), path.alias("path"))
    strictest_verdict = F.when(F.bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW)
    return scratch.keep(grouped.agg(strictest_verdict.alias("verdict")))


def _match_longest_rules(
    addresses: DataFrame, rules: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the longest match, if any, per ``(host, path)`` as ``(address, rule, verdict)``."""
    reversed_host = _reverse_host("host")
    host_joiner = PrefixJoiner(
        addresses.select("*", _key(reversed_host, "path")),
        rules.select(
            reversed_host.alias("key"), reversed_host.alias("rule")
        ).distinct(),
    )
    host_matches = scratch.keep(
        host_joiner.stacks().select("host", "path", F.explode("stack").alias("above"))
    )

    address = F.concat("host", "path")
    precedence = F.struct(
        F.length(address), F.length("host"), address.alias("rule"), "verdict"
    )
    path_joiner = PrefixJoiner(
        host_matches.select(address.alias("address"), _key("above", "path", "host")),
        rules.select(_key(reversed_host, "path"), precedence.alias("rule")),
    )
    longest_matches = (
        path_joiner.innermost().groupBy("address").agg(F.max("rule").alias("longest"))
    )
    return longest_matches.select("address", "longest.rule", "longest.verdict")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    bare_hosts: bool = False,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``, in which case no rule matches. URLs are never truncated. All rows are preserved,
    including duplicates, and empty input gives empty output. Existing columns with one of the four
    output names are overwritten; all others pass through.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host. A rule listed with both
    verdicts resolves to block.

    Args:
        rules: ``(host, path, verdict)``. A null or empty path matches every path.
        default: the verdict for unmatched URLs, whose ``rule`` is null.
        bare_hosts: strip userinfo, port and trailing dot from the host so they cannot bypass rules.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    host = _lowercase_host(
        F.regexp_replace(host, USER_PORT_OR_FINAL_DOT, "") if bare_hosts else host
    )
    base_pages = pages.drop("host", "path", "rule", "verdict")
    parsed_pages = base_pages.withColumns({"host": host, "path": path})
    with ScratchTables() as scratch:
        rules = _validate_rules(rules, scratch)
        addresses = scratch.keep(parsed_pages.select("host", "path").distinct())
        longest_matches = materialize(_match_longest_rules(addresses, rules, scratch))
    keyed_pages = parsed_pages.select(
        F.concat("host", "path").alias("address"), F.struct("*").alias("page")
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return lookup_join(keyed_pages, longest_matches, "address", "left").select(
        "page.*", "rule", verdict
    )
