"""Corpus sampling that matches target token shares along several dimensions at once.

The corpus is aggregated into *cells*, one per combination of dimension values (e.g. source,
language and topic). Iterative proportional fitting, or raking (Deming and Stephan, 1940), then
rescales the cell weights for each dimension in turn until all targets are met. A cell's weight,
capped at 1, is the sampling probability of its documents. Fitting uses only DataFrame operations;
the cells are never collected to the driver.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.errors import BadInputError
from linkrank.functions.chance import uniform_draw
from linkrank.functions.totals import coalesce_zero, total
from linkrank.llm.common.frames import BROADCAST_ROWS
from linkrank.operators.lineage import ScratchTables, materialize
from linkrank.operators.skew import lookup_join

logger = logging.getLogger(__name__)

CELL_COLUMN = "mixture_cell"
# Without a cap, the weight of a cell with too few tokens to meet its target would diverge.
MAX_WEIGHT = 1e100
# Fitting has converged once an iteration shifts at most this fraction of the remaining error.
CONVERGENCE_THRESHOLD = 0.01


@dataclass(frozen=True)
class Target:
    """The target token distribution over the values of one dimension.

    A value's share is proportional to ``weight * tokens ** exponent``. For example,
    ``Target({"en": 3, "de": 1}, others=0)`` sets fixed shares, ``Target()`` makes them uniform, and
    ``Target(exponent=0.5)`` flattens the observed distribution. Null is treated as ``""``.

    Attributes:
        others: the default weight for each value not listed in ``weights``.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0
    exponent: float = 0.0

    def __post_init__(self) -> None:
        if min([self.others, self.exponent, *self.weights.values()]) < 0:
            raise ValueError(f"weights and exponent must not be negative: {self}")

    def demand(self, value: Column, tokens: Column) -> Column:
        """Return a value's unnormalised share, or 0 if it has no tokens."""
        weight = F.lit(float(self.others))
        if self.weights:
            map_args = [
                F.lit(arg)
                for name, w in self.weights.items()
                for arg in (name, float(w))
            ]
            weight = F.coalesce(
                F.try_element_at(F.create_map(*map_args), value), weight
            )
        return F.when(tokens > 0, weight * F.pow(tokens, self.exponent)).otherwise(0.0)


class Mixture(NamedTuple):
    """Fitted sampling probabilities.

    Attributes:
        cells: ``(values, tokens, probability)``, with a value for each of the ``dimensions``.
        goals: ``(dimension, value, tokens, goal)``: the available and target token counts.
        miss: the total absolute deviation between expected and target token counts in the worst
            dimension, as a fraction of the token budget.
        settled: whether ``miss`` is within the tolerance.
    """

    dimensions: tuple[str, ...]
    cells: DataFrame
    goals: DataFrame
    miss: float
    settled: bool


def _dimension_values(dimensions: Sequence[str]) -> Column:
    return F.array(
        *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in dimensions]
    )


def _aggregate_marginals(
    cells: DataFrame, dimensions: Sequence[str], amount: Column
) -> DataFrame:
    names = F.array(*map(F.lit, dimensions))
    exploded = cells.select("*", F.posexplode("values").alias("number", "value"))
    return exploded.groupBy(names[F.col("number")].alias("dimension"), "value").agg(
        amount
    )


def _compute_goals(
    cells: DataFrame, targets: Mapping[str, Target], budget: float
) -> DataFrame:
    dimension = F.col("dimension")
    demand = F.lit(0.0)
    goal = F.lit(0.0)
    for name, target in targets.items():
        dimension_demand = target.demand(F.col("value"), F.col("tokens"))
        demand = F.when(dimension == name, dimension_demand).otherwise(demand)
    marginals = _aggregate_marginals(
        cells, list(targets), F.sum("tokens").alias("tokens")
    )
    demands = marginals.withColumn("demand", demand)
    for name, total_demand in (
        demands.filter("demand > 0").groupBy("dimension").sum("demand").collect()
    ):
        goal = F.when(
            dimension == name, F.col("demand") / total_demand * budget
        ).otherwise(goal)
    return materialize(
        demands.select("dimension", "value", "tokens", goal.alias("goal"))
    )


def _rake_dimension(
    cells: DataFrame, number: int, goals: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Rescale cell weights by the ratio of target to expected tokens for each dimension value."""
    keyed_cells = cells.withColumn("value", F.col("values")[number])
    expected = keyed_cells.groupBy("value").agg(
        F.expr("sum(tokens * least(weight, 1)) AS expected")
    )
    factors = expected.join(goals, "value").select(
        "value", coalesce_zero(F.try_divide("goal", "expected")).alias("factor")
    )
    weight = F.least(F.col("weight") * F.col("factor"), F.lit(MAX_WEIGHT)).alias(
        "weight"
    )
    with_factors = lookup_join(keyed_cells, scratch.keep(factors), "value")
    return with_factors.select("values", "tokens", weight, "before")


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: Column,
    token_share: float = 0.5,
    *,
    tolerance: float = 1e-3,
    strict: bool = False,
) -> Mixture:
    """Fit probabilities that sample ``token_share`` of the tokens in the target proportions.

    Sampling is without replacement, so a value with too few tokens is included in full and still
    falls short of its target. If targets conflict, the last dimension takes precedence. There is no
    iteration limit: fitting stops when the targets are met or the weights converge without meeting
    them. Unmet targets are always reported; see ``Mixture.miss`` and ``mixture_report``. Duplicate
    rows are each counted. Empty input produces no cells.

    Args:
        targets: the target distribution for each dimension column.
        tokens: a document's token count; null is treated as 0.
        tolerance: the maximum ``miss`` at which the targets count as met.
        strict: raise ``BadInputError`` instead of logging a warning if the targets cannot be met.
    """
    if not targets or not 0 < token_share <= 1 or tolerance <= 0:
        raise ValueError(
            "needs a target, a positive tolerance and a token_share in (0, 1]"
        )
    values = _dimension_values(list(targets)).alias("values")
    cell_totals = docs.groupBy(values).agg(total(tokens).alias("tokens"))
    initial_weight = F.lit(float(token_share))
    token_delta = total(F.expr("tokens * abs(least(weight, 1) - before)"))
    with ScratchTables() as checkpoints:
        cells = checkpoints.keep(
            cell_totals.withColumns(
                {"weight": initial_weight, "before": initial_weight}
            )
        )
        budget = token_share * cells.agg(total("tokens")).first()[0]
        goals = _compute_goals(cells, targets, budget)
        while True:
            cells = cells.withColumn("before", F.expr("least(weight, 1)"))
            for index, name in enumerate(targets):
                with ScratchTables() as scratch:
                    raked = _rake_dimension(
                        cells, index, goals.filter(F.col("dimension") == name), scratch
                    )
                    cells, metrics = checkpoints.supersede(
                        raked, token_delta.alias("moved")
                    )
            fitted = cells.selectExpr(
                "values", "tokens", "least(weight, 1) AS probability"
            )
            deviation = _max_token_deviation(fitted, list(targets), goals) / (
                budget or 1
            )
            if (
                deviation <= tolerance
                or metrics["moved"] <= CONVERGENCE_THRESHOLD * deviation * budget
            ):
                break
        fitted = materialize(fitted)
    if deviation > tolerance:
        message = (
            f"the corpus cannot meet the targets: the mixture is off by {deviation:.1%}"
        )
        if strict:
            raise BadInputError(message)
        logger.warning(message)
    return Mixture(tuple(targets), fitted, goals, deviation, deviation <= tolerance)


def _compare_to_goals(
    cells: DataFrame, dimensions: Sequence[str], goals: DataFrame
) -> DataFrame:
    expected = _aggregate_marginals(
        cells, dimensions, F.expr("sum(tokens * probability) AS expected")
    )
    return goals.join(expected, ["dimension", "value"])


def _max_token_deviation(
    cells: DataFrame, dimensions: Sequence[str], goals: DataFrame
) -> float:
    by_dimension = _compare_to_goals(cells, dimensions, goals).groupBy("dimension")
    deviations = by_dimension.agg(F.expr("sum(abs(expected - goal)) AS missed"))
    return deviations.agg(coalesce_zero(F.max("missed"))).first()[0]


def mixture_report(mixture: Mixture) -> DataFrame:
    """Return ``(dimension, value, tokens, goal, expected)`` for diagnosing unmet targets."""
    return _compare_to_goals(mixture.cells, mixture.dimensions, mixture.goals)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``sampled`` flag.

    Sampling hashes ``doc_id``, or ``text`` if the id is null, so it is deterministic across retries
    and duplicate rows get the same result. Cells not seen during fitting have probability 0. No
    rows are filtered out. Existing ``probability`` and ``sampled`` columns are overwritten, and
    ``mixture_cell`` is dropped.
    """

    def hash_values(values: Column) -> Column:
        return F.md5(F.to_json(values))

    keyed_docs = docs.drop("probability").withColumn(
        CELL_COLUMN, hash_values(_dimension_values(mixture.dimensions))
    )
    probabilities = mixture.cells.select(
        hash_values(F.col("values")).alias(CELL_COLUMN), "probability"
    )
    if probabilities.count() <= BROADCAST_ROWS:
        joined = keyed_docs.join(F.broadcast(probabilities), CELL_COLUMN, "left")
    else:
        joined = lookup_join(keyed_docs, probabilities, CELL_COLUMN, "left")
    draw = uniform_draw(F.coalesce(F.col("doc_id").cast("string"), "text"), F.lit(seed))
    probability = coalesce_zero("probability")
    return joined.drop(CELL_COLUMN).withColumns(
        {"probability": probability, "sampled": draw < probability}
    )
