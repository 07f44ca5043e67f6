"""The parameters of a ranking run."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RankSettings:
    """Checked parameters of the damped random walk.

    Attributes:
        damping: the probability that the walker follows a link instead of teleporting.
        iterations: how many power iterations to run.
        vertex_count: the N in the start rank, the teleport share and the leak correction.
            By default the vertices are counted. A declared N adds no rows, so ranks sum to
            less than 1 if it exceeds the true count.
    """

    damping: float = 0.8
    iterations: int = 20
    vertex_count: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.damping <= 1:
            raise ValueError(f"damping must lie between 0 and 1, not {self.damping}")
        if self.iterations < 0:
            raise ValueError(f"iterations must not be negative, not {self.iterations}")
        if self.vertex_count is not None and self.vertex_count < 1:
            raise ValueError(f"vertex_count must be positive, not {self.vertex_count}")

    def uniform_share(self, counted_vertices: int) -> float:
        """Return 1/N, for the declared N if there is one. An empty graph counts as N = 1."""
        return 1 / (self.vertex_count or counted_vertices or 1)


DEFAULTS = RankSettings()
