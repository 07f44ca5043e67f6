"""Link analysis on Spark: rank the vertices of a large directed graph and explain the result."""

import sys

from pyspark import cloudpickle

from linkrank.errors import BadInputError, StoredStateError
from linkrank.operators.convergence import converge, refresh
from linkrank.operators.ordering import sort_ranks, top_k
from linkrank.operators.ranking import history, rank
from linkrank.settings import RankSettings
from linkrank.sources.edge_list import parse_edges, read_edge_list
from linkrank.sources.rankings import read_ranking, write_ranking
from linkrank.sources.snapshots import read_state, write_state
from linkrank.sources.tables import read_edge_table

__all__ = [
    "BadInputError",
    "RankSettings",
    "StoredStateError",
    "converge",
    "history",
    "parse_edges",
    "rank",
    "read_edge_list",
    "read_edge_table",
    "read_ranking",
    "read_state",
    "refresh",
    "sort_ranks",
    "top_k",
    "write_ranking",
    "write_state",
]

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
