"""Preprocessing of a crawled corpus for language model training.

``text`` filters, deduplicates, scores, mixes and packs documents, ``vectors`` searches and
deduplicates their embeddings, ``urls`` filters pages by URL, ``archives`` stores them,
and ``conversations`` repairs chats. ``queries`` applies the operators to the corpus tables.
Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
