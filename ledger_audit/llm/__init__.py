"""Prepare text corpora for training language models: filter, deduplicate, mix, shard and tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Each operator
documents how it handles nulls, empty and very long texts, duplicate rows, empty input and extra columns.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value in task closures so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
