"""Prepare a corpus for language-model training: filter, deduplicate, score and tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
only the columns they need, so extra input columns cannot collide with internal ones. ``queries``
applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
