"""Operators that prepare text collections for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them to a folder of tables.
Documents have the columns ``doc_id, text, lang, source, n_chars``; further columns are ignored or carried along.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
