"""Corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Unless noted
otherwise, null text is treated as empty, null or duplicate `doc_id` values are passed through,
each input row produces one output row, extra columns are ignored regardless of name, and empty
input produces empty output. Texts are always processed in full.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on executors. Code that runs in a task
# must therefore not depend on the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
