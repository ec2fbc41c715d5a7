"""Prepare a text corpus for language model training.

All operators treat null text as an empty string and identify a document by its ``doc_id`` and text.
A null id is therefore a valid id, and duplicate rows count as the same document.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
