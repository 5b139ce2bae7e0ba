"""Preparing text for language-model training: extraction, scans, scoring,
deduplication, mixing, tokenisation and packed token files.

Code that runs inside Python workers is shipped by value, so executors need
numpy, pyarrow and the libraries a job names, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
