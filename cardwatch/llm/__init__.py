"""Operators for preparing language-model training text.

Functions that run inside tasks are shipped with the job, so that executors
need only numpy, pyarrow and the tokenizers library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
