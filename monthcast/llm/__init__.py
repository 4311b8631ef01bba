"""Operators that prepare text corpora for language-model training.

The modules run Python inside Spark tasks; registering the package here ships
their code with each job, so workers need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
