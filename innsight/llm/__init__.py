"""Preparing web text for language-model training, as Spark jobs.

Cleaning rules, exact and near duplicate removal, language identification,
redaction of personal data, licence detection, web archives, tokenisation and
packing.  Nothing else in the library imports this subpackage.

Functions that run in Python workers travel by value, so workers need no
installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
