"""Operators for preparing text corpora: language labels, quality and secret
scans, web-page extraction, URL verdicts, duplicate removal at line, passage and
document level, benchmark decontamination and tokenization.

Every module holds one operator with its own interface and real outputs (texts,
spans, labels) and one query function ``(spark, root)`` that applies it to the
tables in ``root`` and returns a digest per row.
"""

import sys

from pyspark import cloudpickle

#: Tasks get the functions of these modules by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
