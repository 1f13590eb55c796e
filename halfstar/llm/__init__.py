"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames: chat formatting, language
identification, sequence packing, sharding, benchmark decontamination,
line, sentence-span and substring de-duplication, nearest neighbours and
near-duplicate detection. ``queries`` applies them to whole tables.

The Python functions of this package travel to the executors with the job
that uses them, so a cluster needs no installed copy of it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
