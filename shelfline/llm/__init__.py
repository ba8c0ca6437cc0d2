"""Operations on text corpora for language-model training: filters, de-duplication, tokens, packing, chat.

The batch functions of this package run in Python workers; they are shipped by value, so the
workers need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
