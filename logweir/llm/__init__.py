"""Operators that prepare training data for language models: filter, deduplicate, mix and encode.

Unless documented otherwise, an operator that adds columns preserves all rows and other columns,
and overwrites any input column with the same name as an output column. Every operator returns an
empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only its third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
