"""Operators that prepare text for training language models. The rest of the library does not depend on them.

Operators on individual texts are column expressions. DataFrame operators preserve all input columns, regardless
of name, and overwrite only those that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
