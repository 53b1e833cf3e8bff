"""Operations that prepare text for training language models."""

import sys

from pyspark import cloudpickle

# Code that runs in tasks travels with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
