"""NumPy and Arrow kernels that run inside Spark tasks on chunks of bounded size.

They import no other part of this package and are pickled by value, so it need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
