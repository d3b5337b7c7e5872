"""Small NumPy kernels that run inside Spark tasks on chunks of bounded size.

They import nothing from this package and are pickled by value, so it need not be installed on executors.
"""

from pyspark import cloudpickle

from samecar.kernels import linking, resampling

for _module in (
    linking,
    resampling,
):
    cloudpickle.register_pickle_by_value(_module)
