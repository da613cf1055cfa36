"""Let Python workers run this package's task functions without installing it.

Functions that Spark runs inside Python workers (Arrow-batched scoring and
parsing) are pickled by value instead of by module reference, so executors
need only the common libraries (NumPy, pandas, PyArrow), not ``cadenza``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
