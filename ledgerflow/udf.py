"""Shipping Python task code to executors.

Functions run inside ``mapInPandas`` / ``applyInPandasWithState`` are pickled
by value from the modules registered here, so executors need no installed
copy of ledgerflow.  (On a cluster, shipping the package with ``--py-files``
works as well.)
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
