"""Ship Python helpers to Spark's Python workers together with the tasks that use them.

Workers on a cluster need not have this package installed. Modules registered here are
serialised by value with the UDFs that reference them, so a task carries the code it runs.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise functions of ``module_name`` by value inside UDF closures."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
