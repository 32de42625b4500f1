"""Ship modules whose functions run inside Python tasks by value.

Functions passed to ``mapInPandas`` / ``applyInPandas`` are pickled by
reference to their module, so executors would need this package installed.
Registering the module with PySpark's cloudpickle sends its code with the
task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
