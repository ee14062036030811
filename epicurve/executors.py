"""Make the library's executor-side Python code travel with its tasks.

``mapInPandas`` and ``applyInPandas`` pickle the functions they run.  By
default a function from an importable module is pickled by reference, which
needs the package installed on every executor.  Modules registered here are
pickled by value instead, so the HTML extraction and the callback operators
run on a cluster where only the driver has the package (shipping it with
``--py-files`` works as well).
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_with_tasks(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
