"""Serialization support for NumPy functions that run on executors."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Routine = TypeVar("Routine", bound=Callable)


def runs_in_tasks(function: Routine) -> Routine:
    """Register the function's module to be pickled by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
