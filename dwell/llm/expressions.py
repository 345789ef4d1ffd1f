"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it.

    Inside the lambda of a higher-order function a plain expression would be computed again for every element.
    """
    return F.transform(F.array(value), lambda v: use(v))[0]
