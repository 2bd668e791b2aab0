"""Predefined queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

Analytical queries read the dataset directly. Queries that run a job first restore the dataset's tables as files in
a new scratch market, run the job there, and return its stored output; the dataset itself is never modified.

Where a query can be expressed in SQL, it is followed by a ``..._SQL`` constant in the DuckDB dialect. This is the
reference implementation, without the optimizations that make the query scale, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from barwright.queries import (
    analytics,
    learning,
    loading,
    monthly,
    quality,
    research,
    statistics,
    streams,
    symbols,
)
