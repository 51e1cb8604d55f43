"""Number of tasks for joins of large tables.

Adaptive execution merges shuffle partitions by their compressed size.  Rows of
a few ids compress so well that one task then gets millions of them, whose
sorts and hash tables take gigabytes.  Partitions with a count of their own are
not merged, so a task's memory stays the same however large the table is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks get about ``rows_per_task`` rows of the table each; counts its rows."""
    return max(1, math.ceil(df.count() / rows_per_task))
