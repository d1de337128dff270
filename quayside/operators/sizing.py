"""Task sizing for stages that hold their rows in memory.

By default, Spark uses a fixed number of shuffle partitions and coalesces them by compressed size.
Narrow rows are many times larger in a sort or hash table, so these stages are sized by row count.
"""

import math

ROWS_PER_TASK = 500_000


def get_task_count(row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    return max(1, math.ceil(row_count / ROWS_PER_TASK))
