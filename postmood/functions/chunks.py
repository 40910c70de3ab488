"""Expressions that assign rows numbered 1 to ``row_count`` to contiguous, 1-based chunks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def contiguous_chunk(row_num: Column, row_count: int, chunks: int) -> Column:
    """Assign ``row_count // chunks`` rows to each chunk, adding the remainder to the last."""
    chunk_size = row_count // chunks
    if chunk_size == 0:
        return F.lit(chunks)
    return F.least(F.ceil(row_num / chunk_size), F.lit(chunks)).cast("int")


def balanced_chunk(row_num: Column, row_count: int, chunks: int) -> Column:
    """Assign rows to chunks whose sizes differ by at most one, with the larger chunks first."""
    size, remainder = divmod(row_count, chunks)
    if size == 0:
        return row_num.cast("int")
    return F.greatest(
        F.ceil(row_num / (size + 1)), F.ceil((row_num - remainder) / size)
    ).cast("int")
