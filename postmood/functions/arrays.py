"""Array expressions that process each document within its row to avoid a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``select`` expression so downstream steps do not recompute it.

    Catalyst inlines projected expressions into filters during predicate pushdown. A single-row
    generator blocks that pushdown without changing the result.
    """
    return F.stack(F.lit(1), value)


def count_terms(terms: Column | str) -> Column:
    """Return an array's term frequencies as ``(term, count)`` structs, sorted by term."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def mark_run_end(term: Column, index: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(sorted_terms, index + 1)), index)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
                return F.struct(
                    F.get(sorted_terms, end).alias("term"), length.alias("count")
                )

            return F.transform(run_ends, encode_run)

        return let(
            F.array_compact(F.transform(sorted_terms, mark_run_end)), encode_runs
        )

    return let(F.sort_array(terms), run_length_encode)
