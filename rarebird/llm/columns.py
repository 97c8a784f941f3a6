"""Extra columns that operators pass on untouched, whatever their names."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_extra_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator name its working columns with a leading ``_``.

    Columns of its input that are named like that have another name while it
    works, and their own again in its result.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        other = {c: f"extra column {k}" for k, c in enumerate(docs.columns) if c.startswith("_")}
        named = lambda value: other.get(value, value) if isinstance(value, str) else value
        result = operator(docs.withColumnsRenamed(other), *map(named, args), **{k: named(v) for k, v in options.items()})
        return result.withColumnsRenamed({new: old for old, new in other.items()})

    return run
