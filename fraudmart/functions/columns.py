"""Column expression helpers shared across jobs."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def not_null_sql(*col_names: str) -> str:
    """Build a SQL predicate requiring non-null columns. Unlike ``dropna``, it is pushed down."""
    return " AND ".join(f"{name} IS NOT NULL" for name in col_names)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, using JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default).cast("string"))


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(28,2)")
