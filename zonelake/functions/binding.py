"""Helpers that bind intermediate values within an expression to avoid re-evaluation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `body`.

    Spark re-evaluates an expression each time it appears in a filter, a branch or a lambda. This
    avoids repeating expensive work, such as parsing a document.
    """
    return F.get(F.transform(F.array(value), body), 0)


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Unlike `struct.*`, this avoids re-evaluation even when a downstream filter uses a field.
    """
    return F.inline(F.array(struct))
