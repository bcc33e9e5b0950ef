"""Event payload parsing.

An event's ``parameters`` string holds fields separated by ``||``:
answer-like events carry ``variable||value||row``, question-state events
``variable||row``. The value itself may contain ``||``, so the first part is
the variable, the last part the row and everything between, joined back with
``||``, the value.

Splitting by a pattern takes most of the time of jobs that read payloads, so the
parts are cut out by position. Only where three bars in a row leave open which
two of them separate, the payload is split from the left.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"
SEPARATOR_REGEX = r"\|\|"


def payload_parts(parameters: Column) -> Column:
    """All ``||``-separated parts, trailing empty parts included."""
    return F.split(parameters, SEPARATOR_REGEX, -1)


def has_parts(parameters: Column, n: int) -> Column:
    """Whether a payload has at least two or three parts."""
    rest = F.substring(parameters, F.instr(parameters, SEPARATOR) + len(SEPARATOR), F.length(parameters)) if n == 3 else parameters
    return F.contains(parameters, F.lit(SEPARATOR)) & F.contains(rest, F.lit(SEPARATOR))


def first_part(parameters: Column) -> Column:
    return F.substring_index(parameters, SEPARATOR, 1)


def payload_columns(parameters: Column) -> dict[str, Column]:
    """``variable``, ``value`` and ``row`` columns; empty parts become null.

    One part gives only a variable; two parts a variable and a row; three or
    more add the inner parts as the value. A null payload gives three nulls.
    """
    parts = payload_parts(parameters)
    n = F.size(parts)
    split_row = F.when(n >= 2, F.nullif(F.element_at(parts, -1), F.lit("")))
    split_value = F.when(
        n >= 3,
        F.nullif(F.array_join(F.slice(parts, F.lit(2), n - F.lit(2)), SEPARATOR), F.lit("")),
    )
    first, last = first_part(parameters), F.substring_index(parameters, SEPARATOR, -1)
    inner = F.length(parameters) - F.length(first) - F.length(last) - 2 * len(SEPARATOR)
    value = F.when(inner > 0, F.substring(parameters, F.length(first) + len(SEPARATOR) + 1, inner))
    row = F.when(F.contains(parameters, F.lit(SEPARATOR)) & (last != ""), last)
    unclear = F.contains(parameters, F.lit("|||"))
    return {
        "variable": F.when(first != "", first),
        "value": F.when(unclear, split_value).otherwise(value),
        "row": F.when(unclear, split_row).otherwise(row),
    }
