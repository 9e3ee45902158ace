"""Shared helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Mapping


def double(value: float) -> str:
    """Format a double literal. Spark SQL would parse a bare ``0.5`` as a decimal."""
    return f"({float(value)!r}D)"


def struct(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    struct_args = ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    return f"named_struct({struct_args})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark does not eliminate common subexpressions inside a lambda, and may inline a column's
    expression into a lambda that uses it, where it would be evaluated for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def computed_once(**columns: str) -> str:
    """Build a select expression that adds expensive columns and evaluates them only once.

    Predicate pushdown normally copies a column's expression into the filter. Spark cannot push the
    filter below the single-row generator used here.
    """
    return f"inline(array({struct(**columns)}))"


def aliased(columns: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column names to expressions."""
    return [f"{expr} AS {name}" for name, expr in columns.items()]


def clamp(value: str, low: str, high: str) -> str:
    """Clamp ``value`` to the range ``[low, high]``."""
    return f"least(greatest({value}, {low}), {high})"


def is_finite(value: str) -> str:
    """Check that a number is neither NaN nor infinite. Null input yields null."""
    return f"abs({value}) < double('Infinity')"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``AND``."""
    return "(" + " AND ".join(conditions) + ")"
