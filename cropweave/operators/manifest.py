"""Manifest of the scenes required for a set of polygons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cropweave.functions import cells
from cropweave.operators.materialize import collect_small
from cropweave.operators.shapes import cells_with_vertices

# At 23 intervals per year, this limit exceeds the entire satellite record.
MAX_INTERVALS = 5_000


def collect_interval_numbers(calendar: DataFrame) -> list[int]:
    """Collect the sorted ``interval_no`` values from a table with one row per interval."""
    rows = collect_small(calendar.select("interval_no"), MAX_INTERVALS, "intervals")
    return sorted(interval_no for (interval_no,) in rows)


def explode_intervals(df: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Explode each row into one row per distinct ``interval_no``."""
    intervals_sql = ", ".join(
        str(int(interval_no)) for interval_no in sorted(set(intervals))
    )
    return df.selectExpr(
        "*", f"explode(CAST(array({intervals_sql}) AS array<bigint>)) AS interval_no"
    )


def list_required_scenes(features: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """List the ``cell_name`` and ``path`` for each interval and degree cell containing a vertex."""
    return explode_intervals(cells_with_vertices(features), intervals).selectExpr(
        "*", f"{cells.cell_name()} AS cell_name", f"{cells.scene_path()} AS path"
    )
