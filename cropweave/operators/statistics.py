"""Per-band statistics over pixel rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode

from cropweave.functions.common import double, struct
from cropweave.schema import MEASURED_BANDS


def aggregate_per_band(
    pixel_rows: DataFrame,
    by: Sequence[str],
    bands: Sequence[str] = MEASURED_BANDS,
    **aggs: str,
) -> DataFrame:
    """Return one row per group and ``band``, with a column for each SQL aggregate in ``aggs``.

    In each aggregate, ``{band}`` is a placeholder for the band's column. The bands are aggregated
    as columns and unpivoted afterwards, so no pixel row is duplicated.
    """
    band_structs = [
        struct(
            band=f"'{band}'",
            **{name: sql.format(band=band) for name, sql in aggs.items()},
        )
        for band in bands
    ]
    grouped = pixel_rows.groupBy(*by).agg(
        expr(f"array({', '.join(band_structs)}) AS bands")
    )
    return grouped.selectExpr(*by, "inline(bands)")


def band_histograms(
    pixel_rows: DataFrame, by: Sequence[str] = (), bands: Sequence[str] = MEASURED_BANDS
) -> DataFrame:
    """Count pixels as ``n`` per group, ``band_no`` and ``value`` (at most 65,536 rows per band)."""
    values = pixel_rows.select(*by, posexplode(array(*bands)).alias("band_no", "value"))
    grouped = values.filter("value IS NOT NULL").groupBy(*by, "band_no", "value")
    return grouped.agg(expr("count(*) AS n"))


def band_quantiles(
    pixel_rows: DataFrame,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    bands: Sequence[str] = MEASURED_BANDS,
) -> DataFrame:
    """Compute ``n_pixels`` and exact ``quantiles`` (one per probability) per group and ``band``.

    Only histograms are shuffled and sorted, which is faster than a sketch for 16-bit values.
    """
    partition_key = ", ".join([*by, "band_no"])
    cumulative = band_histograms(pixel_rows, by, bands).selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {partition_key} ORDER BY value) AS n_up_to",
        f"sum(n) OVER (PARTITION BY {partition_key}) AS n_pixels",
    )
    quantiles = [
        f"min(if(n_up_to >= {double(p)} * n_pixels, value, NULL))"
        for p in probabilities
    ]
    return (
        cumulative.groupBy(*by, "band_no", "n_pixels")
        .agg(expr(f"array({', '.join(quantiles)}) AS quantiles"))
        .select(
            *by, lit(list(bands))[col("band_no")].alias("band"), "n_pixels", "quantiles"
        )
    )
