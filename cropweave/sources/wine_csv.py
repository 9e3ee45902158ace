"""Reader for the laboratory's CSV files: a header, then 11 features and a quality score per line.

Spark's CSV reader accepts ``NaN`` and ``1e3`` and reports neither line numbers nor rejection
reasons, so lines are validated against the laboratory's own number format instead.
"""

from pyspark.sql import DataFrame, SparkSession

from cropweave.functions.common import computed_once
from cropweave.schema import WINE_FEATURES
from cropweave.sources.lines import read_numbered_lines

COLUMNS = (*WINE_FEATURES, "quality")
# Valid range of the quality score, inclusive.
LOWEST_MARK, HIGHEST_MARK = 3, 9

# A number may be enclosed in double quotes and padded with spaces outside the quotes.
_NUMBER_PATTERN = r"-?[0-9]{1,18}+(?:\.[0-9]++)?"
_FIELD_PATTERN = f' *+(?:{_NUMBER_PATTERN}|"{_NUMBER_PATTERN}") *+'
_NUMERIC_ROW_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(COLUMNS) - 1}}}\z"
)
_QUALITY_PATTERN = rf'\A[ "]*0*[{LOWEST_MARK}-{HIGHEST_MARK}](?:\.0+)?[ "]*\z'


def read_wine_csv(spark: SparkSession, source: str) -> DataFrame:
    """Read a CSV file or a directory of CSV files; see :func:`parse_wine_lines`."""
    return parse_wine_lines(read_numbered_lines(spark, source))


def parse_wine_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into typed columns and a validation ``status``.

    The status is 'ok' for valid lines. Invalid lines get 'field_count', 'not_number' or
    'bad_quality', and their typed columns are null.
    """
    status_expr = f"""CASE
        WHEN text RLIKE r'{_NUMERIC_ROW_PATTERN}'
            THEN if(substring_index(text, ',', -1) RLIKE r'{_QUALITY_PATTERN}', 'ok', 'bad_quality')
        WHEN size(split(text, ',')) = {len(COLUMNS)} THEN 'not_number'
        ELSE 'field_count' END"""
    fields_expr = """if(status = 'ok', split(replace(text, '"', ''), ','), NULL)"""
    feature_exprs = [
        f"double(fields[{i}]) AS {name}" for i, name in enumerate(WINE_FEATURES)
    ]
    quality_expr = f"int(double(fields[{len(WINE_FEATURES)}])) AS quality"
    return (
        lines.filter("line_no > 1 AND text != ''")
        .selectExpr("*", computed_once(status=status_expr))
        .selectExpr("*", f"{fields_expr} AS fields")
        .selectExpr("path", "line_no", "status", *feature_exprs, quality_expr, "text")
    )
