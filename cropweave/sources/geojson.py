"""Read and write GeoJSON mask files as feature rows, using Spark's built-in JSON functions.

Each file is first split into one JSON string per feature. These are repartitioned and parsed
individually, so a large file does not cause a straggler task and an invalid feature does not affect
the others.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cropweave.functions import crs, geometry
from cropweave.functions.common import computed_once, struct
from cropweave.operators.materialize import checkpoint_frame
from cropweave.session import task_count
from cropweave.sources import files

FEATURE_KEY = ("path", "feature_index")
# Output files roll over at about this size, so that each can be read back as one document.
MAX_FILE_BYTES = 64 * 2**20

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false')"
_COLLECTION_SCHEMA = "struct<type: string, crs: string, features: array<string>>"
_FEATURE_SCHEMA = "properties variant, geometry variant"
_COORDINATES_TYPE = "array<array<array<array<double>>>>"
# Matches JSON strings and booleans. These are replaced with null, which is invalid for x or y but
# ignored for a third coordinate.
_NON_NUMERIC_PATTERN = r"""r'"(?:[^"\\]|\\.)*+"|true|false'"""


class MaskFiles(NamedTuple):
    """Parse result: valid ``features``, and ``refused`` files and features with a ``reason``."""

    features: DataFrame
    refused: DataFrame


def read_geojson(spark: SparkSession, folder: str, suffix: str = "") -> MaskFiles:
    """Read every file in a folder as a FeatureCollection; see :func:`parse_geojson`."""
    return parse_geojson(files.read_texts(files.list_files(spark, folder, suffix)))


def parse_geojson(contents_df: DataFrame) -> MaskFiles:
    """Parse FeatureCollections from rows of ``path`` and ``content``.

    Each feature has its ``feature_index`` in the file, ``class_code`` from the integer property
    ``id``, ``label`` from the string property of the same name, and its ``geometry``. A rejected
    file has a null ``feature_index``.
    """
    # Spark ignores content after a JSON value, so append a sentinel to detect trailing content.
    with_sentinel = """concat('[', content, ', {"type": "end of file"}]')"""
    crs_name = "get_json_object(parsed[0].crs, '$.properties.name')"
    file_error = f"""CASE
        WHEN (size(parsed) = 2 AND get(parsed, 1).type = 'end of file') IS NOT TRUE
            THEN 'not_one_json_object'
        WHEN NOT parsed[0].type <=> 'FeatureCollection' OR parsed[0].features IS NULL
            THEN 'not_a_feature_collection'
        WHEN parsed[0].crs IS NOT NULL AND ({crs.is_lon_lat(crs_name)}) IS NOT TRUE
            THEN 'not_lon_lat'
        END"""
    features_df = (
        contents_df.selectExpr(
            "path",
            computed_once(
                parsed=f"from_json({with_sentinel}, 'array<{_COLLECTION_SCHEMA}>', {_STRICT_JSON_OPTIONS})"
            ),
        )
        .selectExpr("path", "parsed", f"{file_error} AS file_defect")
        .selectExpr(
            "path",
            "file_defect",
            "posexplode(if(file_defect IS NULL, parsed[0].features, array(NULL))) AS (place, text)",
        )
        .repartition(task_count(contents_df.sparkSession), "path", "place")
        .selectExpr("*", computed_once(feature=f"from_json(text, '{_FEATURE_SCHEMA}')"))
        .selectExpr("path", "file_defect", "place", computed_once(**_feature_columns()))
    )
    validated_df = checkpoint_frame(
        features_df.selectExpr(
            "path",
            "if(file_defect IS NULL, place, NULL) AS feature_index",
            "class_code",
            "label",
            "geometry",
            f"coalesce(file_defect, {geometry.invalid_reason()}) AS reason",
        )
    )
    return MaskFiles(
        features=validated_df.filter("reason IS NULL").drop("reason"),
        refused=validated_df.filter("reason IS NOT NULL").select(
            *FEATURE_KEY, "reason"
        ),
    )


def _feature_columns() -> dict[str, str]:
    def typed_property_sql(name: str, json_type: str, sql_type: str) -> str:
        value = f"try_variant_get(feature.properties, '$.{name}')"
        has_type = f"schema_of_variant({value}) = '{json_type}'"
        return f"if({has_type}, try_cast({value} AS {sql_type}), NULL)"

    def point_sql(position: str) -> str:
        return struct(x=f"get({position}, 0)", y=f"get({position}, 1)")

    geometry_type = "try_variant_get(feature.geometry, '$.type', 'string')"
    coords = "to_json(try_variant_get(feature.geometry, '$.coordinates'))"
    nested = f"CASE {geometry_type} WHEN 'Polygon' THEN concat('[', {coords}, ']') ELSE {coords} END"
    positions = f"from_json(regexp_replace({nested}, {_NON_NUMERIC_PATTERN}, 'null'), '{_COORDINATES_TYPE}')"
    return {
        "class_code": typed_property_sql("id", "BIGINT", "int"),
        "label": typed_property_sql("label", "STRING", "string"),
        "geometry": struct(
            type=geometry_type, polygons=geometry.map_polygons(positions, point_sql)
        ),
    }


def write_geojson(shapes_df: DataFrame, properties: Sequence[str], folder: str) -> None:
    """Write lon/lat geometries to a new folder as size-limited FeatureCollection files."""
    folder = files.qualify_path(shapes_df.sparkSession, folder)
    files.create_folder(folder, exist_ok=False)
    positions = geometry.map_polygons(
        "geometry.polygons", lambda p: f"array({p}.x, {p}.y)"
    )

    def feature_sql(coordinates: str) -> str:
        feature = struct(
            type="'Feature'",
            properties=f"struct({', '.join(properties)})",
            geometry=struct(type="geometry.type", coordinates=coordinates),
        )
        return f"to_json({feature}, map('ignoreNullFields', 'false'))"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = (
            feature for batch in batches for feature in batch["text"].to_pylist()
        )
        for file_index, first_feature in enumerate(features):
            name = f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}"
            with files.create_file(f"{folder}/{name}.geojson") as stream:
                _write_collection(stream, name, first_feature, features)
            yield pa.record_batch({"name": [name]})

    json_sql = f"if(geometry.type = 'Polygon', {feature_sql(f'{positions}[0]')}, {feature_sql(positions)})"
    written_df = shapes_df.selectExpr(f"binary({json_sql}) AS text").mapInArrow(
        write_partition, "name string"
    )
    written_df.write.format("noop").mode("append").save()


def _write_collection(
    stream: pa.NativeFile, name: str, first_feature: bytes, remaining: Iterator[bytes]
) -> None:
    """Write features until ``MAX_FILE_BYTES`` is reached, leaving the rest in ``remaining``."""
    crs_json = f'{{"type": "name", "properties": {{"name": "{crs.CRS84}"}}}}'
    header = f'{{"type": "FeatureCollection", "name": "{name}", "crs": {crs_json}, "features": [\n'
    n_bytes = stream.write(header.encode() + first_feature)
    while n_bytes < MAX_FILE_BYTES and (feature := next(remaining, None)) is not None:
        n_bytes += stream.write(b",\n" + feature)
    stream.write(b"\n]}\n")
