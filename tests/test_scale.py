"""Scalability tests covering data skew, batch boundaries and query plans."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from cropweave.functions import contacts
from cropweave.operators import box_join, overlay, shapes
from cropweave.plans import crop_maps, labels, zones
from tests.support.stages import stages_run
from tests.support.tables import (
    ALL_SOY_FOREST,
    PIXEL_SIZE,
    make_box,
    make_feature,
    make_df,
    make_polygon,
    make_ring,
    make_tile,
    write_tables,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_near_duplicate_fields_avoid_pairwise_comparison(spark):
    near_duplicates = [
        make_polygon(make_box(i * 1e-8, 0, 0.01, 0.01 + i * 1e-8))
        for i in range(20_000)
    ]
    adjacent = make_polygon(make_box(0.01, 0, 0.02, 0.01))
    disjoint = make_polygon(make_box(0.021, 0, 0.03, 0.01))
    fields = [
        make_feature(i, geometry)
        for i, geometry in enumerate([disjoint, adjacent, *near_duplicates])
    ]
    blocks = shapes.group_connected_features(make_df(spark, "field_labels", fields))
    assert dict(blocks.groupBy("block_id").count().collect()) == {0: 1, 1: 20_001}


@pytest.mark.parametrize(
    ("gap", "blocks"), [(1e-5, {0: 10_000, 1: 10_000}), (-1e-5, {0: 20_000})]
)
def test_dense_clusters_in_same_cell_avoid_pairwise_comparison(spark, gap, blocks):
    rng = random.Random(4)

    def make_triangle(i):
        vertices = [(0.01, 0), (0, 0.01), (0.01, 0.01) if i % 2 else (0, 0)]
        return make_ring(
            [(x + gap * (i % 2) + rng.uniform(0, 1e-6), y) for x, y in vertices]
        )

    fields = [make_feature(i, make_polygon(make_triangle(i))) for i in range(20_000)]
    actual = shapes.group_connected_features(make_df(spark, "field_labels", fields))
    assert dict(actual.groupBy("block_id").count().collect()) == blocks


def test_group_intersection_matches_pairwise_comparison(monkeypatch):
    rng = random.Random(5)

    def make_group(polygons):
        return contacts.Group.of(pa.array(polygons))

    def make_triangles():
        x = rng.randrange(12)
        y = rng.randrange(12)
        size = rng.choice([2, 5, 12])
        vertices = [
            (x + rng.randrange(size), y + rng.randrange(size)) for _ in range(9)
        ]
        return [[make_ring(rng.sample(vertices, 3))] for _ in range(4)]

    cases = [(make_triangles(), make_triangles()) for _ in range(150)]
    expected = [
        any(make_group([a]).meets(make_group([b])) for a in left for b in right)
        for left, right in cases
    ]
    monkeypatch.setattr(contacts, "_FEW_PAIRS", 1)
    assert [
        make_group(left).meets(make_group(right)) for left, right in cases
    ] == expected
    with_hole = [make_box(0, 0, 9, 9), make_box(2, 2, 7, 7)]
    inside_hole = [make_box(3, 3, 4, 4)]
    assert not make_group([with_hole]).meets(make_group([inside_hole]))
    assert make_group([with_hole]).meets(
        make_group([inside_hole, [make_box(1, 1, 1.5, 1.5)]])
    )


def test_full_size_tile_with_many_zones_is_clipped_in_batches(spark, tmp_path, capsys):
    strips = [make_polygon(make_box(i, -256, i + 1, 0, PIXEL_SIZE)) for i in range(64)]
    data_dir = write_tables(
        tmp_path,
        raster_tiles=[make_tile(1, size=(256, 256))],
        municipalities=[
            {"zone_id": i, "geometry": strip} for i, strip in enumerate(strips)
        ],
    )
    clipped = zones.municipality_clip(spark, data_dir)
    assert re.search(r"\) MapInArrow\nInput .*masks#", get_query_plan(clipped, capsys))
    assert clipped.groupBy("n_inside").count().collect() == [(256, 64)]


def make_small_zones(spark, n_zones):
    """Build zones that each overlap 3x3 grid cells at the finest resolution."""
    square = make_polygon(make_box(0.01, 0.01, 0.03, 0.03))
    rows = [{"zone_id": i, "geometry": square} for i in range(n_zones)]
    return make_df(spark, "municipalities", rows)


def make_tiles_in_small_zones(spark):
    return make_df(
        spark,
        "raster_tiles",
        [make_tile(i, col=i, origin=(0.02, 0.02)) for i in range(3)],
    )


def shuffle_records_per_zone(spark, n_zones=100):
    with stages_run(spark) as stages:
        masks = overlay.pixel_masks(
            make_tiles_in_small_zones(spark), make_small_zones(spark, n_zones)
        )
    assert masks.rows.count() == 3 * n_zones
    return max(stage.shuffleWriteRecords() for stage in stages) / n_zones


def test_small_zone_outline_is_shuffled_once(spark):
    assert shuffle_records_per_zone(spark) == 1


def test_small_zones_use_fine_cells_when_coarse_cell_exceeds_tile_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(box_join, "MAX_BOXES_PER_CELL", 2)
    assert shuffle_records_per_zone(spark) == 9


def test_outlines_skip_repartition_when_partitions_cover_half_the_cores(
    spark, tmp_path, capsys
):
    n_files = (spark.sparkContext.defaultParallelism + 1) // 2
    writer = (
        make_small_zones(spark, n_files)
        .coalesce(1)
        .write.option("maxRecordsPerFile", 1)
    )
    writer.parquet(f"{tmp_path}/zones")
    outlines = overlay.to_outlines(spark.read.parquet(f"{tmp_path}/zones"))
    assert "Exchange" not in get_query_plan(outlines, capsys)


def test_masks_are_aggregated_in_one_shuffle(spark):
    tiles = make_tiles_in_small_zones(spark)
    masks = overlay.pixel_masks(tiles, make_small_zones(spark, 100))
    with stages_run(spark) as stages:
        overlay.clip_tiles(tiles, masks, keep=["zone_id", "tile_id"])
    # Ignore the shuffle that sizes the mask lists, which writes one partial sum per task.
    shuffle_records = [
        s.shuffleWriteRecords()
        for s in stages
        if s.shuffleWriteRecords() > s.numTasks()
    ]
    assert shuffle_records == [300]


def test_clipping_handles_duplicate_and_incomplete_rows(spark, tmp_path):
    top_row = make_polygon(make_box(0, -1, 2, 0, PIXEL_SIZE))
    zone_rows = [
        (1, top_row),
        (1, top_row),
        (None, top_row),
        (2, None),
        (3, make_polygon()),
    ]
    data_dir = write_tables(
        tmp_path,
        raster_tiles=[
            *[make_tile(1, size=(2, 2))] * 2,
            make_tile(2, size=(2, 2), crs=None),
            make_tile(None, size=(2, 2), nir=[7]),
        ],
        municipalities=[
            {"zone_id": zone_id, "geometry": geometry}
            for zone_id, geometry in zone_rows
        ],
    )
    clipped = zones.municipality_clip(spark, data_dir).collect()
    assert Counter((row.zone_id, row.tile_id, *row.nir) for row in clipped) == {
        (1, 1, 1, 1, None, None): 4,
        (None, 1, 1, 1, None, None): 2,
        (1, None, 7, None, None, None): 2,
        (None, None, 7, None, None, None): 1,
    }


@pytest.mark.parametrize(
    ("query", "bands"),
    [
        (labels.label_rasterize, set()),
    ],
)
def test_scan_prunes_unused_band_columns(spark, awkward_dir, capsys, query, bands):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", get_query_plan(query(spark, awkward_dir), capsys))
    )
    assert set(re.findall(r"(\w+):array<int>", read_schemas)) == bands


def count_band_shuffles(df, capsys):
    exchange_inputs = re.findall(
        r"\) \w*Exchange\nInput .*", get_query_plan(df, capsys)
    )
    return sum("swir2#" in columns for columns in exchange_inputs)


def test_bands_are_not_shuffled_when_joining_small_masks(
    spark, awkward_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        count_band_shuffles(crop_maps.municipality_soy_area(spark, awkward_dir), capsys)
        == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        crop_maps.confusion_matrix,
        crop_maps.municipality_soy_area,
        zones.municipality_band_statistics,
    ],
)
def test_bands_are_shuffled_once_when_joining_large_masks(
    spark, awkward_dir, nothing_fits_broadcast, capsys, query
):
    assert count_band_shuffles(query(spark, awkward_dir), capsys) == 1


def test_accuracy_handles_duplicate_and_incomplete_rows(
    spark, tmp_path, nothing_fits_broadcast
):
    top_row = make_polygon(make_box(0, -1, 4, 0, PIXEL_SIZE))
    data_dir = write_tables(
        tmp_path,
        raster_tiles=[
            *[make_tile(1)] * 2,
            make_tile(2, crs=None),
            make_tile(3, nir=None),
            make_tile(4, interval_no=None, nir=[1]),
            make_tile(5, n_cols=None),
            make_tile(6, col=9),
            make_tile(7, col=9, n_cols=0),
        ],
        field_labels=[
            *[make_feature(1, top_row)] * 3,
            make_feature(None, top_row, class_code=0),
            make_feature(2, top_row, class_code=None),
            make_feature(3, None),
        ],
        forest_nodes=ALL_SOY_FOREST,
    )
    expected_metrics = (3 / 4, 3 / 4, 1.0, 6 / 7)
    report = crop_maps.accuracy_by_interval(spark, data_dir).collect()
    assert Counter(report) == Counter(
        [(662, 32, *expected_metrics), (None, 4, *expected_metrics)]
    )
