"""DuckDB statements for the streaming query results after all input has been processed."""

from cropweave.plans.common_sql import ALL_TILES, LABELLED, PIXELS, WORDS, build_query
from cropweave.plans.crop_maps_sql import MUNICIPALITY_SOY_AREA

WORD_COUNTS = build_query(WORDS, "SELECT word, count(*) AS n FROM words GROUP BY ALL")

FAULTS_PER_DAY = """
SELECT make_timestamp(epoch_us(seen_at))::DATE AS fault_day,
       coalesce(status::VARCHAR, 'connection') AS kind,
       count(*) AS n_faults, count(*) FILTER (attempt > 1) AS n_retries
FROM (SELECT DISTINCT path, attempt, status, seen_at FROM archive_faults) GROUP BY ALL"""

RUN_PROGRESS = """
SELECT run_id,
       [entry[2] FOR entry IN [['param', 'alpha'], ['param', 'l1_ratio'], ['metric', 'mae'],
                               ['artifact', 'model'], ['metric', 'r2'], ['metric', 'rmse']]
        IF NOT coalesce(list_contains(logged, entry), false)] AS missing,
       len(missing) = 0 AS finished, last_logged_at
FROM (SELECT run_id, list([entry_kind, entry_key]) FILTER (entry_value IS NOT NULL) AS logged,
             max(logged_at) AS last_logged_at
      FROM run_log GROUP BY ALL)"""

TRAINING_PIXEL_TOTALS = build_query(
    LABELLED,
    """SELECT interval_no, label, count(*) AS n_labelled, count(DISTINCT tile_id) AS n_tiles,
        count(DISTINCT feature_id) AS n_features, sum(nir)::BIGINT AS nir_sum
    FROM labelled GROUP BY ALL""",
)

LATEST_CLEAR_MOSAIC = build_query(
    ALL_TILES,
    PIXELS,
    """SELECT cell_name, tile_col, tile_row, row_index, column_index, interval_no, tile_id,
        blue, green, red, nir, swir1, swir2
    FROM pixels WHERE is_clear
    QUALIFY row_number() OVER (PARTITION BY cell_name, tile_col, tile_row, row_index, column_index
                               ORDER BY interval_no DESC, loaded_at DESC, tile_id DESC) = 1""",
)

MUNICIPALITY_SOY_COUNTS = f"""
SELECT zone_id, interval_no, n_clear, n_soy FROM ({MUNICIPALITY_SOY_AREA})"""
