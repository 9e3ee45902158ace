"""DuckDB statements for the run log queries in :mod:`cropweave.plans.wine`."""

from cropweave.plans.common_sql import each, build_query

_PARAMS = each(
    "max(number) FILTER (counts AND entry_kind = 'param' AND entry_key = '{0}') AS {0}",
    ("alpha", "l1_ratio"),
)
_METRICS = each(
    "max(number) FILTER (counts AND entry_kind = 'metric' AND entry_key = '{0}') AS {0}",
    ("rmse", "mae", "r2"),
)
_RUNS = rf"""entries AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, entry_kind, entry_key
                  ORDER BY logged_at DESC, entry_value DESC NULLS LAST) = 1 AS counts,
           if(regexp_full_match(entry_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(entry_value AS DOUBLE)),
              try_cast(entry_value AS DOUBLE), NULL) AS number
    FROM run_log),
runs AS (
    SELECT run_id, min(experiment) AS experiment, {_PARAMS}, {_METRICS},
           max(entry_value) FILTER (counts AND entry_kind = 'artifact' AND entry_key = 'model')
               AS model_path,
           min(logged_at) AS started_at, max(logged_at) AS ended_at
    FROM entries GROUP BY ALL)"""

RUN_LOG_SUMMARY = build_query(_RUNS, "SELECT * FROM runs")

BEST_RUNS_PER_EXPERIMENT = build_query(
    _RUNS,
    """SELECT experiment,
        row_number() OVER (PARTITION BY experiment ORDER BY rmse, run_id)::INT AS place,
        run_id, rmse, model_path, count(*) OVER (PARTITION BY experiment) AS n_runs
    FROM runs WHERE experiment IS NOT NULL AND rmse IS NOT NULL AND model_path IS NOT NULL
    QUALIFY place <= 3""",
)
