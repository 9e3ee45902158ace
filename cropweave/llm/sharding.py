"""Shuffled, stratified shards that preserve the source proportions of the corpus.

Rows are ranked within each source in seeded random order. Row r of n gets position (r + u) / n,
where u is a random per-source offset. This spreads every source evenly from 0 to 1, so any
interval, and therefore any shard or range of slots within one, has the corpus's source mixture.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from cropweave.functions.sampling import SEED, uniform
from cropweave.llm.texts import columns_except
from cropweave.operators.materialize import prepare_join_side
from cropweave.session import task_count
from cropweave.sources.tables import write_table

SLICES_PER_TASK = 32


def interleave_shards(
    df: DataFrame,
    n_shards: int,
    source: str = "source",
    key: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``shard`` and consecutive ``slot``. Shard sizes differ by at most one row.

    The result depends only on the sources, keys and seed, not on the cluster. Null is treated as
    its own source. Rows with duplicate or null keys each get a slot, but their relative order is
    nondeterministic. Text is passed through unchanged, existing columns with the output names are
    overwritten, and empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    randomized = df.select(
        struct(*columns_except(df, ["shard", "slot"])).alias("row"),
        col(source).alias("source"),
        col(key).alias("key"),
    ).selectExpr("*", f"{uniform(['key'], seed)} AS draw")
    source_offset = uniform(["source", "'phase'"], seed)
    positioned = _with_group_rank(randomized, "source", "draw", ["key"]).selectExpr(
        "row",
        "source",
        "rank AS source_rank",
        f"(rank + {source_offset}) / total AS place",
        "0 AS corpus",
    )
    ranked = _with_group_rank(positioned, "corpus", "place", ["source", "source_rank"])
    sharded = ranked.selectExpr("*", f"int(rank * {n_shards} DIV total) AS shard")
    first_rank = f"(shard * total + {n_shards - 1}) DIV {n_shards}"
    return sharded.selectExpr("row.*", "shard", f"rank - {first_rank} AS slot")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write a new directory per shard. Reading its files in name order gives rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(ordered, output_dir, partition_by="shard")


def _with_group_rank(
    df: DataFrame, group_col: str, order_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group and the group's row count, ``total``.

    ``order_col`` must lie between 0 and 1. To avoid sorting a whole group in one task, rows are
    ranked within narrow slices of that range and offset by the row count of the preceding slices.
    """
    n_slices = SLICES_PER_TASK * task_count(df.sparkSession)
    slice_key = f"struct({group_col} AS of, int({order_col} * {n_slices}) AS no)"
    sliced = df.selectExpr("*", f"{slice_key} AS slice")
    counts = sliced.groupBy("slice").agg(expr("count(*) AS n"))
    offsets = counts.selectExpr(
        "slice",
        "sum(n) OVER (PARTITION BY slice.of ORDER BY slice.no) - n AS n_before",
        "sum(n) OVER (PARTITION BY slice.of) AS total",
    )
    window_spec = f"PARTITION BY slice ORDER BY {', '.join([order_col, *tiebreakers])}"
    numbered = sliced.selectExpr("*", f"row_number() OVER ({window_spec}) AS n")
    return numbered.join(prepare_join_side(offsets), "slice").selectExpr(
        *df.columns, "n_before + n - 1 AS rank", "total"
    )
