"""Approximate word statistics that use sketches to avoid shuffling the vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id

from cropweave.functions.text import words
from cropweave.sources.tables import read_table

# 2^14 registers give a standard error below 1 percent.
DISTINCT_SKETCH_BITS = 14
# A word is frequent if its relative frequency is at least 1 / MIN_FREQUENCY_DENOMINATOR.
MIN_FREQUENCY_DENOMINATOR = 1000
# Pre-merge the per-task sketches in this many groups so that no single task merges them all.
SKETCH_MERGE_GROUPS = 1024


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact word count and approximate distinct word count per source."""
    # Hash the words first because the HLL sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(word), {DISTINCT_SKETCH_BITS})"
    return (
        _words(spark, data_dir)
        .groupBy("source")
        .agg(
            expr("count(*) AS n_words"),
            expr(f"hll_sketch_estimate({sketch}) AS n_distinct"),
        )
    )


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word with a frequency of at least 0.1%, and none below 0.05%.

    The sketch tracks enough words to keep its error below 0.025% of the total word count, so a
    threshold of 0.075% satisfies both bounds.
    """
    sketch = f"approx_top_k_accumulate(word, {16 * MIN_FREQUENCY_DENOMINATOR})"
    candidates = f"approx_top_k_estimate(approx_top_k_combine(sketch), {2 * MIN_FREQUENCY_DENOMINATOR})"
    return (
        _words(spark, data_dir)
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(expr(f"{sketch} AS sketch"), expr("count(*) AS n"))
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(lit("all"))
        .agg(expr(f"{candidates} AS candidates"), expr("sum(n) AS n_total"))
        .selectExpr("inline(candidates) AS (word, n_estimate)", "n_total")
        .filter(f"n_estimate >= 0.75D * n_total / {MIN_FREQUENCY_DENOMINATOR}")
    )


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    return documents.selectExpr(
        "coalesce(source, '') AS source", f"explode({words()}) AS word"
    )
