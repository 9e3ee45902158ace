"""Count the words in text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cropweave.functions.text import python_literal, words
from cropweave.operators.materialize import checkpoint_frame
from cropweave.sources import files
from cropweave.sources.lines import read_text_blocks


def count_words(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count tokens delimited by single spaces in a text file, or in all files under a folder.

    The counts are returned as ``word`` and ``n``, and written to the folder ``output`` as lines of
    the form ``('word', 3)``. If that folder exists, the job fails before doing any work.
    """
    if files.exists(files.qualify_path(spark, output)):
        raise FileExistsError(output)
    tokens = read_text_blocks(spark, source).selectExpr(f"explode({words()}) AS word")
    counts = checkpoint_frame(tokens.groupBy("word").agg(expr("count(*) AS n")))
    pairs = counts.selectExpr(f"concat('(', {python_literal('word')}, ', ', n, ')')")
    pairs.write.mode("errorifexists").text(output)
    return counts
