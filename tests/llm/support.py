"""Small synthetic corpora and helpers for testing the text operators."""

from random import Random

import duckdb

from cropweave.sources.tables import create_small_df

_SYLLABLES = "an be co du el fa gi ho in ka lo mu né or pa qui ra so tü ve".split()

# Edge cases that every text operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "one two three",
    "É é \u00a0 \u2028 😀 中文 \x00 İ K Σ",
    "x" * 3000,
    "x" * 3001,
    "again and " * 400,
]


def random_words(seed, n_words):
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed, n_words):
    return " ".join(random_words(seed, n_words))


def apply_random_edits(text, n_edits, seed):
    """Apply ``n_edits`` random edits, each replacing, deleting or duplicating a word."""
    rng, words = Random(seed), text.split(" ")
    for edit_no in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"edit{seed}x{edit_no}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def documents(spark, rows, clashing=()):
    """Create a DataFrame from (id, text) pairs, adding a string column per name in ``clashing``."""
    docs = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.selectExpr("*", *(f"'kept' AS `{name}`" for name in clashing))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
