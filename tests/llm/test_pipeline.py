"""End-to-end tests for the corpus pipeline. The documents and the secret token are synthetic."""

import pytest

import corpus_pipeline
from cropweave.llm.queries import TABLE_SCHEMAS, read_corpus_table
from cropweave.llm.secret_scan import REDACTION_MARKER
from cropweave.operators.materialize import materialize_parquet
from cropweave.sources.tables import create_small_df
from tests.llm.support import apply_random_edits, random_text

TOKEN = "9f3b2c71d04e58a6b1c9e7f20a4d6c83b5e1f704"
CLEAN_DOCS = {n: random_text(n, 150) for n in range(60)} | {60: random_text(60, 20_000)}
BLANK_DOCS = {61: None, 62: ""}
LOW_QUALITY_DOCS = {
    n: random_text(n, 150).replace(" ", "$$$ ") for n in range(100, 120)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: apply_random_edits(CLEAN_DOCS[2], 1, 1)}
CONTAMINATED_DOCS = {300: f"{random_text(300, 100)} {random_text(999, 12)}"}
DOCS_WITH_SECRETS = {400: f'{random_text(400, 150)} token = "{TOKEN}"'}


def write_corpus(spark, output_dir, texts, labels):
    tables = {
        "documents": [
            (doc_id, text, None, None, text and len(text) or 0)
            for doc_id, text in texts
        ],
        "labels": labels,
        "benchmark": [(0, random_text(999, 30))],
    }
    for name, rows in tables.items():
        schema = TABLE_SCHEMAS.get(name, "item_id bigint, text string")
        create_small_df(spark, rows, schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [
        *(
            CLEAN_DOCS
            | BLANK_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in [*CLEAN_DOCS, *list(LOW_QUALITY_DOCS)[:15]]
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


def test_each_stage_affects_only_its_target_documents(spark, corpus_dir):
    extra_cols = [
        f"0 AS {name}"
        for name in ("row", "predicted", "component_id", "document", "secrets")
    ]
    docs_df = read_corpus_table(spark, corpus_dir, "documents").selectExpr(
        "*", *extra_cols
    )
    blank_df = docs_df.filter(docs_df.doc_id.isin(*BLANK_DOCS))
    expected, input_dtypes = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | DOCS_WITH_SECRETS,
        docs_df.dtypes,
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped in zip(
        filters, (LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}), strict=True
    ):
        docs_df = materialize_parquet(stage(spark, docs_df, corpus_dir), name)
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        }
        if name == "secrets":
            expected[400] = expected[400].replace(TOKEN, REDACTION_MARKER)
        if name == "quality":
            # The model's bias may filter out blank texts; restore them to test the later stages.
            docs_df = docs_df.filter("text != ''").union(blank_df)
        assert dict(docs_df.select("doc_id", "text").collect()) == expected | BLANK_DOCS
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
    first_pieces_df = (
        pack(spark, docs_df, corpus_dir)
        .selectExpr("inline(pieces)")
        .filter("start = 0")
    )
    assert sorted(piece.doc_id for piece in first_pieces_df.collect()) == sorted(
        [*expected, *BLANK_DOCS]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
