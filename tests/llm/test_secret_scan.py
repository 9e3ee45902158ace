"""Tests for the secret scanner. All keys and passwords are synthetic."""

import re

import pytest

from cropweave.llm import queries
from cropweave.llm.secret_examples import generate_synthetic_findings
from cropweave.llm.secret_scan import (
    REDACTION_MARKER,
    starter_forest,
    train_secret_forest,
    with_secrets,
)
from cropweave.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_query_plan, random_text
from tests.support.tables import read_rows

HEX_TOKEN = "9f3b2c71d04e58a6b1c9e7f20a4d6c83b5e1f704"
SECRET_KEY = "Zq8Lm2Xv9RtB4nWc7YkD1sHf6JpA3eUg5oTi"
PEM_BLOCK = f"-----BEGIN PRIVATE KEY-----\n{SECRET_KEY}\n{SECRET_KEY[::-1]}\n-----END PRIVATE KEY-----"
# Each case is (path, text template, value to insert, whether it is a secret in that context).
CASES = [
    ("web", 'é 😀 token = "{}" and so on', HEX_TOKEN, True),
    ("web", "fixed in commit {} today", HEX_TOKEN, False),
    ("web", "SERVICE_SECRET_ACCESS_KEY={}", SECRET_KEY, True),
    (None, "see {} there", f"ghp_{SECRET_KEY}", True),
    ("web", "key:\n{}\nend", PEM_BLOCK, True),
    ("web", 'api_key = "{}"', "your_api_key_here", False),
    ("web", 'token = "{}"  # example', SECRET_KEY, False),
    ("config/db.yml", "password: {}\n", "r7#Qx2!vLp9", True),
    ("tests/test_db.py", "password: {}\n", "r7#Qx2!vLp9", False),
    ("web", "the key {} is long", "donaudampfschifffahrtsgesellschaft", False),
    ("web", "paid by {} today", "4000123412341234", False),
]


@pytest.fixture
def forest(spark):
    return starter_forest(spark)


def test_distinguishes_secrets_from_false_positives(spark, forest):
    rows = [(path, template.format(value)) for path, template, value, _ in CASES]
    actual = with_secrets(
        create_small_df(spark, rows, "source string, text string"), forest
    ).collect()
    for row, (_, template, value, is_secret) in zip(actual, CASES, strict=True):
        assert row.n_candidates
        assert [row.text[start:stop] for start, stop, _ in row.secrets] == [
            value
        ] * is_secret
        assert row.redacted == template.format(REDACTION_MARKER if is_secret else value)


def test_accuracy_on_held_out_findings(spark, forest):
    is_correct = (
        f"({forest.score('candidate', 'before', 'after', 'path')} >= 0.5) = is_secret"
    )
    held_out_df = generate_synthetic_findings(spark, 2000, seed=7)
    assert held_out_df.selectExpr(f"avg(int({is_correct}))").first()[0] > 0.97


def test_forest_learns_custom_labels_and_rejects_unlabelled_data(spark):
    findings_df = generate_synthetic_findings(spark, 500).drop("is_secret")
    length_model = train_secret_forest(
        findings_df.selectExpr("*", "length(candidate) < 30 AS is_secret")
    )
    docs_df = documents(
        spark, [(1, f"token = {HEX_TOKEN} and your_api_key_here")], ["source"]
    )
    assert (
        with_secrets(docs_df, length_model).first().redacted
        == f"token = {HEX_TOKEN} and {REDACTION_MARKER}"
    )
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_forest(findings_df.selectExpr("*", "boolean(NULL) AS is_secret"))


def test_preserves_edge_case_rows_and_uses_no_python_udfs(spark, forest, capsys):
    extra_cols = ["source", "found", "gaps", "value", "x", "doc", "before", "i"]
    docs_df = documents(
        spark, list(enumerate(EDGE_CASE_TEXTS)) * 2, [*extra_cols, "secrets"]
    )
    scanned_df = with_secrets(docs_df, forest)
    assert scanned_df.columns == [
        "doc_id",
        "text",
        *extra_cols,
        "n_candidates",
        "secrets",
        "redacted",
    ]
    rows = scanned_df.collect()
    assert len(rows) == 20 and all(
        (row.secrets, row.redacted) == ([], row.text) for row in rows
    )
    assert not re.search("Python|Arrow", get_query_plan(scanned_df, capsys))
    assert with_secrets(documents(spark, [], ["source"]), forest).isEmpty()


def test_redacts_all_secrets_in_long_text(spark, forest):
    text = f'{random_text(1, 40)} token = "{HEX_TOKEN}"\n' * 1500
    row = with_secrets(documents(spark, [(1, text)], ["source"]), forest).first()
    assert [secret[:2] for secret in row.secrets] == [
        m.span() for m in re.finditer(HEX_TOKEN, text)
    ]
    assert row.redacted == text.replace(HEX_TOKEN, REDACTION_MARKER)


def test_redacts_only_tokens_in_sample_corpus(spark, sample_dir):
    actual = dict(
        queries.secret_findings(spark, sample_dir)
        .select("doc_id", "redacted")
        .collect()
    )
    token_pattern = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')
    rows = read_rows(sample_dir, "documents")
    assert actual == {
        row["doc_id"]: token_pattern.sub(REDACTION_MARKER, row["text"]) for row in rows
    }
