"""Credential detection and redaction, using a random forest to filter out false positives.

A broad regex extracts candidates. Spark ML fits the forest to labelled findings, and its trees are
compiled into one SQL expression, so a scan is a single pass with no shuffle or Python UDFs.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropweave.functions.common import aliased, double, let, struct
from cropweave.functions.sampling import SEED
from cropweave.llm.secret_examples import generate_synthetic_findings
from cropweave.llm.secret_features import CANDIDATE, CONTEXT_CHARS, DICTIONARY, features
from cropweave.llm.texts import with_struct_fields
from cropweave.operators.materialize import cached

N_TREES, MAX_DEPTH = 15, 8
REDACTION_MARKER = "[SECRET]"
_NODE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<vote>\S+)"
)


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL expressions mapping the feature array ``x`` to 0 or 1."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, candidate: str, before: str, after: str, path: str) -> str:
        """Build SQL for the fraction of trees that classify the candidate as a secret."""
        feature_exprs = features(
            candidate, before, after, path, self.dictionary
        ).values()
        votes = " + ".join(self.trees)
        return let(
            "x", f"array({', '.join(feature_exprs)})", f"({votes}) / {len(self.trees)}"
        )


def train_secret_forest(
    findings: DataFrame, dictionary: Sequence[str] = DICTIONARY, seed: int = SEED
) -> SecretForest:
    """Fit the forest to rows of ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``.

    Rows with a null candidate or label are dropped. Raises ``ValueError`` if no rows remain.
    """
    feature_exprs = features("candidate", "before", "after", "path", dictionary)
    labelled = findings.filter("candidate IS NOT NULL AND is_secret IS NOT NULL")
    features_df = labelled.selectExpr(
        *aliased(feature_exprs), "double(is_secret) AS label"
    )
    vectors = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(features_df)
    classifier = RandomForestClassifier(
        numTrees=N_TREES, maxDepth=MAX_DEPTH, featureSubsetStrategy="0.5", seed=seed
    )
    with cached(vectors.select("features", "label")) as training_df:
        if training_df.isEmpty():
            raise ValueError("There are no labelled findings to learn from.")
        model = classifier.fit(training_df)
    trees = (_tree_sql(_NODE.finditer(tree.toDebugString)) for tree in model.trees)
    return SecretForest(tuple(trees), tuple(dictionary))


@cache
def starter_forest(spark: SparkSession) -> SecretForest:
    """Return the default forest, trained once per session on synthetic findings."""
    return train_secret_forest(generate_synthetic_findings(spark))


def with_secrets(
    docs: DataFrame, forest: SecretForest, path: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Add ``n_candidates``, the detected ``secrets`` and the ``redacted`` text to each document.

    Each secret has ``start`` and ``stop`` offsets in code points and a ``score`` of at least
    ``min_score``. It is replaced by ``REDACTION_MARKER``, and its value is omitted from the added
    columns. ``path`` names the column holding the document's source path.

    Null text has no candidates and stays null; a null path provides no signal. Texts are not
    truncated. Rows are scored independently, so duplicates get identical results. Existing columns
    with the output names are overwritten, and empty input produces an empty result.
    """
    preceding_exprs = f"{_trailing_context('get(gaps, i - 1)')}, get(found, i - 1), {_trailing_context('gaps[i]')}"
    before = _trailing_context(f"concat_ws('', {preceding_exprs})")
    score = forest.score(
        "value", "before", f"left(gaps[i + 1], {CONTEXT_CHARS})", "doc.path"
    )
    is_secret = f"get(scores, i) >= {double(min_score)}"
    secret = struct(
        start="stops[i] - length(value)", stop="stops[i]", score="scores[i]"
    )
    secrets = f"array_compact(transform(found, (value, i) -> if({is_secret}, {secret}, NULL)))"
    replacement = f"if({is_secret}, '{REDACTION_MARKER}', get(found, i))"
    result_sql = struct(
        n_candidates="coalesce(array_size(found), 0)",
        secrets=f"coalesce({secrets}, array())",
        redacted=f"array_join(transform(gaps, (gap, i) -> concat_ws('', gap, {replacement})), '')",
    )
    bindings = {
        "doc": struct(text="text", path=f"string({path})"),
        "found": f"regexp_extract_all(doc.text, r'{CANDIDATE}', 0)",
        "gaps": f"if(size(found) = 0, array(doc.text), split(doc.text, r'{CANDIDATE}'))",
        "scores": f"transform(found, (value, i) -> {let('before', before, score)})",
        "stops": _prefix_sums(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))"
        ),
    }
    for name, expr in reversed(bindings.items()):
        result_sql = let(name, expr, result_sql)
    return with_struct_fields(
        docs, F.expr(result_sql), ["n_candidates", "secrets", "redacted"]
    )


def _tree_sql(nodes: Iterator[re.Match]) -> str:
    """Compile the next subtree to SQL, consuming its nodes in preorder."""
    node = next(nodes)
    if node["vote"]:
        return str(round(float(node["vote"])))
    left, right = _tree_sql(nodes), _tree_sql(nodes)
    return f"if(x[{node['feature']}] <= {float(node['limit'])!r}D, {left}, {right})"


def _trailing_context(text: str) -> str:
    return f"substring({text}, -{CONTEXT_CHARS})"


def _prefix_sums(values: str) -> str:
    """Build SQL that computes an array's inclusive prefix sums in O(log n) passes."""
    scan_step = "transform(sums, (total, i) -> total + coalesce(get(sums, i - shiftleft(1, bit)), 0))"
    passes = "sequence(0, int(log2(greatest(size(terms), 1))))"
    return let(
        "terms", values, f"aggregate({passes}, terms, (sums, bit) -> {scan_step})"
    )
