"""Synthetic training data to bootstrap the secret scanner until reviewed findings are available.

Every value is generated from a row number. None is, or ever was, a working credential.
"""

from collections.abc import Sequence
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from cropweave.functions.common import struct
from cropweave.functions.sampling import SEED
from cropweave.llm.secret_features import DICTIONARY

_HEX = "0123456789abcdef"
_BASE62 = ascii_letters + digits

# Context before a candidate.
_KEY_NAMES = [
    *(
        'token = "',
        "API_KEY=",
        '"client_secret": "',
        "Authorization: Bearer ",
        "secret_key: ",
    ),
    *("export ACCESS_TOKEN=", "my key is ", "?apikey=", "use the token ", 'auth = "'),
]
_PASSWORD_NAMES = [
    'password = "',
    "DB_PASSWORD=",
    "passwd: ",
    '"pwd": "',
    "passphrase=",
]
_NON_SECRET_NAMES = [
    *(
        "commit ",
        "sha256: ",
        'checksum = "',
        '"integrity": "',
        "request id: ",
        "md5=",
        'ETag: "',
    ),
    *("data:image/png;base64,", 'public_key = "', "trace_id=", 'revision = "'),
]
_PROSE = ["", "and then ", "see also ", "it ended.\n", "as in ", "| ", "number ("]
_OTHER_NAMES = ['name = "', "title: ", "class=", '"value": "']
# Context after a candidate.
_ENDINGS = ['"', "", '",\n', " and so on", "\n", ". Then"]
_DISCLAIMER_ENDINGS = ['"  # example', " (dummy value)", '" // fake', " # sample only"]

_PLAIN_PATHS = [
    "src/main.py",
    "web",
    "forum",
    "notes.txt",
    "lib/client.js",
    "crawl/part7",
    "",
]
_SETTINGS_PATHS = [".env", "config/prod.yml", "deploy/secrets.json", "app/settings.py"]
_SAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "fixtures/users.json",
]
_REAL_PATHS = _PLAIN_PATHS + _SETTINGS_PATHS
_ANY_PATH = _REAL_PATHS + _SAMPLE_PATHS
_SYLLABLES = (
    "an ble ch de eau en er ge heit in ing ion la ment ou que re sch st th ung".split()
)


def generate_synthetic_findings(
    spark: SparkSession, n_rows: int = 8000, seed: int = SEED
) -> DataFrame:
    """Generate rows of ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``."""
    variants = _finding_variants_sql()
    cases = " ".join(
        f"WHEN {index} THEN {variant}" for index, variant in enumerate(variants)
    )
    seeded_df = spark.range(0, n_rows, numPartitions=1).selectExpr(
        "id", f"xxhash64(id, {seed}) AS luck"
    )
    return seeded_df.selectExpr(
        f"inline(transform(array(id % {len(variants)}), n -> CASE n {cases} END))"
    )


def _finding_variants_sql() -> list[str]:
    """Return one SQL expression per finding variant."""
    hexadecimal = _random_string(_HEX, 24, 64)
    hexadecimal = f"if({_number('case', 4)} = 0, upper({hexadecimal}), {hexadecimal})"
    random_key = _random_string(_BASE62 + "+/_-", 20, 64)
    uuid = f"regexp_replace({_random_string(_HEX, 32, 32)}, '^(.{{8}})(....)(....)(....)', '$1-$2-$3-$4-')"
    prefix = _random_choice(
        ["ghp_", "sk_live_", "xoxb-", "AIza", "glpat-", "eyJ"], "prefix"
    )
    service_key = f"{prefix} || {_random_string(_BASE62, 20, 120)}"
    aws_key = f"'AKIA' || {_random_string(ascii_uppercase + '234567', 16, 16)}"
    pem_key = (
        f"'-----BEGIN PRIVATE KEY-----' || {_random_string(_BASE62 + '+/', 120, 400)}"
    )
    password = _random_string(_BASE62 + digits + "!#$%&*?@", 8, 20)
    words = _random_array(DICTIONARY, 2, 5)
    identifier = f"array_join({words}, {_random_choice(['_', '-', '/', ''], 'joint')})"
    camel_case = f"array_join(transform({words}, word -> initcap(word)), '')"
    long_word = f"array_join({_random_array(_SYLLABLES, 4, 12)}, '')"
    fill_pattern = _random_choice(["x", "X", "0", "-", "_", "ab", "x1"], "mark")
    placeholder = f"repeat({fill_pattern}, 8 + {_number('repeats', 33)})"
    number = _random_string(digits, 12, 24)
    mixed_contexts = _KEY_NAMES + _PASSWORD_NAMES + _OTHER_NAMES + 2 * _PROSE
    return [
        _finding_sql(True, hexadecimal, _KEY_NAMES),
        _finding_sql(True, hexadecimal, _KEY_NAMES + _PASSWORD_NAMES, _PLAIN_PATHS),
        _finding_sql(True, random_key, _KEY_NAMES),
        _finding_sql(True, random_key, _PROSE + _OTHER_NAMES, _SETTINGS_PATHS),
        _finding_sql(True, uuid, _KEY_NAMES),
        _finding_sql(True, service_key, mixed_contexts),
        _finding_sql(True, aws_key, [*mixed_contexts, *4 * ["aws_access_key_id = "]]),
        _finding_sql(True, pem_key, _PROSE),
        _finding_sql(True, password, _PASSWORD_NAMES, _REAL_PATHS),
        _finding_sql(False, password, _PASSWORD_NAMES, _SAMPLE_PATHS),
        _finding_sql(False, random_key, _KEY_NAMES, endings=_DISCLAIMER_ENDINGS),
        _finding_sql(False, random_key, _NON_SECRET_NAMES),
        _finding_sql(
            False, random_key, _PROSE + _OTHER_NAMES, _PLAIN_PATHS + _SAMPLE_PATHS
        ),
        _finding_sql(False, hexadecimal, _NON_SECRET_NAMES + _PROSE),
        _finding_sql(False, uuid, _NON_SECRET_NAMES + _PROSE),
        _finding_sql(False, identifier, mixed_contexts),
        _finding_sql(
            False,
            f"upper({identifier}) || {_random_choice(['', '2', '123'], 'end')}",
            mixed_contexts,
        ),
        _finding_sql(False, camel_case, mixed_contexts),
        _finding_sql(False, long_word, mixed_contexts),
        _finding_sql(False, placeholder, mixed_contexts),
        _finding_sql(False, number, _PROSE + _OTHER_NAMES + _NON_SECRET_NAMES),
    ]


def _finding_sql(
    is_secret: bool,
    candidate: str,
    leading_contexts: Sequence[str],
    paths: Sequence[str] = _ANY_PATH,
    endings: Sequence[str] = _ENDINGS,
) -> str:
    return struct(
        candidate=candidate,
        before=_random_choice(leading_contexts, "before"),
        after=_random_choice(endings, "after"),
        path=_random_choice(paths, "path"),
        is_secret=str(is_secret),
    )


def _number(salt: str, upper_bound: int, index: str = "0") -> str:
    return f"int(pmod(xxhash64(luck, '{salt}', {index}), {upper_bound}))"


def _random_choice(choices: Sequence[str], salt: str, index: str = "0") -> str:
    literals = ", ".join(f"'{choice}'" for choice in choices)
    return f"array({literals})[{_number(salt, len(choices), index)}]"


def _random_array(choices: Sequence[str], min_length: int, max_length: int) -> str:
    length = f"{min_length} + {_number('length', max_length - min_length + 1)}"
    return (
        f"transform(sequence(1, {length}), i -> {_random_choice(choices, 'link', 'i')})"
    )


def _random_string(alphabet: str, min_length: int, max_length: int) -> str:
    return f"array_join({_random_array(alphabet, min_length, max_length)}, '')"
