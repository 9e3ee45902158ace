"""Candidate patterns and Spark SQL feature expressions for secret detection."""

import re
from collections.abc import Sequence
from string import ascii_letters, digits

from cropweave.llm.texts import regex_class_chars

_KEY_SIGNS, _SYMBOLS = ascii_letters + digits + "_+/-", "!#$%&*?@^~"
_KEY, _SYMBOL, _ANY = (
    f"[{regex_class_chars(s)}]" for s in (_KEY_SIGNS, _SYMBOLS, _KEY_SIGNS + _SYMBOLS)
)
# Match a PEM private key, a JWT, a long run of key characters, or a short assigned value.
_FORMS = [
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{0,32}-----)?",
    r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    rf"{_KEY}{{16,}}+={{0,2}}(?:{_SYMBOL}{{1,2}}{_KEY}{_ANY}*+)?",
    rf"(?<=[=:]|[=:][ \x22\x27]|[=:] [\x22\x27])(?!//){_ANY}++={{0,2}}",
]
# Every candidate starts with a run of at least eight characters, so most words are rejected early.
CANDIDATE = f"(?<!{_KEY})(?={_ANY}{{8}})(?:{'|'.join(_FORMS)})"
# Number of characters on each side of a candidate to search for keywords.
CONTEXT_CHARS = 32

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
    access account admin api app application auth base bearer build cache change check class client
    code com config connection content context controller create credential data database default
    demo dev doc dummy enter env environment error event example factory fake file format from get
    handler header here home host http index info input insert instance item java key lib list load
    local log login main manager message model module name network new none null number object
    option org output pass password path placeholder private process prod project property provider
    public put query read real redacted replace request required resource response result sample
    secret server service session set setting share source src store string system table temp test
    the this time token type update url user usr util value var version view with word write your
""".split()
# Context keywords that indicate a credential or a likely false positive.
SECRET_WORDS = "auth|bearer|credential|key|passphrase|passwd|password|pwd|secret|token"
NON_SECRET_WORDS = (
    r"base64|checksum|commit|digest|etag|fingerprint|hash|integrity|md5|public|revision|sha-?\d"
    r"|trace|uuid|(?<![a-z])id(?![a-z])"
)
DISCLAIMERS = "dummy|example|fake|placeholder|sample"
# Key prefixes used by well-known services and formats.
KNOWN_PREFIXES = (
    "-----BEGIN|AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|[sr]k_live_|xox[abps]-"
)
# Sample paths tend to contain dummy values; settings paths tend to contain real credentials.
SAMPLE_PATHS = (
    r"(^|[/_.-])(docs?|examples?|fixtures?|mocks?|samples?|spec|tests?|lock)($|[/_.-])"
)
SETTINGS_PATHS = (
    r"(^|[/_.-])(config|credentials|deploy|env|netrc|secrets?|settings)($|[/_.-])"
)


def features(
    candidate: str,
    before: str,
    after: str,
    path: str,
    dictionary: Sequence[str] = DICTIONARY,
) -> dict[str, str]:
    """Return feature expressions by name, given SQL for a candidate, its context and its path."""
    length = f"greatest(length({candidate}), 1)"
    longest_first = sorted(
        {word.lower() for word in dictionary}, key=lambda w: (-len(w), w)
    )
    dictionary_pattern = "|".join(
        re.escape(word).replace("'", r"\x27") for word in longest_first
    )

    def coverage_sql(pattern: str) -> str:
        return f"1 - length(regexp_replace(lower({candidate}), r'{pattern}', '')) / {length}"

    def matches_sql(text: str, pattern: str) -> str:
        return f"lower(coalesce({text}, '')) RLIKE r'{pattern}'"

    n_runs = f"regexp_count({candidate}, '[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+')"
    n_distinct = f"size(array_distinct(split({candidate}, '')))"
    feature_exprs = {
        "length": length,
        "transition_rate": f"({n_runs} - 1) / {length}",
        "variety": f"{n_distinct} / least({length}, 32)",
        "digit_share": coverage_sql("[0-9]+"),
        "dictionary_coverage": coverage_sql(dictionary_pattern),
        "has_known_prefix": f"{candidate} RLIKE '^({KNOWN_PREFIXES})'",
        "in_sample_path": matches_sql(path, SAMPLE_PATHS),
        "in_settings_path": matches_sql(path, SETTINGS_PATHS),
        "follows_secret_word": matches_sql(before, f"({SECRET_WORDS}).{{0,12}}$"),
        "follows_harmless_word": matches_sql(before, f"({NON_SECRET_WORDS}).{{0,8}}$"),
        "is_assigned": matches_sql(before, r"[=:][ \x22\x27]*$"),
        "is_disclaimed": matches_sql(after, f"^.{{0,12}}({DISCLAIMERS})(?![.a-z])"),
    }
    return {name: f"double({expr})" for name, expr in feature_exprs.items()}
