"""Synthetic labelled texts for bootstrapping a PII tagger until annotated data is available.

All names and numbers are randomly generated. The texts contain PII in standard and obfuscated
formats, mixed with pseudo-words and hard negatives that only resemble PII.
"""

from random import Random
from string import ascii_lowercase, digits, punctuation

from cropweave.functions.sampling import SEED
from cropweave.llm.tagger import Span

# Template placeholders: # is a digit, ~ a hexadecimal digit, ^ a number up to 255 and ? a word.
_PII_TEMPLATES = {
    "ip": [
        "^.^.^.^",
        "^.^.^.^",
        "^[.]^[.]^[.]^",
        "~~~~:~~~:~~~~:~~~~:~~~~:~~~:~~~~:~~~~",
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        *("+# (###) ###-####", "+## ## #### ####", "+###########", "+#-###-###-####"),
        *("(###) ###-####", "###-###-####", "(0##) #### ####"),
    ],
}
_MAILBOXES = ["?", "?.?", "?.##", "?_?", "?#"]
_DOMAINS = ["?.com", "?.org", "?#.?.com", "?.?.net", "?-?.de"]
# Standard and obfuscated forms of an email address's @ and domain dots.
_EMAIL_SEPARATORS = [
    ("@", "."),
    ("@", "."),
    (" [at] ", " [dot] "),
    ("(at)", "."),
    ("[at]", "[dot]"),
]
_HARD_NEGATIVES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "#.#",
        "#.#.",
        "#.",
        "#.##.#",
        "v#.#",
        "(####)",
    ),
    *(
        "19##-0#-##",
        "##/##/20##",
        "##:##",
        "##:##:##",
        "$#,###.##",
        "##%",
        "[##]",
        "+#",
        "#-##",
    ),
    *(
        "?.com",
        "https://?.?.org/?",
        "@?",
        "?.?()",
        "?_?",
        "?-?",
        "(?)",
        "[?]",
        "?#",
        "?:",
        "? = #",
    ),
    *(
        "at",
        "at",
        "dot",
        "~" * 7,
        "~" * 32,
        f'? = "{"~" * 40}"',
        f'"{"~" * 40}"',
        "~" * 64,
    ),
]
_SYLLABLES = "a an at ch de e en er i in ing la le ment o on ou que re sch st th the tion".split()
_NON_ASCII_LETTERS = "äçéèêíñóöüßαжя中語"


def generate_synthetic_examples(
    n_texts: int = 2500, seed: int = SEED
) -> list[tuple[str, list[Span]]]:
    """Generate texts of a few hundred characters, each paired with all its PII spans."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(n_texts)]


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    is_uppercase = rng.random() < 0.1
    is_noisy = rng.random() < 0.2
    # Half the texts use random syllables so that unfamiliar spelling alone does not signal PII.
    letters = ascii_lowercase + "aeiou" * 3 + _NON_ASCII_LETTERS
    random_syllables = [
        "".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(12)
    ]
    syllables = rng.choice([_SYLLABLES, random_syllables])
    punct_prob = rng.choice([0, 0.1, 0.3])
    text, spans = "", []
    density = rng.choice([0, 1, 1, 2])
    for _ in range(rng.choice([2, 40, 60, 80, 100])):
        draw = rng.random()
        if draw < 0.06 * density:
            kind = rng.choice(["email", *_PII_TEMPLATES])
            token = _generate_pii_value(kind, rng)
            spans.append(Span(kind, len(text), len(text) + len(token)))
        elif draw < 0.17 * density:
            token = _fill_template(rng.choice(_HARD_NEGATIVES), rng)
        else:
            token = _generate_word(rng, syllables)
            token = token.capitalize() if rng.random() < 0.15 else token
        text += (token.upper() if is_uppercase else token) + _generate_separator(
            rng, punct_prob, is_noisy
        )
    return text.rstrip(), spans


def _generate_pii_value(kind: str, rng: Random) -> str:
    if kind != "email":
        return _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
    at, dot = rng.choice(_EMAIL_SEPARATORS)
    return _fill_template(
        rng.choice(_MAILBOXES) + at + rng.choice(_DOMAINS).replace(".", dot), rng
    )


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "~": lambda: rng.choice(digits + "abcdef"),
        "^": lambda: str(rng.randrange(256)),
        "?": lambda: _generate_word(rng),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_word(rng: Random, syllables: list[str] = _SYLLABLES) -> str:
    parts = (
        rng.choice(syllables if rng.random() < 0.7 else ascii_lowercase)
        for _ in range(rng.choice([1, 2, 2, 3, 3, 4, 5, 8]))
    )
    return "".join(parts)


def _generate_separator(rng: Random, punct_prob: float, is_noisy: bool) -> str:
    suffix = rng.choice(",.") if rng.random() < punct_prob else ""
    if is_noisy:
        suffix += rng.choice(["", "", " "]) + rng.choice(punctuation) * rng.randint(
            1, 3
        )
    return suffix + rng.choices([" ", "\n"], [12, 1])[0]
