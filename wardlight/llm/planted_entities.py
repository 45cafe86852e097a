"""Generate synthetic training data for the entity tagger from an unannotated corpus.

Synthetic entities and hard negatives (numbers that only resemble entities) are inserted into corpus
text. This gives exact labels in the same contexts the tagger will see at inference time.
"""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.corpus import bounded_sample, text_or_empty
from wardlight.llm.span_features import STREET_WORDS, TITLES, TRIGGER_PATTERN

# A text and its entities, each as (kind, start, exclusive end).
Example = tuple[str, list[tuple[str, int, int]]]

# Common formats for each entity kind, with hard negatives under None. # is any digit, % is a digit
# from 2 to 9, and placeholders in braces are expanded by `_fill_template`.
ENTITY_TEMPLATES = {
    "email": (
        "{user}@{word}.{tld}",
        "{user}@{word}#.{word}.{tld}",
        "{user}@{word}-{word}.{tld}",
        "{user} [at] {word} [dot] {tld}",
        "{user} [at] {word}# [dot] {word} [dot] {tld}",
        "{user}(at){word}.{tld}",
        "{user} (AT) {word}#.{word}.{tld}",
    ),
    "ip": ("{octet}.{octet}.{octet}.{octet}", "{octet}[.]{octet}[.]{octet}[.]{octet}"),
    "card": (
        "%###############",
        "%##############",
        "%### #### #### ####",
        "%###-####-####-####",
        "%###.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+1-%##-%##-####",
        "+%# ## #### ####",
        "+%# # ## ## ## ##",
        "+%##########",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0# ## ## ## ##",
    ),
    "ssn": ("%##-##-####",),
    "address": ("{house} {name} {street}", "{house} {name} {name} {street}"),
    "person": ("{title}. {name} {name}", "{title} {name} {name}", "{title}. {name}"),
    None: (
        *(
            "#",
            "##",
            "###",
            "19##",
            "#####",
            "##########",
            "%############",
            "{word}#",
            "{word}##",
        ),
        *(
            "#.#",
            "#.##",
            "#.#.#",
            "#.##.###",
            "%,###",
            "%##,###.##",
            "$##.##",
            "(19##)",
            "+##",
        ),
        *(
            "20##-0#-1#",
            "1#.0#.20##",
            "0#/1#/20##",
            "1#:##",
            "19##-20##",
            "###-###",
            "# # # #",
        ),
        *(
            "978-#-###-#####-#",
            "9##.#.###.##",
            "#.#.#.#.#",
            "@{word}",
            "{hex}",
            "{word}={hex}",
        ),
        *("{house} {word}", "{house} {name}", "{house} {name} {word}"),
        *("{name} #.#.", "%###############"),
    ),
}
# Keywords that commonly precede each entity kind.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact"),
    "ip": ("host", "server", "IP"),
    "card": ("card", "visa"),
    "phone": ("phone", "call", "tel", "fax"),
    "ssn": ("SSN",),
    "address": ("at", "address"),
    "person": ("by", "Dear"),
    None: ("version", "page", "order", "ISBN", "total"),
}
_SNIPPET_CHARS = 300


def generate_synthetic_examples(
    docs: DataFrame, count: int, seed: int
) -> list[Example]:
    """Generate `count` examples, using a seeded sample of up to `count` snippets as context."""
    texts = docs.select(text_or_empty().alias("text"))
    start = 1 + F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - _SNIPPET_CHARS, F.lit(1))
    )
    snippets = texts.select(
        F.substring("text", start.cast("int"), _SNIPPET_CHARS).alias("snippet")
    )
    sample = bounded_sample(snippets, count, seed).collect()
    return generate_examples_from_snippets([row.snippet for row in sample], count, seed)


def generate_examples_from_snippets(
    snippets: Sequence[str], count: int, seed: int
) -> list[Example]:
    """Generate `count` examples using `snippets` as context.

    Words matching the trigger pattern are dropped because they might be unlabelled entities.
    """
    rng = random.Random(seed)
    contexts = [
        [w for w in text.split() if not re.search(TRIGGER_PATTERN, f"{w} ")]
        for text in snippets
    ]
    contexts = [words for words in contexts if words] or [["and"]]
    return [_generate_example(contexts[i % len(contexts)], rng) for i in range(count)]


def _generate_example(words: Sequence[str], rng: random.Random) -> Example:
    def sample_context() -> str:
        start = rng.randrange(len(words))
        return "".join(
            f"{word} " for word in words[start : start + rng.choice((0, 1, 2, 4, 5))]
        )

    text, entities = sample_context(), []
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice([*ENTITY_TEMPLATES, "email", "phone", None, None, None])
        if rng.random() < 0.2:
            text += rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice((" ", ": ", ":"))
        prefix, suffix = rng.choice(
            [("", "")] * 6 + [("", "."), ("", ","), "()", "<>", '""']
        )
        value = _fill_template(rng.choice(ENTITY_TEMPLATES[kind]), rng)
        if sum(map(str.isdigit, value)) >= 14 and value[-1].isdigit():
            value = _with_check_digit(value, is_valid=kind == "card")
        if kind:
            entities.append((kind, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} {sample_context()}"
    return text, entities


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    user_templates = (
        "{word}",
        "{word}.{word}",
        "{word}.##",
        "{word}##",
        "{word}_{word}",
        "{name}.{name}",
    )
    generators = {
        "#": lambda: rng.randint(0, 9),
        "%": lambda: rng.randint(2, 9),
        "{word}": generate_word,
        "{name}": lambda: generate_word().title(),
        "{user}": lambda: _fill_template(rng.choice(user_templates), rng),
        "{tld}": lambda: rng.choice(("com", "org", "net", "de", "fr", "co.uk")),
        "{octet}": lambda: rng.randint(0, rng.choice((9, 99, 255, 255))),
        "{house}": lambda: rng.randint(1, rng.choice((9, 99, 999, 9999))),
        "{hex}": lambda: rng.randbytes(rng.randint(4, 16)).hex(),
        "{street}": lambda: rng.choice(STREET_WORDS),
        "{title}": lambda: rng.choice(TITLES),
    }
    return re.sub(r"[#%]|\{\w+\}", lambda match: str(generators[match[0]]()), template)


def _with_check_digit(number: str, is_valid: bool) -> str:
    """Replace the last digit so that `number` passes the Luhn check if and only if `is_valid`."""
    digits = [int(digit) for digit in reversed(number[:-1]) if digit.isdigit()]
    checksum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return number[:-1] + str(((not is_valid) - checksum) % 10)
