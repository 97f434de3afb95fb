"""Synthetic sentences with labelled PII spans, used to train the default model.

Real labelled PII can't be distributed, so every value is randomly generated from a template.
"""

import random
import re
import string
from collections.abc import Iterator

from tallyhouse.llm.pii_features import luhn_sum

# In a template, ``{d3}`` expands to three characters of alphabet ``d``, ``{d3-5}`` to three to five.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "h": string.digits + "abcdef",
    "U": string.ascii_uppercase,
    "X": string.ascii_uppercase + "234567",
    "x": string.ascii_letters + string.digits,
}
SYLLABLES = """an ar ber co da el en er fi ga ha in jo ka la li ma mi na ol on ra ri sa son ta vi
    é ü""".split()
COMMON_WORDS = (
    """a and at be by call de der die el en et for from in is it la le los mit of on or
    see the to und was with y""".split()
)
DOMAINS = "com de edu es fr io net org".split()

# Each entry is (PII kind, context prefixes, value templates).
PII_TEMPLATES = [
    (
        "email",
        "|mail |E-mail: ",
        "{user}@{word}.{tld}|{user}@{word}{d0-1}.{word}.{tld}",
    ),
    (
        "email",
        "|write to ",
        "{user} at {word} dot {tld}|{user} [at] {word} [dot] {tld}",
    ),
    ("email", "|contact ", "{user}(at){word}(dot){tld}|{user} @ {word}.{tld}"),
    ("ip", "|host |IP: ", "{byte}.{byte}.{byte}.{byte}"),
    (
        "ip",
        "|host ",
        "2001:{h3-4}:{h4}:{h1-4}:{h4}:{h4}:{h2-4}:{h4}|fe80::{h4}:{h4}:{h4}:{h4}",
    ),
    (
        "card",
        "|card |Visa ",
        "4{d14}{luhn}|5{d3} {d4} {d4} {d3}{luhn}|4{d3}-{d4}-{d4}-{d3}{luhn}",
    ),
    ("card", "|card ", "37{d12}{luhn}|34{d2} {d6} {d4}{luhn}"),
    (
        "phone",
        "|call |Tel. ",
        "+1 ({n1}{d2}) {d3}-{d4}|+{n2} {d2-3} {d3-4} {d4}|+{n2}{d9-10}",
    ),
    (
        "phone",
        "|call |Phone: ",
        "({n1}{d2}) {d3}-{d4}|{n1}{d2}-{d3}-{d4}|{n1}{d2}.{d3}.{d4}",
    ),
    (
        "phone",
        "|Tel. |Fax: ",
        "0{n1} {d2} {d2} {d2} {d2}|0{n2} {d4} {d4}|0{n2-3}/{d6-7}",
    ),
    ("national_id", "|SSN |SSN: ", "{d3}-{d2}-{d4}"),
    ("account", "|IBAN |IBAN: ", "{U2}{d20}|{U2}{d2} {d4} {d4} {d4} {d4} {d2}"),
    ("secret", "|key ", "AKIA{X16}|ghp_{x36}|sk_live_{x24}"),
    (
        "secret",
        "password=|Password: |passwd=|pwd=|password is ",
        "{h11-23}{d1}|{x7-15}{d1}|{Name}{d2-4}",
    ),
    (
        "secret",
        'token = "|token=|secret: |api_key=|api_key = "',
        "{h32-40}|{x23-39}{d1}",
    ),
    (
        "person",
        "Mr. |Mrs. |Ms. |Dr. |Prof. |Mr |Dr |Sr. |Sra. ",
        "{Name}|{Name} {Name}",
    ),
    (
        "person",
        "Herr |Frau |Madame |Mme |Monsieur |señor |señora ",
        "{Name}|{Name} {Name}",
    ),
    (
        "person",
        "my name is |Name: |Dear ",
        "{Name} {Name}|{Name} {U1}. {Name}|{Name} {Name}-{Name}",
    ),
    (
        "address",
        "|at |lives at ",
        "{n1}{d0-3} {Name} {street}|{n1}{d0-3} {Name} {Name} {street}",
    ),
    ("address", "|à |en ", "{n1}{d0-1} rue {Name}|Calle {Name} {n1}{d0-1}"),
]
# Hard negatives: values that resemble PII but are not.
NEGATIVE_TEMPLATES = [
    "{d1-4}|{d5-12}|19{d2}|{d1-2}%|${d1-3}.{d2}|{d1-3},{d3},{d3}|{d1}.{d1-6}|({d1-4})"
    "|{d1-3}-{d2-4}",
    "20{d2}-0{n1}-1{d1}|{d2}/{d2}/20{d2}|{d2}.{d2}.20{d2}|1{d1}:{d2}|1{d1}:{d2}:{d2}"
    "|{d1-2} {Name} 20{d2}",
    "Version {d1}.{d1}|version {d1}|v{d1}.{d1-2}.{d1-2}|{U2}-{U2} {d1}.{d1}|{Name} {d1-3}"
    "|{d1-3} {Name}",
    "ISBN 978-{d1}-{d2}-{d6}-{d1}|commit {h40}|{h7-32}|{word}{d1-2}|{U2}{d2-6}|{word}_{word}"
    "|@{word}",
    "4{d14}{wrong}|5{d3} {d4} {d4} {d3}{wrong}|37{d12}{wrong}|4{d3}-{d4}-{d4}-{d3}{wrong}",
    "{n1}{n2}.{byte}.9{d2}.{byte}|{byte}.{byte}.{byte}.3{d2}|8{d2}.{byte}.{byte}.{byte}"
    "|{d1-3} {Name} {Name}",
    "the name of {Name}|name|a dot|password|the password is {word}|secret|token|dear|Dear {word}"
    "|dr|Frau",
    '{word}={d1-3}|{word}: {Name}|{word} = "{word}"|{word}={word}|the name is {word}'
    "|{d1-3} {d1-4} {d2-4}",
]
STREET_SUFFIXES = "Street St Road Rd Avenue Ave Lane".split()

Example = tuple[str, list[tuple[str, int, int]]]


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield synthetic texts, each with the (kind, start, end) of its PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.choice((1, 1, 2))):
            if rng.random() < 0.4:
                text += _fill_template(rng.choice(NEGATIVE_TEMPLATES), rng)
            else:
                kind, prefixes, templates = rng.choice(PII_TEMPLATES)
                prefix = _fill_template(prefixes, rng)
                value = _fill_template(templates, rng)
                spans.append((kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value + '"' * prefix.count('"')
            text += rng.choice((" ", " ", " ", ", ", ". ", ".\n"))
            text += _generate_filler(rng, 1, opens_sentence=text[-2] == ".")
        yield text, spans


def _generate_filler(
    rng: random.Random, min_words: int = 0, opens_sentence: bool = True
) -> str:
    """Generate a few filler words, or occasionally a longer run with caps or punctuation noise."""
    text, is_long = "", rng.random() < 0.12
    noise = rng.choice(("", " ")) + rng.choice(string.punctuation) * rng.randint(0, 3)
    for _ in range(rng.randint(min_words, 9 if is_long else 3)):
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.5 else _generate_word(rng)
        separator = rng.choices((" ", ", ", ". ", ".\n"), (14, 2, 3, 1))[0]
        text += (word.title() if opens_sentence else word) + noise * is_long + separator
        opens_sentence = separator[0] == "."
    return text.upper() if is_long and rng.random() < 0.3 else text


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def _fill_template(templates: str, rng: random.Random) -> str:
    """Pick one of the pipe-separated ``templates`` at random and fill in its placeholders."""
    text = ""
    for literal, field, _, _ in string.Formatter().parse(
        rng.choice(templates.split("|"))
    ):
        text += literal
        text += _sample_field(field, text, rng) if field else ""
    return text


def _sample_field(field: str, prefix: str, rng: random.Random) -> str:
    match field:
        case "word":
            return _generate_word(rng)
        case "Name":
            return _generate_word(rng).title()
        case "user":
            return _fill_template("{word}|{word}.{word}|{word}.{d2}|{word}{d2}", rng)
        case "tld":
            return rng.choice(DOMAINS)
        case "street":
            return rng.choice(STREET_SUFFIXES)
        case "byte":
            return str(rng.randrange(rng.choice((10, 256, 256))))
        case "luhn" | "wrong":
            error = rng.randint(1, 9) if field == "wrong" else 0
            return str((error - luhn_sum(re.sub(r"\D", "", prefix), True)) % 10)
    min_len, _, max_len = field[1:].partition("-")
    return "".join(
        rng.choices(
            ALPHABETS[field[0]], k=rng.randint(int(min_len), int(max_len or min_len))
        )
    )
