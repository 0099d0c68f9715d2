"""Generate labelled PII spans for an unlabelled corpus.

Corpus excerpts are weakly labelled with the regex patterns. Synthetic PII values are then injected,
in many more formats than the patterns cover, along with similar-looking non-PII as hard negatives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from gridglow.llm.pii.patterns import PII_KINDS, Span, find_pattern_spans

# In a template, {d3} is three characters from alphabet d, {w} a word and {b} an integer below 256.
ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "U": string.ascii_uppercase,
    "K": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "p": string.punctuation,
    "n": "éñßяж語",
}
PLACEHOLDER_PATTERN = re.compile(r"\{(\w)(\d*)\}")

# If a template contains ‹ and ›, only the part between them is labelled.
PII_TEMPLATES = {
    "email": (
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}.{d2}@{w}{d1}.{w}.com",
        "{w}_{w}{d2}@{w}.co.uk",
        "{U1}{w}.{U1}{w}@{w}-{w}.de",
        "{w}[at]{w}[dot]com",
        "{w}.{w}(at){w}.net",
    ),
    "ip": (
        "{b}.{b}.{b}.{b}",
        "{b}.{b}.{b}.{b}",
        "‹{b}.{b}.{b}.{b}›:{d4}",
        "{h4}:{h3}::{h4}:{h3}:{h4}",
        "{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}",
    ),
    "card": (
        "{d16}",
        "{d16}",
        "{d4} {d4} {d4} {d4}",
        "{d4}-{d4}-{d4}-{d4}",
        "3{d3} {d6} {d5}",
    ),
    "phone": (
        "+1 ({d3}) {d3}-{d4}",
        "+{d2} {d3} {d7}",
        "+{d11}",
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
        "+{d2} {d1} {d2} {d2} {d2} {d2}",
        "{d3}.{d3}.{d4}",
    ),
    "secret": (
        "password=‹{h18}›",
        "password=‹{a12}›",
        'token = "‹{h40}›"',
        "api_key: ‹{a32}›",
        "Bearer ‹{a40}›",
        "AKIA{K16}",
        "secret='‹{h32}›'",
    ),
}
NON_PII_TEMPLATES = (
    "{d1}",
    "{d2}",
    "{d3}",
    "{d4}",
    "{d5}",
    "{d1}.",
    "{d1}.{d1}.",
    "{d1}.{d2}",
    "v{d1}.{d2}.{d1}",
    "{d4}-{d2}-{d2}",
    "{d2}.{d2}.{d4}",
    "{d2}/{d2}/{d4}",
    "{d2}:{d2}",
    "{d2}:{d2}:{d2}",
    "({d4})",
    "{d4}-{d4}",
    "${d3}.{d2}",
    "{d2}%",
    "{d1},{d3},{d3}",
    "+{d2}",
    "{U2} {U2}-{U2} {d1}.{d1}",
    "{U3}",
    "{U7}",
    "{U5} {U8} {U4}",
    "{w}{p3}",
    "{p3}",
    "{p1}",
    "{w}{d1}",
    "@{w}",
    "#{w}",
    "({w})",
    "[{w}]",
    '"{w}"',
    "{w} = {d2}",
    "{w}={w}",
    "{w}_{w}",
    "{w}-{w}",
    "{w}.{w}",
    "{w},{w}",
    "https://{w}.org/{w}/{d3}",
    "www.{w}.com",
    "{w}{w}{w}{w}",
    "{n9}",
    "password",
    "token",
    "at",
    "dot",
    "{w}.{w}.{w}",
    "{w}_{w}_{w}",
    "{U1}{w}{U1}{w}.{w}({w})",
    "{w}/{w}.{w}",
    "{U1}{w}{U1}{w}{U1}{w}",
    "{U9}_{U6}",
    "{U1}{w}{d2}",
    "{w}{w}{w}{w}{w}{w}{w}{w}",
)


def generate_labelled_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` texts with their spans, each an excerpt fragment plus a synthetic value."""
    rng = random.Random(seed)
    for _ in range(count):
        words = (
            rng.choice(excerpts) if excerpts else _fill_template("{w} {w} {w}", rng)
        ).split(" ")
        first_word = rng.randrange(len(words))
        context = " ".join(
            words[first_word : first_word + rng.randint(1, 12)]
        ) + rng.choice("    \n")
        spans = find_pattern_spans(context)
        if rng.random() < 0.5:
            yield context + _fill_template(rng.choice(NON_PII_TEMPLATES), rng), spans
            continue
        kind = rng.choice(PII_KINDS)
        template = rng.choice(PII_TEMPLATES[kind])
        delimited = _fill_template(
            template if "‹" in template else f"‹{template}›", rng
        )
        prefix, value, suffix = re.split("[‹›]", delimited)
        start = len(context + prefix)
        text = context + prefix + value + suffix + rng.choice(["", "", "", ".", ","])
        yield text, [*spans, (kind, start, start + len(value))]


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        name, length = placeholder.groups()
        if name == "b":
            return str(rng.randrange(rng.choice([10, 256, 256, 256])))
        if name == "w":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return "".join(rng.choices(ALPHABETS[name], k=int(length)))

    return PLACEHOLDER_PATTERN.sub(fill_placeholder, template)
