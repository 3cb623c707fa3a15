"""Generate labelled sentences for training without an annotated corpus. All PII in them is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clubstats.llm.pii.words import (
    CONTEXT_KEYWORDS,
    GIVEN_NAMES,
    MONTHS,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    TITLES,
)

N_EXAMPLES = 4000

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# Templates by kind. ``#`` is a digit, ``{field}`` is filled by ``_random_field_value``, and < and > delimit the span.
PII_TEMPLATES = {
    "name": (
        "<{given} {Word}>",
        "{title}. <{Word}>",
        "{title} <{Word}>",
        "{title}. <{given} {Word}>",
        "{title} <{Word} {Word}>",
        "{cue}<{Word} {Word}>",
        "{cue}<{given} {Word}>",
        "<{given} {Word}-{Word}>",
    ),
    "address": (
        "<{number} {Word} {street_after}>",
        "<{number} {Word} {Word} {street_after}>",
        "{cue}<{number} {Word} {street_after}>",
        "<{number} {Word} {street_after}, {Word}, {XX} #####>",
        "<{number} {street_before} {Word}>",
        "<{street_before} {Word} {number}>",
        "{cue}<{street_before} {Word} {number}, ##### {Word}>",
    ),
    "birth_date": (
        "{cue}<##/##/19##>",
        "{cue}<19##-##-##>",
        "{cue}<##.##.19##>",
        "{cue}<{day} {month} 19##>",
        "{cue}<{month} {day}, 19##>",
        "born on <{day} {month} 19##>",
        "born on <##/##/19##>",
    ),
    "national_id": (
        "<###-##-####>",
        "{cue}<###-##-####>",
        "{cue}<{XX}#######>",
        "{cue}<#########>",
    ),
    "account": (
        "<################>",
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<#### ###### #####>",
        "<{XX}## #### #### #### #### ##>",
        "{cue}<{XX}####################>",
        "{cue}<##########>",
    ),
    "local_phone": (
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "<0# ## ## ## ##>",
        "{cue}<(###) ###-####>",
        "{cue}<###-####>",
        "{cue}<0### #######>",
        "{cue}<### ### ###>",
    ),
    "spelled_email": (
        "<{word} [at] {word} [dot] {domain}>",
        "<{word}(at){word}.{domain}>",
        "<{word}.{word} [at] {word}.{domain}>",
        "{cue}<{word} (at) {word} (dot) {domain}>",
        "<{word}[at]{word}[dot]{domain}>",
    ),
    "secret": (
        '{cue}"<{hex}>"',
        '{cue}"<{code}>"',
        "{cue}'<{code}>'",
        "{cue}<{hex}>",
        "{cue}<{code}>",
        "{cue}<{word}##>",
    ),
    "harmless": (
        "{number}",
        "19##",
        "20##",
        "#.#",
        "#.##.#",
        "{number}%",
        "${number}.##",
        "#,###,###",
        "##:##",
        "19##-20##",
        "20##-##-##",
        "##/##/20##",
        "{day} {month} 20##",
        "{month} {day}, 20##",
        "{number}-{number}",
        "######",
        "{number}.{number}.{number}.{number}",
        "{number} {number} {number}",
        "{word}.##@{word}#.{word}.{domain}",
        "{cue}{number}",
        "{cue}#.#",
        "{cue}##########",
        "{cue}{hex}",
        "{cue}978-#-###-#####-#",
        "{cue}20##-##-##",
        "{hex}",
        "{word}#",
        "{XX}-{XX} #.#",
        "{XX}##",
        "[{number}]",
        "({number})",
        "{number} {Word}",
        "{Word} {Word}",
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "{XX} {Word} {Word} {Word}, {cue}#",
        "{Word} {Word}, {cue}#.#",
        "{Word} {street_after}",
        "{echo}",
        "{echo}",
    ),
}


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_field_value(field: str, kind: str, rng: random.Random) -> str:
    word_lists = {
        "given": GIVEN_NAMES,
        "title": TITLES,
        "month": MONTHS,
        "domain": ("com", "org", "net", "de"),
        "street_after": STREET_SUFFIXES,
        "street_before": STREET_PREFIXES,
    }
    match field:
        case "cue":
            separators = (" ", ": ", " = ", "=") if kind == "secret" else (" ", ": ")
            return rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(separators)
        case "word":
            return _random_word(rng)
        case "Word":
            return _random_word(rng).title()
        case "echo":
            return " ".join([_random_word(rng).title()] * rng.randint(2, 6))
        case "XX":
            return "".join(rng.choices(string.ascii_uppercase, k=2))
        case "number":
            return str(int(10 ** rng.uniform(0, 3.5)))
        case "day":
            return str(rng.randint(1, 28))
        case "hex":
            return rng.randbytes(rng.choice((10, 16, 20, 32))).hex()
        case "code":
            return (
                "".join(
                    rng.choices(
                        string.ascii_letters + string.digits, k=rng.randint(8, 40)
                    )
                )
                + "#"
            )
    return rng.choice(word_lists[field])


def _random_filler(rng: random.Random) -> str:
    """Generate one to three filler words with random casing and punctuation."""
    case_funcs = rng.choices(
        (str.lower, str.title, str.upper), (8, 1, 1), k=rng.randint(1, 3)
    )
    return " ".join(
        case_func(_random_word(rng)) + _random_punctuation(rng)
        for case_func in case_funcs
    )


def _random_punctuation(rng: random.Random) -> str:
    noise = rng.choice("!#$%&*?;") * rng.randint(1, 3)
    return rng.choices(("", ".", ",", " |", noise), (10, 2, 2, 1, 2))[0]


def example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    """Return a sentence containing two values, each either PII or a hard negative, along with its PII spans."""
    rng = random.Random(seed)
    text = rng.choice(("", _random_filler(rng) + " ", _random_filler(rng) + " "))
    spans = []
    for kind in rng.choices(
        list(PII_TEMPLATES),
        [6 if kind == "harmless" else 1 for kind in PII_TEMPLATES],
        k=2,
    ):
        rendered = re.sub(
            r"\{(\w+)}",
            lambda match: _random_field_value(match[1], kind, rng),
            rng.choice(PII_TEMPLATES[kind]),
        )
        rendered = re.sub("#", lambda _: rng.choice(string.digits), rendered)
        if "<" in rendered:
            spans.append(
                (
                    kind,
                    len(text) + rendered.index("<"),
                    len(text) + rendered.index(">") - 1,
                )
            )
        separator = rng.choices((" ", "\n"), (5, 1))[0]
        text += (
            re.sub("[<>]", "", rendered)
            + _random_punctuation(rng)
            + separator
            + _random_filler(rng)
            + " "
        )
    return text, spans


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES, first_seed: int = 0
) -> DataFrame:
    """Deterministically generate ``n_examples`` labelled sentences with ``text`` and ``spans`` columns."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(*map(example, batch["id"].to_pylist()))
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, ARROW_SPANS_TYPE)}
            )

    return spark.range(first_seed, first_seed + n_examples).mapInArrow(
        generate_batches, f"text string, spans {SPANS_TYPE}"
    )
