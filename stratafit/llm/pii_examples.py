"""Generate synthetic training examples for the PII tagger when a corpus has no annotations.

Random names and numbers are inserted into lines sampled from the corpus, once after a cue phrase
and again without one. Hard negatives have the same format but never get a cue, so only a link to
another mention can distinguish an uncued name from a negative.
"""

import random
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_substr

from stratafit.llm.corpus import sample_training_data
from stratafit.llm.pii_patterns import Span

# Cue phrases that precede a name or a personal number, in English, German, French and Spanish.
CUES = {
    "name": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Dear",
        "name is",
        "Name:",
        "Author:",
        "signed",
        "Herr",
        "Frau",
        "heiße",
        "Monsieur",
        "Madame",
        "Mme",
        "m'appelle",
        "Señor",
        "Señora",
        "llamo",
    ),
    "number": (
        "phone",
        "Phone:",
        "Tel.",
        "call",
        "fax",
        "mobile",
        "SSN",
        "passport",
        "account",
        "card",
        "Telefon",
        "Konto",
        "téléphone",
        "compte",
        "teléfono",
        "cuenta",
    ),
}
# Unlike "Dear" or "signed", these cues indicate a name even when the name is lowercase.
STRONG_CUES = (
    "Mr.",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "name is",
    "Name:",
    "Author:",
    "ich heiße",
    "Mme",
    "m'appelle",
    "me llamo",
)
# Phone, social security and account number formats; # is a digit placeholder.
NUMBER_FORMATS = (
    "###-####",
    "###-###-####",
    "###.###.####",
    "###-##-####",
    "#" * 9,
    "#" * 10,
)
MAX_LINE_CHARS = 600


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 800, seed: int = 0
) -> list[Example]:
    """Generate ``n_examples`` examples, each based on one line of a sampled document.

    At most ``n_examples`` documents are sampled. Eligible lines have up to ``MAX_LINE_CHARS``
    characters and no digits or at signs, so they introduce no unlabelled numbers or addresses.
    Falls back to random words if no line is eligible.
    """
    sample = sample_training_data(
        docs, docs.select("doc_id", lit(0).alias("label")), n_examples
    )
    line_pattern = rf"(?m)^[^0-9@\n]{{40,{MAX_LINE_CHARS}}}$"
    rows = (
        sample.select("place", regexp_substr("text", lit(line_pattern)))
        .dropna()
        .collect()
    )
    lines = [line.split() for _, line in sorted(rows)] or [[]]
    rng = random.Random(seed)
    return [_generate_example(lines[i % len(lines)], rng) for i in range(n_examples)]


def _generate_example(words: list[str], rng: random.Random) -> Example:
    """Build an example by inserting synthetic mentions and hard negatives among ``words``.

    Each phrase is a ``(cue, text, kind)`` tuple; background words have no cue or kind.
    """
    phrases = [
        ("", word, None) for word in words or [_random_word(rng) for _ in range(30)]
    ]
    for kind in CUES:
        mention = _generate_mention(kind, rng)
        negative = _generate_mention(kind, rng)
        insertions = [(f"{rng.choice(CUES[kind])} ", mention, kind)]
        last_word = mention.split()[-1]
        variants = (
            last_word,
            last_word,
            last_word,
            f"{last_word}'s",
            last_word.upper(),
            last_word.lower(),
            mention,
        )
        insertions += [
            ("", variant, kind)
            for variant in rng.choices(variants, k=rng.randint(0, 4))
        ]
        insertions += [("", negative, None)] * rng.randint(1, 4)
        insertions += [
            ("", _random_code(rng), None),
            ("", _generate_mention(kind, rng), None),
        ]
        for phrase in insertions:
            phrases.insert(rng.randint(0, len(phrases)), phrase)
    for phrase in _generate_lowercase_phrases(rng):
        phrases.insert(rng.randint(0, len(phrases)), phrase)
    text, spans = "", []
    for cue, word, kind in phrases:
        # Add a sentence break if the next phrase would otherwise read as part of the last mention.
        if (
            spans
            and text[spans[-1].end :] in (" ", "\n")
            and not (cue + word)[0].islower()
        ):
            text = f"{text[:-1]}. "
        text += cue + word
        if kind:
            spans.append(Span(kind, len(text) - len(word), len(text)))
        text += rng.choices((" ", ", ", ". ", ".\n", "\n"), (20, 2, 2, 2, 1))[0]
    return Example(text, spans)


def _generate_lowercase_phrases(
    rng: random.Random,
) -> list[tuple[str, str, str | None]]:
    """Generate a lowercase name after a strong cue, and a negative after a partial cue, if any."""
    cue = rng.choice(STRONG_CUES)
    name = _random_word(rng)
    phrases = [(f"{cue} ", name, "name")]
    repeats = rng.choices((name, name.title()), k=rng.randint(0, 2))
    phrases += [("", variant, "name") for variant in repeats]
    if (
        partial_cue := cue.split()[-1].rstrip(string.punctuation)
    ) != cue and not cue.endswith("."):
        phrases.append((f"{partial_cue.lower()} ", _random_word(rng), None))
    return phrases


def _generate_mention(kind: str, rng: random.Random) -> str:
    if kind == "name":
        return " ".join(_random_word(rng).title() for _ in range(rng.randint(1, 2)))
    number_format = rng.choice(NUMBER_FORMATS)
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in number_format
    )


def _random_code(rng: random.Random) -> str:
    """Generate a token that is neither a word nor PII, such as an amount or an abbreviation."""
    alphabet = rng.choice(
        (string.digits, string.ascii_uppercase, string.hexdigits + "-.!")
    )
    return "".join(rng.choices(alphabet, k=rng.randint(1, 16)))


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
