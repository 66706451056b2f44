"""Test documents for the corpus operators. All text, including the abusive examples, is synthetic."""

import random

from barloom.sources.reports import from_records

SYLLABLES = (
    "ba ce di fo gu han jel kim lor mun na pe qui ro su tav wen xi yol zu".split()
)
VOCABULARY = [first + second for first in SYLLABLES for second in ["", *SYLLABLES]]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score size copies key row document features raw group copy count kept part host weight".split()


def random_words(count, seed):
    return random.Random(seed).choices(VOCABULARY, k=count)


def prose(count, seed):
    return " ".join(random_words(count, seed))


def junk(count, seed):
    words = random_words(count, seed)
    return [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)][seed % 3]


def abusive(count, seed):
    """Generate text with English insults (odd seeds) or invented insults with random suffixes (even seeds)."""
    rng = random.Random(seed)
    words = random_words(count, seed)
    for _ in range(2 + count // 50):
        insult = (
            rng.choice(["idiot", "Moron!", "l0ser"])
            if seed % 2
            else f"grozk{rng.choice(words)}"
        )
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def rows(spark, schema, values):
    column_names = [field.split()[0] for field in schema.split(", ")]
    return from_records(spark, [dict(zip(column_names, row)) for row in values], schema)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return rows(spark, "doc_id long, text string", enumerate(texts))


def labels(spark, values):
    return rows(spark, "doc_id long, label int", enumerate(values))


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])
