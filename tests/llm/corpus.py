"""Small synthetic corpora for testing the corpus operators."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "en": "th er an ing on ed st ly wh".split(),
    "de": "sch ei ung keit ü ch ver pf ß".split(),
    "ru": "ст но ов ен ра ко при ж ы".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    row key id line lines kept number place size token guess score copy leader fingerprint identity position
    block serial offset sequence_id count pivot cell vector digest capture spans candidates draw a.b
""".split()


def generate_text(rng, num_words, language="en"):
    """Generate text from random words of two to five syllables, so that most words are rare."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(rng, text, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows(first_id):
    """Return rows with null, empty, blank, wordless and very long texts, a duplicate row, a duplicate ID and a null ID."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \t\r\n\n",
        "12 + 3 = 15 🙂",
        "é",
        generate_text(rng, 30_000),
        generate_text(rng, 12),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(rng, 12)),
        (None, generate_text(rng, 12)),
    ]


def with_clashing_columns(df):
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def documents(spark, rows, extra_schema=""):
    """Build a multi-partition DataFrame from tuples of ID, text and ``extra_schema`` fields, adding clashing columns."""
    return with_clashing_columns(
        make_df(spark, f"doc_id long, text string{extra_schema}", rows).repartition(3)
    )


def to_sorted_tuples(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
