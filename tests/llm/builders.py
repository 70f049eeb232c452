"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row version spans start length count block kept fingerprint n_words a.b".split()
)


def generate_text(seed, n_words, words_per_line=12):
    """Generate lines of pseudo-words where every third word is a stop word. Different seeds share no long n-grams."""
    choice = random.Random(seed).choice
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"
    ]
    words = [
        (
            choice(["the", "of", "and", "to"])
            if n % 3 == 1
            else "".join(choice(syllables) for _ in range(choice([2, 3])))
        )
        for n in range(n_words)
    ]
    return "\n".join(
        " ".join(words[n : n + words_per_line]).capitalize() + "."
        for n in range(0, n_words, words_per_line)
    )


def make_corpus(spark, docs):
    """Create a DataFrame from (doc_id, text) pairs."""
    ids = [doc_id for doc_id, _ in docs]
    texts = [text for _, text in docs]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_overlapping_sequences(seed, alphabet, n_docs, max_chunk_length):
    """Generate (doc_id, sequence) pairs with random ids, mixing symbols from a small alphabet with copied slices."""
    rng, sequences = random.Random(seed), []
    for _ in range(n_docs):
        sequence = []
        for _ in range(rng.randrange(4)):
            source = rng.choice([*sequences, sequence, sequence])
            start = rng.choice([0, rng.randrange(len(source) + 1)])
            sequence += source[start : start + rng.randrange(max_chunk_length)]
            sequence += rng.choices(
                alphabet, k=rng.choice([0, 1, rng.randrange(max_chunk_length // 2)])
            )
        sequences.append(sequence)
    return list(zip(rng.sample(range(-n_docs, n_docs), n_docs), sequences))


SHARED = generate_text("shared", 60)
OTHER = generate_text("other", 60)
LONG_TEXT = generate_text("long", 40_000)

# Null, empty and blank text, a duplicate row, two texts with the same id, a null id, and a duplicated very long text.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\n"),
    (4, SHARED),
    (4, SHARED),
    (5, SHARED),
    (5, OTHER),
    (None, SHARED),
    (-(2**63), LONG_TEXT),
    (2**63 - 1, LONG_TEXT),
]


def make_edge_case_corpus(spark):
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_DOCS))
