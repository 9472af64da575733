"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size offset start end count rank cell digest length label leader piece shingle bucket row id copy shard slot "
    "place rate tilt target copies kept verdict ids content bins found payload response _values _range _left_salt "
    "word node path key rows block wave registers weight root pairs repeats groups"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one\x00",
    "\x00\x00\x00\x00",
    "Größe und Maß \x1c\x85 日本語のテキスト 😀😀 ÉÀ éà",
    "x" * 5000,
    "x" * 4999 + "y",
    "ab " * 700,
    "line one\nline one\n\n \nline one \nline one\r\n#*$%&|<>",
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, as all operators do."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Return ``count`` random words from a vocabulary of the given size."""
    return [
        f"{'wé'[word_id % 2]}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def make_near_duplicate_texts() -> list[str]:
    """Build a large near-duplicate cluster, edit chains, texts with shared passages and pairs at the threshold."""
    rng = random.Random(1)
    base = random_words(rng, 90)
    passages = [random_words(rng, 25) for _ in range(5)]
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(90)]
    for length in (12, 60, 150):
        chain = [random_words(rng, length)]
        for _ in range(20):
            chain.append(apply_random_edits(rng, chain[-1], 1))
        texts += chain
    for _ in range(70):
        texts.append(
            sum(
                rng.sample(passages, rng.randint(2, 5)),
                random_words(rng, rng.randint(0, 9)),
            )
        )
    texts += [random_words(rng, rng.randint(3, 60), vocabulary=2) for _ in range(40)]
    borderline = random_words(rng, 104)
    return [
        " ".join(words)
        for words in [
            *texts,
            borderline,
            borderline[:84],
            borderline[21:],
            [word.capitalize() for word in borderline],
        ]
    ]


def get_shingles(text: str, width: int) -> frozenset:
    """Return the set of word shingles in a text, lowercasing ASCII letters only."""
    words = words_of(
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    )
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def similar_links(
    sets: dict[int, frozenset], threshold: Fraction
) -> list[tuple[int, int, int]]:
    """Return the IDs and intersection size of every pair with a Jaccard similarity of at least ``threshold``."""
    pairs = (
        (left_id, right_id, len(sets[left_id] & sets[right_id]))
        for left_id, right_id in combinations(sorted(sets), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and pair[2] >= threshold * len(sets[pair[0]] | sets[pair[1]])
    ]


def make_documents(
    spark: SparkSession,
    texts: Iterable[tuple[int | None, str | None]],
    sources=("a", "b", None),
):
    """Create a documents DataFrame from (ID, text) pairs, assigning sources round-robin by ID."""
    rows = [
        (
            doc_id,
            text,
            None,
            sources[(doc_id or 0) % len(sources)],
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for every name that the operators use internally."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def make_edge_case_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> tuple[DataFrame, dict[int, str]]:
    """Return a DataFrame of ``texts`` plus the edge-case texts, and a mapping from document ID to text.

    The DataFrame has non-contiguous IDs, rows with duplicate or null IDs, and conflicting column names.
    """
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = [
        -(2**63),
        2**63 - 1,
        *random.Random(0).sample(range(-1000, 9000), len(texts) - 2),
    ]
    rows = list(zip(ids, texts))
    edge_case_rows = [
        rows[0],
        rows[0],
        (ids[1], None),
        (ids[2], ""),
        (None, texts[0]),
        (None, None),
    ]
    return with_conflicting_columns(make_documents(spark, rows + edge_case_rows)), {
        doc_id: text or "" for doc_id, text in rows
    }
