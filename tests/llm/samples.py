"""Small test corpora and pure-Python reference implementations for the operators. All texts are synthetic."""

import random
import re
import string
from fractions import Fraction

import pyarrow as pa

MAX_INT64 = 2**63 - 1

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "row",
    "path",
    "size",
    "node",
    "line",
    "token",
    "count",
    "fields",
    "_salt",
    "a.b",
)

_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def make_corpus_df(spark, rows, clashing=True):
    """Build a multi-partition corpus DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "src0")[:4] if len(row) == 2 else row for row in rows]
    records = [
        dict(zip(_SCHEMA.names, (*row, None if row[1] is None else len(row[1]))))
        for row in padded_rows
    ]
    table = pa.Table.from_pylist(records, _SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3, "n_chars", "doc_id")


def make_labels_df(spark, rows):
    schema = pa.schema({"doc_id": "int64", "quality": "int32"})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def assert_extra_columns_preserved(table):
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)


def generate_words(seed, count, vocabulary=5000):
    """Return a list of ``count`` synthetic words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        syllables[n % 70] + syllables[n // 70 % 70] + "n" * (n // 4900)
        for n in word_ids
    ]


def text(seed, count):
    return " ".join(generate_words(seed, count))


def edited(words, rng, num_edits):
    """Return a copy of ``words`` with ``num_edits`` random replacements, deletions or duplications."""
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[f"new{rng.randrange(10**6)}"], words[i : i + 1] * 2, [] if i else ["x"]]
        )
    return words


def make_edge_case_rows():
    """Return rows covering null and empty texts, null and duplicate IDs, duplicate rows, unusual characters and a very long text."""
    shared_text = text("shared", 70)
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "one"),
        (905, "One\ttwo  THREE"),
        (906, "one two\nthree"),
        (
            907,
            "Ünï\u00a0cödé 𝔘𝔫𝔦 漢字\u2003\x1c\x85 nul\x00 \u2028 it's 👩\u200d🔬  \n\n",
        ),
        (908, shared_text),
        (908, shared_text),
        (908, f"{text('other', 60)}\n{shared_text}"),
        (909, f"  {shared_text}\r\n"),
        (None, shared_text, None, None),
        (None, text("nameless", 60), None, None),
        (-5, "la " * 300),
        (910, "\n".join(text(f"long{line}", 2000) for line in range(15))),
    ]


def split_words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def lower_ascii(value):
    return (value or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def get_shingles(value, size=5):
    words = split_words(value)
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def are_similar(left, right, threshold):
    return not left.isdisjoint(right) and len(left & right) >= Fraction(
        str(threshold)
    ) * len(left | right)


def order_of(doc_id):
    return MAX_INT64 if doc_id is None else doc_id
