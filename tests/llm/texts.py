"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "blob",
    "words",
    "lines",
    "kept",
    "start",
    "label",
    "column_0",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "ré", "tu", "ßa", "ne", "or", "vi", "zu", "ño", "el")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=1500):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(_SYLLABLES[n // 12**i % 12] for i in range(3)) for n in word_ids
    )


def edited(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words with out-of-vocabulary words."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Return null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    duplicate_text = generate_text("twice", 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\v\f "),
        (9004, "x"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_text("one", 60)),
        (9006, generate_text("other", 60)),
        (None, generate_text("unnamed", 60)),
        (None, None),
        (-(2**63), "\0\0 😀 中文 a b\x1c\x85 é\r\n\nend\n"),
        (2**63 - 1, "\n".join(generate_text(f"long{n}", 90, 1700) for n in range(500))),
        (9007, "y" * 3000),
        (9008, "ha " * 200),
    ]


def table(rows, **extra_columns):
    ids, texts = zip(*rows) if rows else ((), ())
    return pa.table(
        {
            "doc_id": pa.array(ids, "int64"),
            "text": pa.array(texts, "string"),
            **extra_columns,
        }
    )


def documents(spark, rows):
    """Create a three-partition documents DataFrame that includes `CONFLICTING_COLUMNS`."""
    extra_columns = {
        name: pa.array([name] * len(rows), "string") for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(table(rows, **extra_columns)).repartition(3)


def read(data_dir, table_name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def normalize_rows(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted((tuple(row) for row in rows), key=repr)
