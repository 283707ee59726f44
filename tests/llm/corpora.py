"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from grantmill.operators.rows import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "id_order",
    "text_hash",
    "doc",
    "size",
    "words",
    "node",
    "start",
    "score",
    "_key_hash",
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words, letters="abcdefghijklmnopqrstuvwxyzäé"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edit_words(text, indices, marker="changed"):
    words = text.split(" ")
    for index in indices:
        words[index] = f"{marker}{index}"
    return " ".join(words)


# Nulls in every column, empty, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, "web"),
    (9003, " \t\n\x0b\x0c\r ", "en", None),
    (9004, "one", "en", "web"),
    (9005, "😀   İß \x00 ǅ x", None, None),
    (9006, random_text("long", 30_000), "en", "books"),
    (9007, random_text("repeated row", 90), "en", "web"),
    (9007, random_text("repeated row", 90), "en", "web"),
    (9008, random_text("shared id", 70), "en", "web"),
    (9008, random_text("same id", 80), "en", "web"),
    (None, random_text("no id", 60), "en", "web"),
    (None, None, None, None),
]


def documents(spark, rows, with_conflicting_columns=True):
    """Build a DataFrame from (doc_id, text[, lang[, source]]), plus optional conflicting columns."""
    extra_cols = CONFLICTING_COLUMNS if with_conflicting_columns else ()
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    full_rows = [
        (*row, row[1] and len(row[1]) or 0, *extra_cols) for row in padded_rows
    ]
    schema = ", ".join([DOCUMENTS_SCHEMA, *(f"{name} string" for name in extra_cols)])
    return create_local_df(spark, full_rows, schema)


def read_sample_rows(sample_dir, table_name, *columns):
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
