"""Small test corpora and helpers. All texts, URLs and corrupt files in these tests are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from locusmill.runtime.sizing import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he in er an re on ing ed st ly wh",
    "de": "sch ung ei ch ü ß ge keit ä zu ie lich",
    "fr": "eau é ou è oi le que eux ç ment ier aux",
    "ru": "по ст ов ра ни ка ть ско ый же ли да",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "12 345 ?!",
    "trailing space ",
    "  Tabs\tand\r\nline\x0bends\x0c\x1c\x85\u00a0\u2003here",
    "\0nul \ufeffmark \ufffd",
    "It's ''s 'LL we'VE 12² ٣ x1y2",
    "ΟΔΥΣΣΕΥΣ İstanbul J\u030c e\u0301 ﬁ ǅ",
    "▁marked ▁▁ spa▁ces▁",
    "<|endoftext|><|startoftext|>a<|ENDOFTEXT|> b<|endoftext|>",
    "漢字とかな😀👩‍👩‍👧 한국어 ᄒᆞᆫ",
    " " * 70 + "indented" + "=" * 90,
]


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# A text that exceeds the slice size of the vectorized code, and a word far longer than any token or packed key.
LONG_TEXTS = [generate_text("long", 200_000), "ab" * 20_000]


def create_df(spark, rows, schema="doc_id long, text string"):
    return create_literal_df(spark, rows, schema)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        dict.fromkeys(
            ("_value", "line", "position", "hash", "count", *names), F.lit("mine")
        )
    )


def collect_sorted_rows(df, *columns):
    """Collect the selected columns as tuples in a deterministic, null-safe order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


def write_tables(output_dir, **tables):
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
