"""Small synthetic test corpora and edge-case texts that every operator must handle."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "one two three four",
    "12 345 ... 6,7",
    "  leading and trailing  ",
    "It's the dog's, isn't it?! They'll say: 'no'.",
    "tabs\tand\x0bother\x0cbreaks\r\nhere",
    "no-break\u00a0 space\u2003 and\u2028 line \u0085 ends\x1c\x1d \x1f x",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul straße e\u0301, 3 × 4 ÷. Привет, мир.",
    "漢字のテキスト。改行なし 🙂🙂 \U0001f9ea",
    "nul\x00inside \x00 text",
    "special <|endoftext|> and <s> tokens</s>.",
    "a" * 3000,
    "spaces" + " " * 100 + "between\n\n\n  lines",
    "again and again " * 40,
]

ALPHABETS = {"north": "kt aeo nr s", "south": "bl iu mz d", "east": "пр ао ст н"}


def generate_text(seed, n_words, language="north"):
    """Generate random words in a synthetic language, grouped into sentences and lines."""
    rng = random.Random(seed)
    char_groups = ALPHABETS[language].split()
    words = (
        "".join(rng.choice(chars) for chars in char_groups * 3)[: rng.randint(2, 12)]
        for _ in range(n_words)
    )
    separators = ([" "] * 6 + [". "]) * 2 + [" "] * 4 + [".\n"]
    return (
        "".join(
            word + separators[i % len(separators)] for i, word in enumerate(words)
        ).rstrip(". \n")
        + "."
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def create_documents_df(spark, texts, doc_ids=None, **columns):
    ids = pa.array(range(len(texts)) if doc_ids is None else doc_ids, pa.int64())
    extra_cols = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_cols})
    ).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add literal columns with the given names, plus one whose name requires quoting."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*names, "odd.name"))
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()
