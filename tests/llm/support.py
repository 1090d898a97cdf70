"""Synthetic test documents and single-node reference implementations of the operator logic."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from flowsift.runtime.frames import create_local_dataframe

# Synthetic edge-case texts that the operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\tthree",
    "one two three",
    " one two three ",
    "no break space\x1cand\x85controls\x00",
    "ÉCOLE École école İstanbul ΟΔΥΣΣΕΥΣ é ́",
    "中文没有空格，日本語も。 😀👩‍👩‍👧 ﬁ",
    "it's they'll 'S '' 123 4,567.89 ½ x²   \n\n  y",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|><|endoftext",
    "ne࢏w le꟎tters a\U000323b0b",
    "z" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block body bucket count first_id held_back ids keep_id kept label length name node offset piece
    rank root row salt score shard start unit verdict
""".split()


def documents(spark, texts, num_partitions=3):
    """Create a repartitioned DataFrame of texts, with `doc_id` numbered from 0 in input order."""
    docs_df = create_local_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    )
    return docs_df.repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS))


def collect_by_doc_id(df):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}


def column(df, column_name):
    """Collect a column's values, ordered by `doc_id`."""
    return [row[column_name] for _, row in sorted(collect_by_doc_id(df).items())]


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def lower_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def read_sample_texts(data_dir):
    return (
        pq.read_table(Path(data_dir) / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
