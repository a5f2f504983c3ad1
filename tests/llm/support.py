"""Small test corpora and helpers. All texts and pages here are synthetic."""

from pathlib import Path
from random import Random

import duckdb

from tests.support import to_multiset, create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Null, blank, unusual and very long texts, plus a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "One"),
    (5, "Déjà VU 猫 \U0001f600 a\x00b"),
    (6, " ".join(f"w{i}" for i in range(120_000))),
    (7, "x" * 100_000),
    (8, "a row that comes twice over"),
    (8, "a row that comes twice over"),
    (9, "one text under this id"),
    (9, "and quite another under the same"),
    (None, "a text without any id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "id",
    "size",
    "tokens",
    "keeper",
    "component",
    "score",
    "shard",
    "matches",
    "rest",
    "a.b",
]


def generate_words(
    random: Random, num_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{random.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    random: Random, words: list[str], num_edits: int, vocab_size: int = 100_000
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = random.randrange(len(words))
        words[pos : pos + random.randrange(2)] = generate_words(
            random, random.randrange(2), vocab_size
        )
    return words


def documents(spark, rows, num_partitions=3):
    return create_df(spark, DOCS_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def get_conflicting_column_values():
    return tuple(f"own {name}" for name in CONFLICTING_COLUMNS)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def query_rows(tables_dir, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
            conn.read_parquet(str(Path(tables_dir) / f"{table}.parquet")).create_view(
                table
            )
        return conn.sql(sql).fetchall()


def query_multiset(tables_dir, sql):
    return to_multiset(query_rows(tables_dir, sql))
