"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from tillsight.operators.frames import create_small_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "rest",
    "row_key",
    "start",
    "count",
    "node",
    "group",
    "fraction",
    "token",
    "ids",
    "part",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "ÄÖ ß 日本語 😀",
    "a" * 5000,
    "ab " * 3000,
)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnoéß", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def create_df(spark, rows, schema="doc_id long, text string", clashing=()):
    """Create a DataFrame coalesced to two partitions, adding a constant column for each name in ``clashing``."""
    rows = [(*row, *clashing) for row in rows]
    return create_small_df(
        spark, rows, ", ".join([schema, *(f"`{name}` string" for name in clashing)])
    ).coalesce(2)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def unchanged(row, names=COLLIDING_COLUMNS) -> bool:
    return all(row[name] == name for name in names)
