"""Small synthetic test corpora and helpers for comparing results."""

import random
from collections import Counter

SYLLABLES = "ka lo mi né ru sa ti vo ße 界 an er".split()
DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "nul\x00 nbsp\xa0 line\u2028 İstanbul 😀 <|endoftext|> end"),
    (None, "a row without an id"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_metadata anchor anchors bucket component_id content copies digest kept lane length locator "
    "n_links n_tokens node others prompt route row score size spans start target turns weight a.b "
    "dropped entry high holder id is_anchor low n place shard vector whitened width window"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = (f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(rows, schema).coalesce(3).selectExpr("*", *extra_columns)
    )


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def find_component_roots(ids, edges) -> dict:
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_python_operators(df) -> list[str]:
    """Return the kinds of Python operator that appear in the DataFrame's physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [name for name in ("Python", "Pandas", "Arrow") if name in plan]
