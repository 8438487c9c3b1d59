"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "_key",
    "_fact",
    "_row",
    "_values",
    "_rank",
    "_cell",
    "node",
    "lane",
    "content",
    "line",
    "size",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"own"}


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InArrow", "InPandas"))


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic text of ``num_words`` synthetic words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def reference_similarity_clusters(
    texts: Mapping[Hashable, str], shingle_fn: Callable[[str], set]
) -> dict:
    """Map each key to the smallest key in its connected component, linking pairs with Jaccard similarity >= 0.8."""
    shingles = {key: shingle_fn(text) for key, text in texts.items()}
    pairs = combinations([key for key in shingles if shingles[key]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return reference_connected_components(shingles, edges)
