"""Small test corpora. All words, texts and IDs are synthetic."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources.local import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names of the operators' output and intermediate columns, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "digest",
    "copies",
    "size",
    "key",
    "part",
    "place",
    "cell",
    "words",
    "topic",
    "n_tokens",
    "matches",
    "found",
    "line",
    "lines",
    "doc_key",
    "score",
    "shard",
    "n_words",
    "address",
    "_salt",
    "a.b",
    "with `quote`",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "né",
    "su",
    "tor",
    "ven",
    "Wa",
    "xi",
    "zü",
    "bre",
    "dan",
    "文",
    "fo",
    "gu",
    "hep",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng.getrandbits(32), rng.randint(0, 1)
        ).split()
        words = words or ["ka"]
    return " ".join(words)


def build_edge_case_rows(first_id: int = 9_000) -> list[tuple[int, str | None]]:
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "ONE",
        "x" * 70_000,
        "a " * 300,
        "🙂 é\x00 ß",
        generate_text(99, 30_000),
        None,
    ]
    return list(enumerate(texts, first_id))


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"'kept' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, *replaced_columns: str
) -> None:
    rows = result.collect()
    assert rows and len(result.columns) == len(set(result.columns))
    assert all(
        row[name] == "kept"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    )


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components
