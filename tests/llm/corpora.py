"""Small synthetic corpora and reference implementations of logic shared by several operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

#: Regression inputs that have broken text operators before.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "Two WORDS",
    "no break space\x1cand\x85controls\x00here",
    "İstanbul STRAẞE ΟΔΟΣ ſ K",
    "😀 👩‍👩‍👧 𝒳 é 日本語のテキスト",
    "a" * 3000,
    "ab" * 700,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()
_STOPWORDS = "the a is was of and to in".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


def add_typos(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abcé😀"
) -> str:
    """Apply ``num_edits`` random single-character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        added, removed = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position] + added * rng.choice(alphabet) + text[position + removed :]
        )
    return text


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(spark, rows: Iterable[tuple]):
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def make_df_from_texts(spark, texts: Iterable[str | None]):
    return make_documents_df(spark, enumerate(texts))


def collect_by_doc_id(df, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.selectExpr("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def read_texts(folder) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def brute_force_components(num_nodes: int, has_edge) -> dict[int, int]:
    """Label the connected components of ``range(num_nodes)`` by checking every pair of nodes."""
    labels = list(range(num_nodes))
    for dst in range(num_nodes):
        for src in range(dst):
            if labels[src] != labels[dst] and has_edge(src, dst):
                low, high = sorted((labels[src], labels[dst]))
                labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))
