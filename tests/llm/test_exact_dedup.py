import hashlib

import duckdb
import pyarrow.parquet as pq

from ledgerfold.llm.exact_dedup import DigestIndex
from ledgerfold.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    read_texts,
    make_documents_table,
)


def compute_reference_exact_dedup(rows: list) -> list:
    """Compute each row's expected result by ranking rows with equal text, ignoring whitespace."""
    ids_by_text, results = {}, []
    for doc_id, text in sorted(
        rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0])
    ):
        ids_by_text.setdefault(b"".join((text or "").encode().split()), []).append(
            doc_id
        )
    for text, ids in ids_by_text.items():
        digest = hashlib.sha256(text).hexdigest()
        results += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return sorted(results, key=str)


def test_matches_sql_and_reference_implementation(spark, data_dir, tmp_path):
    texts = [
        *read_texts(data_dir / "sf0.001").values(),
        *EDGE_CASE_TEXTS,
        "o ne",
        "on\te",
        "o ne",
    ]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, "shares an id"),
        (None, "one "),
        (None, "alone"),
    ]
    rows += [(1000 + n, "hot") for n in range(200)]
    documents = make_documents_table(rows)
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        expected = conn.sql(EXACT_DUPLICATES_SQL)
        actual = exact_duplicates(spark, str(tmp_path))
        assert actual.columns == expected.columns
        assert sorted(expected.fetchall(), key=str) == compute_reference_exact_dedup(
            rows
        )
    assert sorted(
        collect_sorted_rows(actual), key=str
    ) == compute_reference_exact_dedup(rows)


def test_reopened_index_retains_earlier_batches_and_replay_is_idempotent(
    spark, tmp_path
):
    path = str(tmp_path / "index")
    DigestIndex(spark, path, buckets=3).admit(
        make_documents_df(spark, [(5, "a b"), (6, "c")])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, path, buckets=8)
    batch = make_documents_df(spark, [(1, "a    b"), (2, "new"), (3, "n e w")])
    expected = {1: (5, False), 2: (3, False), 3: (3, True)}
    assert collect_by_doc_id(index.admit(batch), "keep_id", "kept") == expected
    assert (
        collect_by_doc_id(index.admit(batch, instalments=1), "keep_id", "kept")
        == expected
    )
    assert (index.buckets, index.entries().count()) == (3, 3)


def test_anti_join_uses_sort_merge_and_shuffles_only_incoming_batch(spark, capsys):
    index = DigestIndex.temporary(spark)
    index.admit(make_documents_df(spark, [(1, "known")]))
    index.unseen(
        spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
