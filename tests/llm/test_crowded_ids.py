"""Data skew tests: a hot or null ``doc_id`` covering most rows must not overload a single task."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerfold.llm import documents, simhash
from ledgerfold.llm.documents import DOC_KEY, WrappedDocuments
from ledgerfold.llm.exact_dedup import DigestIndex
from ledgerfold.llm.line_dedup import dedup_lines
from ledgerfold.llm.substring_dedup import remove_repeats
from ledgerfold.runtime import session_settings
from tests.llm.corpora import make_documents_df, generate_text

COPIES = 1500
FIRST, SECOND, THIRD = (generate_text(random.Random(seed), 100) for seed in range(3))
ROWS = [*[(7, FIRST), (None, SECOND)] * COPIES, (7, THIRD), (9, FIRST), (3, None)]

#: Without these settings, Spark would mask shuffle skew on such a small dataset.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def collect_row_counts(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_findings_join_spreads_duplicate_rows_across_partitions(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        wrapped = WrappedDocuments(make_documents_df(spark, ROWS))
        findings = (
            wrapped.rows.filter("doc_no = 7")
            .selectExpr(*DOC_KEY, "true AS found")
            .distinct()
        )
        rows = (
            wrapped.with_findings(findings)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        assert wrapped.texts().count() == 2 + 2 + 3
    assert max(Counter(row.task for row in rows).values()) < COPIES / 2
    assert Counter(row.found for row in rows) == {True: COPIES + 1, None: COPIES + 2}
    first_copies = [(row.doc_no, row.text) for row in rows if row.is_first_copy]
    assert sorted(first_copies) == sorted({(row.doc_no, row.text) for row in rows})


def test_dedup_keeps_same_row_with_or_without_skew_handling(spark, monkeypatch):
    docs = make_documents_df(spark, [(7, FIRST, f"source {n}") for n in range(COPIES)])
    hot_key_result = DigestIndex.temporary(spark).drop_duplicates(docs).collect()
    monkeypatch.setattr(documents, "CROWDED_ID", COPIES)
    assert (
        DigestIndex.temporary(spark).drop_duplicates(docs).collect() == hot_key_result
    )
    assert len(hot_key_result) == 1


@pytest.mark.parametrize(
    "judge",
    [
        simhash.near_duplicates,
        lambda docs: DigestIndex.temporary(docs.sparkSession).admit(docs),
    ],
    ids=["simhash", "exact"],
)
def test_keeps_one_row_per_duplicate_group(spark, judge):
    assert collect_row_counts(
        judge(make_documents_df(spark, ROWS)), "doc_id", "text", "kept"
    ) == {
        (7, FIRST, True): 1,
        (7, FIRST, False): COPIES - 1,
        (9, FIRST, False): 1,
        (None, SECOND, True): 1,
        (None, SECOND, False): COPIES - 1,
        (7, THIRD, True): 1,
        (3, None, True): 1,
    }


def test_line_dedup_treats_duplicate_rows_as_one_document(spark):
    assert collect_row_counts(
        dedup_lines(make_documents_df(spark, ROWS)), "doc_id", "text"
    ) == {
        (7, FIRST): COPIES,
        (9, ""): 1,
        (None, SECOND): COPIES,
        (7, THIRD): 1,
        (3, ""): 1,
    }


def test_substring_dedup_treats_duplicate_rows_as_repeated_text(spark):
    assert collect_row_counts(
        remove_repeats(make_documents_df(spark, ROWS)), "doc_id", "text"
    ) == {
        (7, ""): COPIES,
        (9, ""): 1,
        (None, ""): COPIES,
        (7, THIRD): 1,
        (3, ""): 1,
    }
