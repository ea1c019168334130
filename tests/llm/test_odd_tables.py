"""Contract tests for all operators: edge-case rows, passthrough columns and empty input."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerfold.llm import bpe, ngram_join, simhash, spot_signatures
from ledgerfold.llm.exact_dedup import DigestIndex
from ledgerfold.llm.line_dedup import dedup_lines
from ledgerfold.llm.mixing import plan_mix
from ledgerfold.llm.queries import STANDARD_MIX
from ledgerfold.llm.secret_scan import find_secrets
from ledgerfold.llm.shuffles import tiled_join
from ledgerfold.llm.substring_dedup import remove_repeats
from ledgerfold.llm.token_alignment import align_tokens, with_support
from ledgerfold.llm.toxicity import fit_toxicity
from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

OPERATORS = {
    "lines": dedup_lines,
    "spot_signatures": spot_signatures.with_fingerprints,
    "spot_classes": spot_signatures.near_duplicates,
    "mixing": lambda df: plan_mix(df, STANDARD_MIX),
    "toxicity": lambda df: fit_toxicity(
        df, df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    ).score(df),
    "substrings": remove_repeats,
    "exact": lambda df: DigestIndex.temporary(df.sparkSession).admit(df),
    "bpe": bpe.encode,
    "secrets": find_secrets,
    "simhash": simhash.near_duplicates,
    "alignment": lambda df: with_support(align_tokens(df)),
    "shingles": ngram_join.near_duplicates,
}

#: Column names the operators use internally, followed by the output columns they add.
INTERNAL_COLUMN_NAMES = [
    "doc_no",
    "doc_hash",
    "node",
    "salt",
    "draw",
    "spans",
    "exact",
    "carried_0",
    "a.b`c",
]
INTERNAL_COLUMN_NAMES += ["row_no", "own_0", "aligned", "digest_high"]
ADDED = [
    "KEPT",
    "size",
    "fingerprint",
    "n_lines",
    "n_bytes",
    "n_tokens",
    "secrets",
    "toxicity",
]
ADDED += ["Pairs", "n_best", "groups", "n_shingles"]


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, name):
    long_text = generate_text(random.Random(1), 60_000)
    rows = [(n, text, None) for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])]
    rows += [
        (None, None, None),
        (None, "one", "web"),
        (4, "one", "web"),
        (4, "other", ""),
        rows[4],
    ]
    docs_df = make_documents_df(spark, rows).select(
        "*", *(F.lit(n).alias(n) for n in INTERNAL_COLUMN_NAMES + ADDED)
    )
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("k"), "source"))
    result_df = OPERATORS[name](docs_df)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    actual = result_df.collect()
    assert Counter((row.doc_id, row.tags["k"]) for row in actual) == Counter(
        r[::2] for r in rows
    )
    assert all(
        row[column] == column for row in actual for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](make_documents_df(spark, [])).collect() == []


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("id", "0 AS key")
    lookup_df = spark.range(2).selectExpr("int(id) AS key", "id + 7 AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"])
        partition_sizes = Counter(
            joined_df.select(F.spark_partition_id(), "value").collect()
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 1000


def test_tiled_join_returns_each_matching_pair_once(spark):
    left_df = spark.range(50).selectExpr("least(id, 3) AS key", "id AS a")
    right_df = spark.range(1, 40).selectExpr("least(id, 3) AS key", "id AS b")
    condition = F.expr("abs(a - b) <= 5")
    expected = sorted(left_df.join(right_df, "key").filter(condition).collect())
    assert (
        sorted(tiled_join(left_df, right_df, "key", condition, tile_rows=7).collect())
        == expected
    )
