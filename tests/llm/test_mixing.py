import math
import random
import re
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerfold.llm import mixing
from ledgerfold.llm.mixing import MixConfig, mix_sources, plan_mix, with_source_targets
from ledgerfold.llm.queries import STANDARD_MIX, source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    make_documents_table,
)


def compute_reference_targets(sizes: dict, config: MixConfig) -> dict:
    """Compute source targets by iteratively capping sources and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: config.weights[n % len(config.weights)] for n, name in enumerate(names)
    }
    capped: dict = {}
    while True:
        remaining = config.total_share * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in names if name not in capped)
        targets = {
            name: remaining * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        over_cap = [
            name for name in targets if targets[name] > config.max_epochs * sizes[name]
        ]
        if not over_cap:
            return targets | capped
        capped |= {name: config.max_epochs * sizes[name] for name in over_cap}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["Z", "a", "é", "￿", "😀", "", None]
    texts = [
        generate_text(rng, rng.randrange(1, 60)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    return [(n, text, rng.choice(sources)) for n, text in enumerate(texts)] + [
        (-1, None, "mute")
    ]


def test_each_source_is_within_half_a_document_of_target(spark, rows):
    plan = collect_by_doc_id(
        plan_mix(make_documents_df(spark, rows), STANDARD_MIX),
        "size",
        "target",
        "copies",
    )
    sizes = Counter()
    sampled_sizes = Counter()
    copies_by_source = {}
    for doc_id, text, source in rows:
        size, _, num_copies = plan[doc_id]
        assert size == len(re.findall("[^ \t-\r]+", text or ""))
        sizes[source] += size
        sampled_sizes[source] += size * num_copies
        copies_by_source.setdefault(source, set()).add(num_copies)
    targets = compute_reference_targets(sizes, STANDARD_MIX)
    assert all(
        plan[doc_id][1] == pytest.approx(targets[source]) for doc_id, _, source in rows
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )
    assert all(
        max(counts) - min(counts) <= 1 and max(counts) <= 2
        for counts in copies_by_source.values()
    )


def test_query_matches_reference_weighted_sampling(spark, rows, tmp_path):
    def compute_sampling_key(row: tuple) -> float:
        text, row_hash = row[1] or "", 42
        for part in (struct.pack("<i", 0), struct.pack("<q", row[0]), text.encode()):
            row_hash = xxh64_intdigest(part, row_hash)
        quality = len(regex.findall(r"[\p{L}\p{M} \t-\r]", text)) / (len(text) or 1)
        return -math.log(((row_hash >> 12) + 0.5) / 2**52) / max(
            quality, mixing.MIN_QUALITY
        )

    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows
    }
    sizes, expected = Counter(), {}
    for doc_id, _, source in rows:
        sizes[source] += word_counts[doc_id]
    for source, target in compute_reference_targets(sizes, STANDARD_MIX).items():
        epochs, remaining = divmod(target, sizes[source] or 1)
        for doc_id, *_ in sorted(
            (row for row in rows if row[2] == source), key=compute_sampling_key
        ):
            expected[doc_id] = word_counts[doc_id] * (
                epochs + (word_counts[doc_id] / 2 < remaining)
            )
            remaining -= word_counts[doc_id]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    assert collect_by_doc_id(source_mix(spark, str(tmp_path)), "taken") == expected


def test_budget_cutoff_can_split_duplicate_rows(spark):
    plan_df = plan_mix(
        make_documents_df(spark, [(1, "a b c", "x")] * 100), STANDARD_MIX
    )
    assert Counter(row.copies for row in plan_df.collect()) == {1: 50, 2: 50}


def test_mix_matches_plan_regardless_of_partitioning_and_join_strategy(
    spark, rows, monkeypatch
):
    plan = collect_by_doc_id(
        plan_mix(make_documents_df(spark, rows), STANDARD_MIX), "copies"
    )
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    mixed_df = mix_sources(
        make_documents_df(spark, reversed(rows)).repartition(7), STANDARD_MIX
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(plan)


def test_sampling_is_quality_weighted_without_replacement(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 2 WHEN 1 THEN 1 END")
    mixed_df = mix_sources(docs_df, MixConfig([1], total_share=1.25 / 3), quality)
    sample_counts = Counter(row.doc_id % 3 for row in mixed_df.collect())
    # Sampling half of the weight-1 documents corresponds to three quarters of the weight-2 ones.
    assert sample_counts.total() == 2500 and sample_counts[2] == 0
    assert sample_counts[0] == pytest.approx(1500, abs=60)


def test_targets_respect_named_weights_and_epoch_caps(spark):
    sizes_df = spark.createDataFrame(
        [("web", 100), ("books", 10), (None, 50), ("spam", 40)],
        "source string, source_size long",
    )

    def compute_targets(share: float) -> dict:
        config = MixConfig({"web": 2, "books": 5, None: 1}, total_share=share)
        return dict(
            with_source_targets(sizes_df, config).select("source", "target").collect()
        )

    assert compute_targets(1) == {"web": 120, "books": 20, None: 60, "spam": 0}
    assert compute_targets(9) == {"web": 200, "books": 20, None: 100, "spam": 0}


def test_targets_match_reference_for_many_skewed_sources(spark):
    sizes_df = spark.range(100_000).selectExpr(
        "nullif(concat('host', id), 'host7') AS source",
        "shiftright(pmod(xxhash64(id), 1000000), int(id % 21)) AS source_size",
    )
    expected = compute_reference_targets(dict(sizes_df.collect()), STANDARD_MIX)
    actual = (
        with_source_targets(sizes_df, STANDARD_MIX).select("source", "target").collect()
    )
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(expected)


def test_duplicate_rows_count_toward_source_size_and_are_sampled_together(spark):
    docs_df = make_documents_df(spark, [(1, "a b", "x")] * 2 + [(None, "c d", "x")] * 2)
    plan = (
        plan_mix(docs_df, STANDARD_MIX)
        .select("source_size", "doc_id", "copies")
        .collect()
    )
    assert sorted(row.copies for row in plan) == [1, 1, 2, 2]
    assert len(set(plan)) == 2 and plan[0].source_size == 8
