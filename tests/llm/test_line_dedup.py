import io
import random
from collections import Counter
from contextlib import redirect_stdout
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerfold.llm import edit_join
from ledgerfold.llm.edit_distance import bounded_edit_distance
from ledgerfold.llm.edit_join import EditTolerance, near_repeats
from ledgerfold.llm.line_dedup import dedup_lines
from ledgerfold.llm.queries import deduplicated_lines
from ledgerfold.runtime import get_shared_folder
from ledgerfold.sources.folders import Folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_df_from_texts,
    generate_text,
    make_documents_table,
    add_typos,
)


def compute_edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance from the full dynamic programming table, row by row."""
    offsets = np.arange(len(b) + 1)
    code_points = np.array([*map(ord, b)])
    row = offsets
    for i, char in enumerate(a, 1):
        row = np.append(
            i, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


@cache
def pairs_in(line: str) -> Counter:
    return Counter(pairwise(line))


def matches(a: str, b: str, tolerance: EditTolerance) -> bool:
    """Return whether two lines are within the edit tolerance.

    The prefilter is safe: one edit changes the length by at most one and at most two bigrams.
    """
    max_edits = tolerance.edits(min(len(a), len(b)))
    if (
        abs(len(a) - len(b)) > max_edits
        or (pairs_in(a) - pairs_in(b)).total() > 2 * max_edits
    ):
        return False
    return compute_edit_distance(a, b) <= max_edits


def assert_finds_all_matches(
    spark, lines: list, tolerance: EditTolerance, crowded_segment: int
) -> None:
    lines = list(dict.fromkeys(lines))
    lines_df = spark.createDataFrame(enumerate(lines), "place int, line string")
    actual = [
        row.place
        for row in near_repeats(lines_df, tolerance, crowded_segment).collect()
    ]
    assert sorted(actual) == [
        position
        for position, line in enumerate(lines)
        if any(matches(line, other, tolerance) for other in lines[:position])
    ]


def compute_reference_line_dedup(texts: list, tolerance: EditTolerance) -> dict:
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        retained_lines = []
        exact_duplicates = []
        near_duplicates = []
        for line_number, line in enumerate((text or "").split("\n")):
            if not line.strip(" \t\r\x0b\x0c"):
                retained_lines.append(line)
                continue
            if line in seen:
                exact_duplicates.append(line_number)
            elif any(matches(line, other, tolerance) for other in seen):
                near_duplicates.append(line_number)
            else:
                retained_lines.append(line)
            seen.add(line)
        results[doc_id] = "\n".join(retained_lines), exact_duplicates, near_duplicates
    return results


def test_bounded_edit_distance_is_exact_up_to_bound(spark):
    rng, rows = random.Random(0), []
    for length in [*range(0, 130, 3), 61, 62, 124, 186, 400, 700, 900]:
        base = "".join(rng.choices("abcde😀", k=length))
        shifted = base[length // 4 :] + "x" * rng.randrange(length // 3 + 1)
        for other in (
            shifted,
            *(add_typos(rng, base, edits) for edits in (0, 2, 9, length // 2)),
        ):
            distance = compute_edit_distance(base, other)
            bounds = {0, max(distance - 1, 0), distance, 3 * distance + 200}
            rows += [(base, other, bound, min(distance, bound + 1)) for bound in bounds]
    pairs_df = spark.createDataFrame(
        rows, "a string, b string, bound int, expected int"
    )
    result_df = pairs_df.withColumn(
        "found", bounded_edit_distance(*map(F.col, ("a", "b", "bound")))
    )
    assert [row for row in result_df.collect() if row.found != row.expected] == []


def test_bounded_edit_distance_handles_alignments_on_band_edges(spark):
    rng, rows = random.Random(7), []
    for prefix_length, suffix_length in product(
        (0, 1, 2, 30, 31, 32, 61, 62, 63, 125), repeat=2
    ):
        middle = "".join(rng.choices("abcdefgh", k=rng.randrange(300, 362)))
        a, b = "x" * prefix_length + middle, middle + "y" * suffix_length
        distance = compute_edit_distance(a, b)
        bounds = {max(distance - 1, 0), distance, distance + 1}
        rows += [(a, b, bound, min(distance, bound + 1)) for bound in bounds]
    pairs_df = spark.createDataFrame(
        rows, "a string, b string, bound int, expected int"
    )
    result_df = pairs_df.withColumn(
        "found", bounded_edit_distance(*map(F.col, ("a", "b", "bound")))
    )
    assert [row for row in result_df.collect() if row.found != row.expected] == []


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(max_edits=3, chars_per_edit=2)]
)
def test_dedup_lines_matches_brute_force(spark, tolerance):
    rng = random.Random(1)
    bases = [
        generate_text(rng, 40)[:length]
        for length in [*range(1, 34), 47, 48, 95, 96, 119, 120]
    ]
    lines = [add_typos(rng, rng.choice(bases), rng.randrange(5)) for _ in range(600)]
    texts = (
        EDGE_CASE_TEXTS
        + ["\n".join(lines[n : n + 6]) for n in range(0, 600, 6)]
        + ["a" * 2999]
    )
    result_df = dedup_lines(make_df_from_texts(spark, texts), tolerance)
    assert collect_by_doc_id(
        result_df, "text", "exact_repeats", "near_repeats"
    ) == compute_reference_line_dedup(texts, tolerance)


def test_long_lines_match_up_to_one_edit_per_ten_characters(spark, tmp_path):
    # Synthetic lines with deliberate corruption.
    rng, texts, expected = random.Random(3), [], []
    for length in (30, 100, 919, 4000):
        for exceeds_tolerance in (0, 1):
            line = generate_text(rng, length)[:length]
            edit_positions = {*range(0, length - 9, 10), 5 * exceeds_tolerance}
            variant = "".join(
                "#" if n in edit_positions else char for n, char in enumerate(line)
            )
            texts.append(f"{line}\n{variant}")
            expected.append(texts[-1] if exceeds_tolerance else line)
    prefix = generate_text(rng, 80)
    suffix = generate_text(rng, 80)
    texts.append(f"{prefix} cat {suffix}\n{prefix} horse {suffix}")
    expected.append(f"{prefix} cat {suffix}")
    pq.write_table(
        make_documents_table(enumerate(texts)), tmp_path / "documents.parquet"
    )
    assert collect_by_doc_id(deduplicated_lines(spark, str(tmp_path)), "text") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("chars_per_edit, crowded_segment", [(10, 1000), (3, 3)])
def test_finds_all_matches_with_length_scaled_tolerance(
    spark, monkeypatch, chars_per_edit, crowded_segment
):
    monkeypatch.setattr(edit_join, "TURN_CHARACTERS", 8000)
    rng, lines = random.Random(4), []
    for length in [*range(1, 45), 63, 64, 79, 80, 89, 90, 99, 100, 130, 181, 350]:
        base, max_edits = generate_text(rng, length)[:length], length // chars_per_edit
        lines += [base, base[max_edits:], base + "é" * max_edits]
        lines += [add_typos(rng, base, max_edits + extra) for extra in (0, 1, 2)]
    rng.shuffle(lines)
    assert_finds_all_matches(
        spark, lines, EditTolerance(None, chars_per_edit), crowded_segment
    )


def test_finds_all_matches_with_skewed_segments(spark):
    rng = random.Random(2)
    base = generate_text(rng, 12)
    tolerance = EditTolerance(max_edits=2)
    lines = [add_typos(rng, base, rng.randrange(2, 5)) for _ in range(150)]
    lines += [
        f"Posted in the general forum, number {rng.randrange(10**5)}"
        for _ in range(150)
    ]
    lines += [add_typos(rng, line, 1) for line in lines[::5]]
    assert_finds_all_matches(spark, lines, tolerance, crowded_segment=3)


def overwrite_span(line: str, start: int, length: int, fill_char: str = "#") -> str:
    return line[:start] + fill_char * length + line[start + length :]


def rare_segment_searches(monkeypatch) -> list:
    """Return a list that collects the query plan and line count of each rare-segment search."""
    original_search = edit_join._by_rare_segments
    searches = []

    def record_search(members_df, *args):
        pairs_df = original_search(members_df, *args)
        with redirect_stdout(io.StringIO()) as plan:
            pairs_df.explain()
        searches.append((plan.getvalue(), members_df.select("id").distinct().count()))
        return pairs_df

    monkeypatch.setattr(edit_join, "_by_rare_segments", record_search)
    return searches


def test_skips_rare_segment_search_when_few_lines_are_unmatched(spark, monkeypatch):
    searches = rare_segment_searches(monkeypatch)
    # Synthetic lines with deliberate corruption. The last two have too many edits to match the first.
    base = generate_text(random.Random(8), 100)[:100]
    lines = [base, *(overwrite_span(base, start, 6) for start in range(94))]
    lines += [overwrite_span(base, 40, 12), overwrite_span(base, 10, 20)]
    assert_finds_all_matches(
        spark, lines, EditTolerance(), edit_join.SEGMENT_SKEW_THRESHOLD
    )
    assert searches == []


def test_rare_segment_search_stops_at_last_unmatched_line_and_avoids_broadcast(
    spark, monkeypatch
):
    searches = rare_segment_searches(monkeypatch)
    # Synthetic lines with deliberate corruption. Only the last 94 match an earlier line.
    base = generate_text(random.Random(8), 100)[:100]
    lines = [
        base,
        *(overwrite_span(base, 4 * n, 12, chr(ord("À") + n)) for n in range(22)),
    ]
    lines += [overwrite_span(base, start, 2) for start in range(94)]
    assert_finds_all_matches(
        spark, lines, EditTolerance(), edit_join.SEGMENT_SKEW_THRESHOLD
    )
    [(plan, line_count)] = searches
    assert line_count <= 23
    assert "Broadcast" not in plan


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    original_verify = edit_join._verified
    candidate_counts = []

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(edit_join, "_verified", count_and_verify)
    lines_df = spark.range(3000).selectExpr(
        "id AS place",
        "concat('All rights are reserved by the owner of the licence ', md5(string(id % 2999)),"
        " if(id = 2999, '!', '.')) AS line",
    )
    assert [row.place for row in near_repeats(lines_df, EditTolerance()).collect()] == [
        2999
    ]
    assert sum(candidate_counts) < 15_000


def test_unrelated_lines_are_not_joined_and_leave_no_temp_tables(spark, metered):
    lines_df = spark.range(2000).selectExpr(
        "id AS place",
        "concat(sha2(string(id), 512), sha2(string(-1 - id), 512)) AS line",
    )
    shared_folder = Folder(spark, get_shared_folder(spark))
    size_before = shared_folder.size()
    with metered() as metrics:
        assert near_repeats(lines_df, EditTolerance()).isEmpty()
    assert metrics.shuffled_rows < 3 * 2000 * (256 // 9)
    assert shared_folder.size() - size_before < 50_000


def test_skew_detection_aggregates_only_frequent_keys(spark, metered):
    # Synthetic lines with deliberate corruption: 300 independent pairs and one skewed group of 40.
    rng = random.Random(9)
    base, *others = (rng.randbytes(50).hex() for _ in range(301))
    lines = [base, *others, *(overwrite_span(line, 50, 1) for line in others)]
    lines += [overwrite_span(base, start, 1) for start in range(39)]
    lines_df = spark.createDataFrame(enumerate(lines), "place int, line string")
    with metered() as metrics:
        actual = sorted(
            row.place for row in near_repeats(lines_df, EditTolerance()).collect()
        )
    assert actual == list(range(301, 640))
    assert (
        0
        < metrics.rows_out(r"HashAggregate\(keys=\[key#\w+, low#\w+, zone_width#")
        < len(lines)
    )


def test_same_length_lines_are_split_across_passes(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "TURN_CHARACTERS", 2500)
    # Synthetic lines with deliberate corruption.
    rng = random.Random(6)
    bases = [generate_text(rng, 100)[:100] for _ in range(20)]
    lines = bases + [
        add_typos(rng, base, n).ljust(100)[:100] for base in bases for n in (8, 11)
    ]
    lengths_df = spark.createDataFrame([(len(line),) for line in lines], "length int")
    assert [
        num_splits
        for _, num_splits in edit_join._plan_passes(lengths_df, EditTolerance())
    ] == [3]
    assert_finds_all_matches(spark, lines, EditTolerance(), crowded_segment=2)


def test_very_long_lines_that_differ_at_both_ends_match(spark):
    middle = generate_text(random.Random(5), 30_000)[:160_000]
    lines_df = spark.createDataFrame(
        [(0, f"<{middle}>"), (1, f"[{middle}]")], ["place", "line"]
    )
    assert [row.place for row in near_repeats(lines_df, EditTolerance()).collect()] == [
        1
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "first line of the text\n\nsecond"
    rows = [(None, "first line of the test\nown"), (7, text), (7, text)]
    actual = (
        dedup_lines(make_documents_df(spark, rows))
        .select("doc_id", "text", "n_lines")
        .collect()
    )
    assert sorted(actual, key=str) == [(7, text, 3), (7, text, 3), (None, "own", 2)]
