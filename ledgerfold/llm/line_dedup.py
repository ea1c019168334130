"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Lines are ordered by document id, then by line number. Exact duplicates are first removed by digest,
and the remaining distinct lines are compared in :mod:`ledgerfold.llm.edit_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.arrays import let
from ledgerfold.llm.documents import DOC_KEY, WHITE_SPACE, WrappedDocuments
from ledgerfold.llm.edit_join import EditTolerance, near_repeats
from ledgerfold.llm.shuffles import materialize
from ledgerfold.operators.skew import salted_join

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def dedup_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return every row of ``docs`` with duplicate lines removed from its ``text``.

    A line is removed if it equals or matches an earlier line in any document, even if that line is
    also removed. No two remaining lines match. Text is split on line feeds, and blank lines are
    always kept. By default, lines of any length match within one edit per ten characters of the
    shorter line. Adds ``n_lines``, plus ``exact_repeats`` and ``near_repeats`` with the zero-based
    numbers of the removed lines.

    Null text becomes an empty string. Duplicate rows count as one document and get the same result.
    """
    wrapped_docs = WrappedDocuments(docs)
    texts = wrapped_docs.texts()
    line = F.col("line")
    line_digests = (
        texts.select(
            *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(line.rlike(f"[^{WHITE_SPACE}]"))
        .select(
            F.struct(*DOC_KEY, "line_no").alias("place"),
            *(
                F.xxhash64(F.lit(col_name), line).alias(col_name)
                for col_name in _DIGEST_COLUMNS
            ),
        )
    )
    line_digests = materialize(line_digests, "line-digests")
    distinct_lines = line_digests.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    distinct_lines = materialize(distinct_lines, "distinct-lines")
    duplicate_digests = distinct_lines.filter("copies > 1").select(
        *_DIGEST_COLUMNS, "first"
    )
    exact_duplicates = salted_join(
        line_digests, duplicate_digests, _DIGEST_COLUMNS, ["place"]
    ).filter("place > first")
    near_duplicates = near_repeats(
        _lookup_line_text(distinct_lines.select("first.*"), texts), tolerance
    )
    return _remove_duplicate_lines(
        wrapped_docs, exact_duplicates.select("place"), near_duplicates
    )


def _lookup_line_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    line_numbers = positions.groupBy(*DOC_KEY).agg(
        F.collect_list("line_no").alias("numbers")
    )
    selected_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "numbers",
            lambda line_no: F.struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        ),
    )
    return (
        texts.join(line_numbers, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select(*DOC_KEY, F.inline(selected_lines))
        .select(F.struct(*DOC_KEY, "line_no").alias("place"), "line")
    )


def _remove_duplicate_lines(
    wrapped_docs: WrappedDocuments,
    exact_duplicates: DataFrame,
    near_duplicates: DataFrame,
) -> DataFrame:
    duplicates_by_doc = (
        exact_duplicates.selectExpr("place.*", "true AS is_exact")
        .unionByName(near_duplicates.selectExpr("place.*", "false AS is_exact"))
        .groupBy(*DOC_KEY)
        .agg(
            F.expr("sort_array(collect_set(line_no) FILTER (WHERE is_exact)) AS exact"),
            F.expr(
                "sort_array(collect_set(line_no) FILTER (WHERE NOT is_exact)) AS near"
            ),
        )
    )
    exact_indices = F.coalesce("exact", F.array())
    near_indices = F.coalesce("near", F.array())
    lines = F.split("text", "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.concat(exact_indices, near_indices)
    )
    deduplicated_text = let(
        lines,
        lambda arr: F.array_join(F.transform(retained_indices, lambda i: arr[i]), "\n"),
    )
    return wrapped_docs.restore(
        wrapped_docs.with_findings(duplicates_by_doc),
        {
            "text": F.when(F.isnull("exact"), F.col("text")).otherwise(
                deduplicated_text
            ),
            "n_lines": F.when(F.col("text") == "", 0).otherwise(F.size(lines)),
            "exact_repeats": exact_indices,
            "near_repeats": near_indices,
        },
    )
