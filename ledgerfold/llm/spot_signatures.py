"""SpotSigs document fingerprints, built from the words that follow stopwords.

Articles and auxiliary verbs are spread evenly through prose and rare in menus, lists and other
boilerplate. Each one anchors a signature made of the anchor and a chain of the next content words.
A document's fingerprint is its set of signatures. See Theobald, Siddharth and Paepcke, "SpotSigs:
robust and efficient near duplicate detection in large web collections" (2008).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.arrays import let
from ledgerfold.llm.classes import assign_duplicate_classes, flag_class_representatives
from ledgerfold.llm.documents import DOC_KEY, to_doc_id, select_key_and_text
from ledgerfold.llm.set_join import jaccard, find_spanning_edges
from ledgerfold.llm.shuffles import materialize

#: Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been have has had can will
    der die das den dem ein eine ist sind war hat wird
    le la les un une des est sont ont
    el los las una es son fue
    """.split())

#: Prepositions, conjunctions and pronouns of the same languages, skipped when building chains.
SKIPPED = tuple("""
    of and to in that it for on with as by at from this or not but
    und zu von mit sich auf für im nicht als auch
    de du et en que qui dans pour sur au avec par à
    y del se por con para al lo
    """.split())

#: Each window of this many content words without an anchor gets a fallback anchor. This yields
#: roughly the same number of signatures per word as prose.
STRETCH = 8


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for signature extraction.

    A chain has ``chain_length`` content words, taking every ``spacing``-th one after the anchor.
    """

    anchors: tuple[str, ...] = ANCHORS
    skipped: tuple[str, ...] = SKIPPED
    chain_length: int = 3
    spacing: int = 1

    def signatures(self, text: Column) -> Column:
        """Return a text's sorted, distinct 64-bit signature hashes. The array is never empty.

        Words are lowercased runs of letters and digits. Chains are truncated at the end of the
        text, and anchors with an empty chain are ignored.

        Lists and tables have no anchors, so fallback anchors are used: the word with the lowest
        checksum in each window of ``STRETCH`` unanchored content words, plus the word whose chain
        ends the unanchored run. An edit therefore changes only nearby signatures. If a text is too
        short to yield any signature, every content word starts a chain. A text with no content
        words, including a null or empty one, is hashed whole as a single signature.
        """
        text = F.coalesce(text, F.lit(""))
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        hashes = _default_if_empty(let(words, self._chains), F.array(F.xxhash64(text)))
        return F.sort_array(F.array_distinct(hashes))

    def _chains(self, words: Column) -> Column:
        offsets = range(
            self.spacing - 1, self.spacing * self.chain_length, self.spacing
        )

        def with_stopword_mask(is_stopword: Column) -> Column:
            def with_content(content: Column) -> Column:
                def hash_chain(head: Column, next_idx: Column) -> Column:
                    return F.xxhash64(
                        head, *(F.get(content, next_idx + n) for n in offsets)
                    )

                def build_spot(idx: Column, stopwords_before: Column) -> Column:
                    next_idx = idx - stopwords_before
                    has_chain = next_idx + offsets.start < F.size(content)
                    spot = F.struct(words[idx].alias("anchor"), next_idx.alias("next"))
                    return F.when(words[idx].isin(*self.anchors) & has_chain, spot)

                def hash_fallback(idx: Column) -> Column:
                    return hash_chain(content[idx], idx + 1)

                def with_spots(spots: Column) -> Column:
                    fallback_indices = F.zip_with(
                        F.array_prepend(spots["next"], 0),
                        F.array_append(spots["next"], F.size(content)),
                        lambda start, stop: self._stand_ins(content, start, stop),
                    )
                    hashes = F.concat(
                        F.transform(
                            spots, lambda spot: hash_chain(spot["anchor"], spot["next"])
                        ),
                        F.transform(
                            F.flatten(F.array_compact(fallback_indices)), hash_fallback
                        ),
                    )
                    return _default_if_empty(
                        hashes, F.transform(content, lambda _, idx: hash_fallback(idx))
                    )

                stopword_indices = F.transform(
                    is_stopword, lambda flag, idx: F.when(flag, idx)
                )
                spots = F.array_compact(
                    F.transform(F.array_compact(stopword_indices), build_spot)
                )
                return let(spots, with_spots)

            return let(F.filter(words, lambda _, idx: ~is_stopword[idx]), with_content)

        return let(
            F.transform(words, lambda w: w.isin(*self.anchors, *self.skipped)),
            with_stopword_mask,
        )

    def _stand_ins(self, content: Column, start: Column, stop: Column) -> Column:
        """Return fallback anchor indices in ``[start, stop)``, or null if the range is too short."""

        def select_anchors(checksums: Column) -> Column:
            def window_argmin(offset: Column) -> Column:
                window = F.slice(checksums, offset + 1, STRETCH)
                return (
                    start
                    + offset
                    + F.array_position(window, F.array_min(window)).cast("int")
                    - 1
                )

            min_indices = F.transform(
                F.sequence(F.lit(0), stop - start - STRETCH), window_argmin
            )
            last_idx = F.greatest(start, stop - 1 - self.spacing * self.chain_length)
            return F.array_distinct(F.array_append(min_indices, last_idx))

        checksums = F.transform(
            F.slice(content, start + 1, stop - start), lambda w: F.crc32(w)
        )
        return F.when(stop - start >= STRETCH, let(checksums, select_anchors))


def fingerprint(signatures: Column) -> Column:
    """Hash a signature set to a SHA-256 hex digest for equality checks."""
    return F.sha2(F.array_join(signatures.cast("array<string>"), ","), 256)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    return jaccard(left, right)


def with_fingerprints(
    docs: DataFrame, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` columns without a shuffle."""
    signatures_df = docs.withColumn("signatures", spots.signatures(F.col("text")))
    return signatures_df.withColumn("fingerprint", fingerprint(F.col("signatures")))


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Flag near-duplicates by adding ``component_id`` and ``kept``.

    Documents are connected when their :func:`signature_similarity` is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for exactly
    one row with that id, even if the input has duplicate rows. Null texts are treated as empty.
    """
    signatures_df = select_key_and_text(docs).select(
        *DOC_KEY, spots.signatures(F.col("text")).alias("signatures")
    )
    wrapped_docs, flagged_df = flag_class_representatives(
        docs, cluster_by_signatures(materialize(signatures_df, "signatures"), threshold)
    )
    return wrapped_docs.restore(
        flagged_df, {"component_id": to_doc_id("keep_no"), "kept": F.col("kept")}
    )


def cluster_by_signatures(
    signatures_df: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Assign duplicate classes from a materialized table of document keys and ``signatures``."""
    members = signatures_df.select(
        *DOC_KEY, "signatures", F.xxhash64("signatures").alias("node")
    )
    signature_sets = members.groupBy("node").agg(
        F.first("signatures").alias("elements"), F.count("*").alias("copies")
    )
    edges = find_spanning_edges(
        materialize(signature_sets, "signature-sets"), threshold
    )
    return assign_duplicate_classes(members.drop("signatures"), edges)


def _default_if_empty(items: Column, fallback: Column) -> Column:
    return let(items, lambda arr: F.when(F.size(arr) > 0, arr).otherwise(fallback))
