"""Per-category toxicity scoring with a classifier chain trained on labelled documents.

Spark counts the words and word stems in a bounded sample of the labelled documents and selects
those associated with any category. The chain is fitted on their counts, and then scores each
partition locally, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.classifier_chain import ClassifierChain, SparseMatrix
from ledgerfold.llm.documents import WrappedDocuments, text_or_empty
from ledgerfold.llm.shuffles import materialize
from ledgerfold.runtime import ship_package

#: Prefix lengths used as stems, so that inflections of a word share terms.
STEM_LENGTHS = (4, 5, 6, 7)

#: A term is selected only if it raises the odds of some category by this factor and reaches this
#: G statistic (p is about 0.001).
MIN_ODDS_RATIO = 4.0
MIN_ASSOCIATION = 10.8

_WORD = re.compile(r"[^\W_]+")
_TERM_COUNTS_TYPE = pa.list_(pa.struct([("term", pa.int32()), ("count", pa.int32())]))
_TYPICAL_CHARS = 600
_TEXTS_PER_BATCH = 500
_NMF_ITERATIONS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limit and hyperparameters for training.

    At most ``max_examples`` labelled documents are used, sampled by the hash of their id. Only
    the counts of their discriminative terms are collected to the driver, not the texts.
    """

    max_examples: int = 20_000
    folds: int = 3
    penalty: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier whose last category is the overall toxicity label.

    ``terms`` maps stems, and whole words followed by a space, to a confidence weight from 0 to 1.
    ``kind_terms`` holds the term weights of each category inferred from the data.
    """

    categories: tuple[str, ...]
    terms: Mapping[str, float]
    chain: ClassifierChain
    kind_terms: Mapping[str, Mapping[str, float]]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``toxicity``, a struct of each category's probability, and ``is_toxic``.

        Null text is scored as an empty string, and duplicate rows are kept and scored.
        """
        scored = docs.withColumn("toxicity", self._probabilities(docs))
        return scored.withColumn(
            "is_toxic", F.col("toxicity")[self.categories[-1]] >= threshold
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Drop the rows that :meth:`score` flags as toxic and return the rest unchanged."""
        wrapped = WrappedDocuments(docs)
        return wrapped.restore(
            self.score(wrapped.rows, threshold).filter("NOT is_toxic")
        )

    def _probabilities(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)

        @F.arrow_udf(", ".join(f"`{category}` double" for category in self.categories))
        def toxicity(texts: pa.Array) -> pa.Array:
            features = _build_features(
                _count_terms(texts, self.terms), pc.utf8_length(texts), self.terms
            )
            return pa.StructArray.from_arrays(
                self.chain.predict(features), self.categories
            )

        return toxicity(text_or_empty())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    kinds: int = 0,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit the chain on ``labels``: ``doc_id`` and a 0/1 column per category, in chain order.

    For labels without fine-grained categories, ``kinds`` is the number of latent categories to
    infer and prepend to the chain: sets of terms that co-occur in documents positive for the last
    label. Null labels are excluded from that category's fit, rows without an id are dropped, and
    conflicting labels resolve to the maximum. With no positive labels, nothing is flagged as toxic.
    """
    ship_package(docs.sparkSession)
    examples = materialize(
        _build_examples(docs, labels, categories, training), "examples"
    )
    num_categories = len(categories)
    terms = _select_discriminative_terms(examples, num_categories)

    @F.arrow_udf("array<struct<term int, count int>>")
    def term_counts(texts: pa.Array) -> pa.Array:
        return _count_terms(texts, terms)

    table = examples.select(
        "doc_id",
        "text_hash",
        F.length("text").alias("length"),
        term_counts("text").alias("counts"),
        *(F.col("labels")[i].alias(f"label_{i}") for i in range(num_categories)),
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    counts = table["counts"].combine_chunks()
    known_labels = [table[f"label_{i}"].to_numpy() for i in range(num_categories)]
    inferred_labels, weights = _infer_categories(
        _build_count_matrix(counts, len(terms)), known_labels[-1], kinds
    )
    chain = ClassifierChain.fit(
        _build_features(counts, table["length"], terms),
        [*inferred_labels, *known_labels],
        # Assign duplicate texts to the same fold to prevent leakage across folds.
        table["text_hash"].to_numpy() % training.folds,
        training.penalty,
    )
    kind_names = [f"kind_{i + 1}" for i in range(kinds)]
    kind_terms = {
        name: dict(zip(terms, row.tolist())) for name, row in zip(kind_names, weights)
    }
    return ToxicityModel((*kind_names, *categories), terms, chain, kind_terms)


def _infer_categories(
    counts: SparseMatrix, toxic_labels: np.ndarray, kinds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Infer each latent category's labels and term weights by non-negative matrix factorisation.

    A toxic document is assigned to every category explaining at least ``0.5 / kinds`` of its terms.
    """
    # Normalise per document: every rare word of a duplicated text gets selected, so it would dominate.
    normalised = (toxic_labels > 0)[counts.rows] / np.bincount(counts.rows)[counts.rows]
    toxic_matrix = replace(counts, values=normalised)
    rng = np.random.default_rng(0)
    doc_factors, term_factors = (
        rng.uniform(0.5, 1, (kinds, size)) for size in toxic_matrix.shape
    )
    updates = (doc_factors, term_factors, toxic_matrix), (
        term_factors,
        doc_factors,
        toxic_matrix.transposed(),
    )
    for factors, fixed, matrix in updates * _NMF_ITERATIONS * bool(kinds):
        factors *= np.array([matrix.times(row) for row in fixed]) / (
            fixed @ fixed.T @ factors + 1e-12
        )
    explained = doc_factors * term_factors.sum(axis=1, keepdims=True)
    is_member = (explained > 0) & (2 * kinds * explained >= explained.sum(axis=0))
    return np.where(toxic_labels > 0, is_member, toxic_labels), term_factors


def _build_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    max_labels = F.array(*(F.max(F.col(name).cast("double")) for name in categories))
    sample = (
        labels.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(max_labels.alias("labels"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(training.max_examples)
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return (
        labelled.groupBy("doc_id", "labels")
        .agg(F.min("text").alias("text"))
        .withColumn("text_hash", F.xxhash64("text"))
    )


def _select_discriminative_terms(
    examples: DataFrame, num_categories: int
) -> dict[str, float]:
    """Select all terms that are significantly more frequent in some category than outside it.

    A term's confidence weight is the fraction of its G statistic above ``MIN_ASSOCIATION``.
    """
    positive_counts = [
        F.sum(F.col("labels")[i] * F.col("texts")) for i in range(num_categories)
    ]
    totals = (
        examples.withColumn("texts", F.lit(1))
        .agg(F.sum("texts"), *positive_counts)
        .first()
    )
    doc_count = F.sum("texts")

    def g_statistic(positives: Column, rate: float) -> Column:
        def log_ratio_term(observed: Column, expected: Column) -> Column:
            return F.when(
                observed > 0, observed * F.log(observed / expected)
            ).otherwise(0)

        llr = log_ratio_term(positives, doc_count * rate) + log_ratio_term(
            doc_count - positives, doc_count * (1 - rate)
        )
        raises_odds = (
            positives * (1 - rate) > MIN_ODDS_RATIO * (doc_count - positives) * rate
        )
        return F.when(raises_odds, 2 * llr).otherwise(0)

    base_rates = [(positives or 0) / (totals[0] or 1) for positives in totals[1:]]
    max_association = F.array_max(
        F.array(*map(g_statistic, positive_counts, base_rates))
    ).alias("association")
    selected = (
        examples.select("labels", "text")
        .mapInArrow(
            _document_frequencies, "labels array<double>, term string, texts long"
        )
        .groupBy("term")
        .agg(max_association)
        .filter(F.col("association") >= MIN_ASSOCIATION)
        .orderBy(F.desc("association"), "term")
        .collect()
    )
    return {row.term: 1 - MIN_ASSOCIATION / row.association for row in selected}


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per label combination and term, one chunk at a time."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(max_chunksize=_TEXTS_PER_BATCH):
            counts: dict[tuple, Counter] = {}
            for labels, text in zip(
                chunk["labels"].to_pylist(), chunk["text"].to_pylist()
            ):
                if terms := _extract_terms(text):
                    counts.setdefault(tuple(labels), Counter()).update(terms)
            for labels, counter in counts.items():
                columns = {
                    "labels": pa.repeat(
                        pa.scalar(labels, pa.list_(pa.float64())), len(counter)
                    ),
                    "term": pa.array(counter.keys(), pa.string()),
                    "texts": pa.array(counter.values(), pa.int64()),
                }
                yield pa.record_batch(columns)


def _extract_terms(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    stems = {
        word[:length]
        for length in STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return stems | {f"{word} " for word in words}


def _count_terms(texts: Iterable[pa.Scalar], terms: Collection[str]) -> pa.Array:
    """Count term occurrences in each text in a single pass with an Aho-Corasick automaton."""
    automaton = ahocorasick.Automaton()
    for term_id, term in enumerate(terms):
        pattern = term.rstrip(" ")
        entries = automaton.get(pattern, ()) if len(automaton) else ()
        automaton.add_word(
            pattern, (*entries, (term_id, len(pattern), pattern != term))
        )
    automaton.make_automaton()

    def count_matches(text: str) -> list[tuple[int, int]]:
        padded = f" {text.lower()} "
        counts = Counter(
            term_id
            for end, entries in (automaton.iter(padded) if terms else ())
            for term_id, length, is_whole_word in entries
            if not padded[end - length].isalnum()
            and not (is_whole_word and padded[end + 1].isalnum())
        )
        return list(counts.items())

    return pa.array([count_matches(text.as_py()) for text in texts], _TERM_COUNTS_TYPE)


def _build_count_matrix(counts: pa.Array, num_terms: int) -> SparseMatrix:
    rows = pc.list_parent_indices(counts).to_numpy()
    entries = pc.list_flatten(counts)
    columns = entries.field("term").to_numpy()
    values = entries.field("count").to_numpy()
    return SparseMatrix(rows, columns, values, (len(counts), num_terms))


def _build_features(
    counts: pa.Array, lengths: pa.Array, terms: Mapping[str, float]
) -> SparseMatrix:
    """Build the features: log count and density, both per term and pooled, plus log text length.

    The pooled count lets terms that are rare in the training data share weight with the others.
    """
    count_matrix = _build_count_matrix(counts, len(terms))
    rows = count_matrix.rows
    columns = count_matrix.columns
    count = count_matrix.values
    scale = 1 + lengths.to_numpy() / _TYPICAL_CHARS
    term_weights = np.fromiter(terms.values(), float)
    pooled = np.bincount(rows, count * term_weights[columns], len(scale))
    per_term = SparseMatrix(
        np.tile(rows, 2),
        np.concatenate([columns, columns + len(terms)]),
        np.concatenate([np.log1p(count), 4 * count / scale[rows]]),
        (len(scale), 2 * len(terms)),
    )
    per_doc = (np.log1p(pooled), 4 * pooled / scale, np.log(scale))
    return reduce(SparseMatrix.with_column, per_doc, per_term)
