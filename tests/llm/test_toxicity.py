import random
import re

import numpy as np
import pytest

from ledgerfold.llm.classifier_chain import (
    ClassifierChain,
    LogisticModel,
    SparseMatrix,
    predict_out_of_fold,
)
from ledgerfold.llm.queries import read_table, train_toxicity_model, toxicity_scores
from ledgerfold.llm.toxicity import TrainingConfig, fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_df_from_texts,
    generate_text,
    read_texts,
)


def to_sparse_matrix(dense: np.ndarray) -> SparseMatrix:
    rows, columns = np.nonzero(dense)
    return SparseMatrix(rows, columns, dense[rows, columns].astype(float), dense.shape)


def test_holdout_precision_and_recall_meet_thresholds(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    docs_df = read_table(spark, dataset_dir, "documents")
    labels_df = read_table(spark, dataset_dir, "labels")
    is_held_out = "pmod(xxhash64(left(text, 40)), 4) = 0"
    model = fit_toxicity(docs_df.filter(f"NOT {is_held_out}"), labels_df, kinds=2)
    scored_df = model.score(docs_df.filter(is_held_out)).join(labels_df, "doc_id")
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        "count_if(is_toxic AND toxic = 1)", "count_if(is_toxic)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.93 * predicted_positives
        and true_positives >= 0.9 * actual_positives > 50
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = (np.arange(200) % 2).astype(float)
    one_hot_features = to_sparse_matrix(5 * np.eye(200))
    in_sample = LogisticModel.fit(one_hot_features, labels, 0.01).predict(
        one_hot_features
    )
    out_of_fold = predict_out_of_fold(
        one_hot_features, labels, np.arange(200) // 50, 0.01
    )
    assert np.abs(in_sample - labels).max() < 0.1
    assert np.array_equal(out_of_fold[::2], out_of_fold[1::2])


def test_classifier_chain_learns_xor_where_linear_model_fails():
    bits = np.random.default_rng(1).integers(0, 2, (600, 2))
    and_labels = bits.all(axis=1).astype(float)
    xor_labels = (bits.sum(axis=1) == 1).astype(float)
    chain = ClassifierChain.fit(
        to_sparse_matrix(bits), [and_labels, xor_labels], np.arange(600) % 3, 0.1
    )
    baseline = LogisticModel.fit(to_sparse_matrix(bits), xor_labels, 0.1)
    assert ((chain.predict(to_sparse_matrix(bits))[1] > 0.5) == xor_labels).all()
    assert ((baseline.predict(to_sparse_matrix(bits)) > 0.5) == xor_labels).mean() < 0.8


def test_multilabel_training_handles_null_duplicate_and_orphaned_labels(spark):
    rng = random.Random(1)
    # Synthetic toxic terms: "grumpus" represents an insult and "smitefully" a threat.
    category_flags = [(int(n % 5 == 0), int(n % 7 == 0)) for n in range(300)]
    texts = [
        f"{generate_text(rng, 30)}{' Grumpus!' * insult}{' smitefully' * threat}"
        for insult, threat in category_flags
    ]
    labels = [
        (n, insult, threat, insult | threat)
        for n, (insult, threat) in enumerate(category_flags)
    ]
    labels += [(0, 0, 0, 0), (None, 1, 1, 1), (999, 1, 1, 1), (300, None, None, None)]
    model = fit_toxicity(
        make_documents_df(
            spark, [*enumerate(texts), (0, texts[0]), (300, None), (None, "lost")]
        ),
        spark.createDataFrame(labels, "doc_id long, insult int, threat int, toxic int"),
        categories=("insult", "threat", "toxic"),
    )
    unseen_texts = [
        f"{generate_text(rng, 30)} GRUMPUS",
        f"smitefully {generate_text(rng, 30)}",
        "nogrumpus",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = model.score(make_df_from_texts(spark, unseen_texts))
    actual = collect_by_doc_id(
        scored_df, "toxicity.insult > 0.5", "toxicity.threat > 0.5", "is_toxic"
    )
    assert actual.pop(0) == (True, False, True) and actual.pop(1) == (False, True, True)
    assert set(actual.values()) == {(False, False, False)}


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None)]])
def test_no_documents_are_dropped_without_positive_labels(spark, labels):
    docs_df = make_df_from_texts(spark, EDGE_CASE_TEXTS)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(
        docs_df, labels, kinds=2, training=TrainingConfig(max_examples=5)
    )
    assert model.drop_toxic(docs_df).count() == len(EDGE_CASE_TEXTS)


def test_infers_categories_from_term_cooccurrence(spark):
    rng = random.Random(2)
    # Two categories of synthetic toxic terms share a single label.
    suffixes = ["grumpus dolthead", "smitefully whackage", *[""] * 6] * 40
    docs_df = make_df_from_texts(
        spark, [f"{generate_text(rng, 30)} {suffix}" for suffix in suffixes]
    )
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 8 < 2) AS toxic"), kinds=2
    )
    scored_df = model.score(
        make_df_from_texts(
            spark, [f"{generate_text(rng, 30)} {suffix}" for suffix in suffixes[:3]]
        )
    )
    actual = collect_by_doc_id(
        scored_df, "toxicity.kind_1 > 0.5", "toxicity.kind_2 > 0.5", "is_toxic"
    )
    assert sorted(actual.values()) == [
        (False,) * 3,
        (False, True, True),
        (True, False, True),
    ]


def test_query_matches_dense_reference_chain(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    model = train_toxicity_model(spark, dataset_dir)
    scores_df = toxicity_scores(spark, dataset_dir)
    actual = collect_by_doc_id(scores_df, *scores_df.columns[2:])
    term_weights = np.array([*model.terms.values()])
    for doc_id, text in read_texts(dataset_dir).items():
        normalized_text = "".join(
            f" {word} " for word in re.findall(r"[^\W_]+", text.lower())
        )
        counts = np.array([normalized_text.count(f" {term}") for term in model.terms])
        length_norm = 1 + len(text) / 600
        weighted_count = counts @ term_weights
        features = [*np.log1p(counts), *4 * counts / length_norm]
        features += [
            np.log1p(weighted_count),
            4 * weighted_count / length_norm,
            np.log(length_norm),
        ]
        for classifier in model.chain.models:
            features.append(
                1
                / (
                    1
                    + np.exp(
                        -np.dot(features, classifier.weights) - classifier.intercept
                    )
                )
            )
        assert actual[doc_id] == pytest.approx(features[-3:], abs=1e-9)
