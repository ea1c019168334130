import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from ledgerfold.llm.queries import read_table
from ledgerfold.llm.shuffles import materialize
from ledgerfold.llm.simhash import simhash
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def run_stages_separately(spark, docs_df, dataset_dir) -> dict[str, list]:
    stage_rows = {}
    for name, stage in STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, str(dataset_dir)), name)
        assert docs_df.columns == input_columns or name == STAGES[-1][0]
        stage_rows[name] = docs_df.collect()
    return stage_rows


def test_each_stage_produces_expected_output(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    # Inject a long synthetic document and a near-duplicate of it.
    text = generate_text(random.Random(1), 5000)
    injected_df = make_documents_df(
        spark, [(-2, text, "src0"), (-1, f"{text} more", "src0")]
    )
    docs_df = read_table(spark, str(dataset_dir), "documents")
    stage_rows = run_stages_separately(
        spark, docs_df.unionByName(injected_df, allowMissingColumns=True), dataset_dir
    )
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in stage_rows.items()
    }

    labels = pq.read_table(dataset_dir / "labels.parquet").to_pylist()
    misclassified = [
        label
        for label in labels
        if (label["doc_id"] in id_counts["toxicity"]) == label["toxic"]
    ]
    assert len(misclassified) <= 0.03 * len(labels)

    def get_normalized_texts(stage_name: str) -> list[bytes]:
        return sorted(
            b"".join(row.text.encode().split()) for row in stage_rows[stage_name]
        )

    assert (
        get_normalized_texts("exact_dedup")
        == sorted(set(get_normalized_texts("toxicity")))
        != get_normalized_texts("toxicity")
    )

    fingerprints = [
        simhash(row.text.encode()) % 2**64 for row in stage_rows["simhash_near_dedup"]
    ]
    assert id_counts["simhash_near_dedup"] < id_counts["exact_dedup"]
    assert (id_counts["exact_dedup"] - id_counts["simhash_near_dedup"]).keys() & {
        -1,
        -2,
    } == {-1}
    assert all(
        (a ^ b).bit_count() > 2
        for n, a in enumerate(fingerprints)
        for b in fingerprints[:n]
    )

    assert set(id_counts["source_mixing"]) <= set(id_counts["simhash_near_dedup"])
    assert set(id_counts["source_mixing"].values()) == {1, 2}
    assert id_counts["bpe_encoding"] == id_counts["source_mixing"]
    assert all(row.decodes_exactly for row in stage_rows["bpe_encoding"])


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, data_dir):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "no id", "web")
    ]
    colliding_columns = [
        "kept",
        "is_toxic",
        "toxicity",
        "copies",
        "copy",
        "size",
        "node",
        "decoded",
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit(name) for name in colliding_columns}
    )
    stage_rows = run_stages_separately(spark, docs_df, data_dir / "sf0.001")
    assert len(stage_rows["toxicity"]) == len(rows)
    # The four blank texts deduplicate to one row, as does each pair of duplicate rows.
    assert len(stage_rows["exact_dedup"]) == len(EDGE_CASE_TEXTS) - 3 + 1
    assert all(
        row[name] == name
        for row in stage_rows["source_mixing"]
        for name in colliding_columns
    )
    assert stage_rows["bpe_encoding"] and all(
        row.decodes_exactly for row in stage_rows["bpe_encoding"]
    )


def test_empty_corpus_produces_no_tokens(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(data_dir / "sf0.001" / name).slice(0, 0), tmp_path / name
        )
    assert run(spark, str(tmp_path)).collect() == []
