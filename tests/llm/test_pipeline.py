"""End-to-end tests that run each pipeline stage on the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, mutate_text, read_table_rows
from tickloom.scratch import materialize


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    labels = set(read_table_rows(sample_dir, "labels", "doc_id", "quality", "toxic"))
    clean_texts = [
        text for n, text in rows if (n, 1, 0) in labels and 3000 < len(text) < 6000
    ]
    new_texts = [
        " ".join(reversed(text.split())) for text in dict.fromkeys(clean_texts)
    ]
    # Synthetic low-quality, toxic and duplicate documents, identified by negative IDs.
    drops_by_stage = {
        "quality_classifier": [(-1, "BUY!! NOW!! " * 80), (-2, None), (-3, " ")],
        "toxicity": [(-4, new_texts[0] + " idiot scum loser moron" * 3)],
        "exact_dedup": [(-5, new_texts[1].replace(" ", "", 3)), (-20, new_texts[1])],
        "minhash_near_dedup": [(-6, mutate_text(new_texts[2], 3, seed=1))],
    }
    clean_rows = [
        (-20, new_texts[1]),
        (-21, new_texts[2]),
        (-4, new_texts[3]),
        (None, new_texts[4]),
    ]
    remaining_rows = clean_rows + [
        row for cases in drops_by_stage.values() for row in cases
    ]
    docs = documents(spark, rows + remaining_rows, clashing=True)

    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, sample_dir), name)
        assert output_df.dtypes == docs.dtypes
        for row in drops_by_stage[name]:
            remaining_rows.remove(row)
        actual = (
            output_df.filter("doc_id < 0 OR doc_id IS NULL")
            .select("doc_id", "text")
            .collect()
        )
        assert sorted(map(tuple, actual), key=repr) == sorted(
            remaining_rows, key=repr
        ), name
        docs = output_df

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert pieces_df.filter("piece = 0").count() == docs.count() > 0.6 * len(rows)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_run_without_labels(spark, tmp_path, rows):
    pq.write_table(
        documents(spark, rows, clashing=True).toArrow(), tmp_path / "documents.parquet"
    )
    empty_labels = dict.fromkeys(
        ["doc_id", "quality", "toxic"], pa.array([], pa.int64())
    )
    pq.write_table(pa.table(empty_labels), tmp_path / "labels.parquet")
    distinct_texts = {text for _, text in rows if (text or "").strip()}
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.filter("piece = 0").count() == len(distinct_texts)
