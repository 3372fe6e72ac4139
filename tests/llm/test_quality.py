"""Tests for the quality classifier's held-out accuracy and the effect of site priors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tickloom.llm import queries
from tickloom.llm.quality import fit_quality, score_quality, first_path_segment
from tickloom.llm.wrappers import extract_host

BORDERLINE_TEXT = "Buy now | and read on | for more."


def low_quality_text(seed):
    # Synthetic text, deliberately corrupted for the test.
    return "$$$ ".join(random_text(4, seed).upper().split() * 15)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        random_text(60, n) if n % 2 else low_quality_text(n) for n in range(200)
    ] + [BORDERLINE_TEXT] * 2
    docs = documents(spark, list(enumerate(texts)))
    return fit_quality(
        docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    )


def score_borderline_text(spark, model, sites):
    """Score one borderline text per URL, given each URL's (good, bad) document counts."""
    rows = []
    for url, (num_good, num_bad) in sites.items():
        texts = [random_text(60, n) for n in range(num_good)] + [
            low_quality_text(n) for n in range(num_bad)
        ]
        rows += [(None, text, url) for text in texts]
    rows += [(doc_id, BORDERLINE_TEXT, url) for doc_id, url in enumerate(sites)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string").coalesce(
        2
    )
    scored_df = score_quality(
        docs, model, extract_host("url"), first_path_segment("url")
    )
    return sorted(scored_df.filter("doc_id IS NOT NULL").collect())


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    y_true, y_pred = np.array(
        [(labels[r.doc_id], r.kept) for r in rows if r.doc_id in labels], bool
    ).T
    assert y_pred[y_true].mean() > 0.99
    assert y_pred[~y_true].mean() < 0.1


def test_site_priors_classify_borderline_text_with_shrinkage_for_sparse_sites(
    spark, model
):
    sites = {
        "//good.example/a": (57, 3),
        "//bad.example/a": (3, 57),
        "//sparse.example/a": (0, 1),
    }
    sites |= {
        "//good.example/spam": (1, 29),
        "//good.example/new": (0, 0),
        "//x.example": (0, 0),
    }
    sites |= {
        "//good.example/b": (57, 3),
        "//bad.example/b": (3, 57),
        "//good.example/c": (57, 3),
    }
    good, bad, sparse, bad_path, new_path, new_host, *_ = score_borderline_text(
        spark, model, sites
    )
    assert (
        bad.path_prior
        < 0.1
        < sparse.path_prior
        < new_host.path_prior
        < new_path.path_prior
    )
    assert new_host.path_prior == pytest.approx(0.54, abs=0.02)
    assert new_path.path_prior == pytest.approx(new_path.host_prior)
    assert [row.kept for row in (good, bad, bad_path)] == [True, False, False]
    odds = good.path_prior / (1 - good.path_prior) * math.exp(good.evidence)
    assert good.score == pytest.approx(odds / (1 + odds))


def test_sites_of_similar_quality_give_equal_scores(spark, model):
    sites = {f"//h{n // 2}.example/{n}": (20 + n, 20) for n in range(4)}
    rows = score_borderline_text(spark, model, sites)
    assert [row.score for row in rows] == pytest.approx([rows[0].score] * 4)


def test_scores_edge_case_rows(spark, model):
    rows = score_quality(edge_case_documents(spark), model, "source", "lang").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.score == 0 and not row.kept} == {
        1,
        2,
        3,
        None,
    }


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_keeps_all_non_blank_documents_when_labels_are_missing(spark, rows):
    docs = documents(spark, rows, clashing=True)
    labels_df = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    retained_count = queries.classify_quality(docs, labels_df).filter("kept").count()
    assert retained_count == sum(bool((text or "").strip()) for _, text in rows)
