"""The corpus jobs and the pipeline over stored tables."""

import os

import corpus_pipeline
import pytest

from puckline.llm import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_every_document_gets_one_row(spark, tables):
    ids = sorted(r.doc_id for r in jobs.corpus_table(spark, tables, "documents").collect())
    for job in (jobs.token_digests, jobs.document_quality, jobs.near_duplicate_groups,
                jobs.repeated_bytes_removed, jobs.shard_assignments, jobs.credential_spans,
                jobs.toxicity_scores, jobs.recurring_passages_removed,
                jobs.benchmark_contamination):
        assert sorted(r.doc_id for r in job(spark, tables).select("doc_id").collect()) == ids


def test_every_page_comes_back(spark, tables):
    pages = jobs.corpus_table(spark, tables, "pages")
    assert jobs.archived_pages(spark, tables).count() == pages.count()


def test_stages_keep_the_columns_of_documents(spark, tables):
    docs = jobs.corpus_table(spark, tables, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        docs = kept
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    assert corpus_pipeline.run(spark, tables).count() == sizes[-1]
