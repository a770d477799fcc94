"""Jobs over a folder of tables: every row answered, with the columns that users rely on."""

import os

import pytest

from eventmart.llm import jobs
from eventmart.llm.tables import read_table

COLUMNS = {
    "mix_sources": ("documents", ["doc_id", "size", "source_size", "target", "taken"]),
    "group_exact_copies": ("documents", ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]),
    "group_near_copies": ("documents", ["doc_id", "n_shingles", "component_id"]),
    "identify_languages": ("documents", ["doc_id", "held_out", "lang_pred", "score"]),
    "classify_quality": ("documents", ["doc_id", "held_out", "score", "predicted"]),
    "encode_pieces": ("documents", ["doc_id", "token_ids", "n_tokens", "text"]),
    "extract_pages": ("pages", ["page_id", "url", "text", "n_chars"]),
    "filter_addresses": ("pages", ["page_id", "host", "path", "rule", "verdict"]),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_answers_every_row(spark, data_root, name):
    source = os.path.join(data_root, "odd")
    table, columns = COLUMNS[name]
    found = getattr(jobs, name)(spark, source)
    assert set(columns) <= set(found.columns)
    assert found.count() == read_table(spark, source, table).count()


def test_embeddings_in_clusters(spark, data_root):
    found = jobs.cluster_embeddings(spark, os.path.join(data_root, "odd"))
    assert {"vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"} <= set(found.columns)
    assert found.select("cluster").distinct().count() == 8
