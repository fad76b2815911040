"""The queries over the sample documents, against plain Python on the same texts."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from tests.llm import test_benchmark_leaks as plain_leaks
from tests.llm import test_near_duplicates as plain_groups
from tests.llm import test_packing as plain_ids
from tests.llm import test_personal_data as plain_spans
from tests.llm import test_repeated_passages as plain_passages
from trailwatch.llm import benchmark_leaks, near_duplicates, packing, personal_data, repeated_passages, warc_bundles
from trailwatch.tables import load

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark):
    return {r.doc_id: r.text for r in load(spark, FOLDER, "documents").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data(spark, docs):
    for r in personal_data.personal_data_spans(spark, FOLDER).collect():
        spans = plain_spans.plain(docs[r.doc_id])
        joined = ",".join(f"{kind}:{a}:{b}" for kind, own in spans.items() for a, b in own)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, spans.values())) and r.base_sha256 == sha256(joined)
        assert set(joined.split(",")) - {""} <= set(r.spans.split(","))


def test_repeated_passages(spark, docs):
    want = plain_passages.brute_force(list(docs.items()), 13)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.passages_removed(spark, FOLDER).collect()}
    assert got == {k: (n, gone, sha256(kept)) for k, (n, gone, kept) in want.items()}


def test_near_duplicates(spark, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_documents(spark, FOLDER).collect()}
    assert got == plain_groups.brute_force(list(docs.items()))


def test_benchmark_leaks(spark, docs):
    items = [(r.item_id, r.text) for r in load(spark, FOLDER, "benchmark").collect()]
    rows = benchmark_leaks.contaminated_documents(spark, FOLDER).collect()
    assert len(rows) == len(docs) and any(r.contaminated for r in rows)
    for r in rows[::5] + [r for r in rows if r.contaminated]:
        n_words, n_hit, found = plain_leaks.brute_force(docs[r.doc_id], items, 10)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, n_hit, len(found), sha256(",".join(found)), n_hit > 0)


def test_packing(spark, docs):
    ids = dict(zip(docs, (np.array([*own, 0], "<u4") for own in plain_ids.reference_ids(docs.values()))))
    rows = packing.packed_sequences(spark, FOLDER).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start: r.start + r.length].tobytes()) for r in rows)


def test_archived_pages(spark):
    pages = {r.page_id: (r.html or "").encode() for r in load(spark, FOLDER, "pages").collect()}
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc_bundles.archived_pages(spark, FOLDER).collect()}
    assert got == {k: (len(p), hashlib.sha1(p).hexdigest()) for k, p in pages.items()}
