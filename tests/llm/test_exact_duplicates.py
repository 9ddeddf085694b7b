import random

import duckdb
from pyspark.sql.functions import length

from skyledger.llm import corpus, exact_duplicates, queries, queries_sql
from skyledger.llm.cuckoo import CuckooFilter, matching_slots
from skyledger.llm.exact_duplicates import (
    DigestIndex,
    compute_digests,
    find_indexed_duplicates,
)
from tests.llm.corpora import (
    DOCUMENTS,
    row_multiset,
    documents,
    frame,
    with_conflicting_columns,
)


def test_cuckoo_filter_resizes_and_deletes_with_few_false_positives():
    rng = random.Random(1)
    digests = [rng.getrandbits(64) - 2**63 for _ in range(30_000)]
    cuckoo_filter = CuckooFilter()
    for digest in digests[:10_000] + digests[:100]:
        cuckoo_filter.insert(digest)
    for digest in digests[:5000] + digests[10_000:]:
        cuckoo_filter.delete(digest)

    remaining = digests[:100] + digests[5000:10_000]
    assert dict(cuckoo_filter.items()) == dict.fromkeys(remaining, 1)
    hits = {
        digest
        for digest in digests
        if list(matching_slots(cuckoo_filter.fingerprints, digest))
    }
    assert hits >= set(remaining) and len(hits) < len(remaining) + 10
    assert cuckoo_filter.buckets == 4096


def test_cuckoo_filter_resizes_on_fingerprint_and_bucket_collisions():
    cuckoo_filter = CuckooFilter()
    colliding_digests = [i << 6 for i in range(20)]
    for digest in colliding_digests:
        cuckoo_filter.insert(digest)
    cuckoo_filter.delete(colliding_digests.pop())
    assert sorted(cuckoo_filter.items()) == [
        (digest, 1) for digest in colliding_digests
    ]


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.sql(queries_sql.EXACT_DUPLICATE_GROUPS).fetchall()
    assert row_multiset(
        queries.exact_duplicate_groups(spark, corpus_dir)
    ) == row_multiset(expected)


def test_digest_collisions_do_not_merge_different_texts(spark, monkeypatch):
    for module in (corpus, exact_duplicates):
        monkeypatch.setattr(module, "text_digest", lambda: length("text").cast("long"))
    groups = exact_duplicates.find_exact_duplicates(
        documents(spark, ["aa", "bb", "aa", "cc"])
    )
    assert dict(groups.select("doc_id", "keep_id").collect()) == {
        0: 2,
        1: 1,
        2: 2,
        3: 3,
    }


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (2, "c"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENTS))
    deduped = exact_duplicates.drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert row_multiset(deduped.select("doc_id", "text")) == row_multiset(
        [(2, "a"), (None, "b"), (2, "c"), (4, "")]
    )


def test_reloaded_index_applies_deletions(spark, tmp_path):
    docs = documents(spark, ["twice", "twice", "gone", "stays"])
    deleted_docs = docs.filter("doc_id IN (1, 2)")
    remaining_docs = docs.filter("doc_id IN (0, 3)")
    DigestIndex.empty(spark, 4).insert(compute_digests(docs)).save(str(tmp_path))
    index = DigestIndex.load(spark, str(tmp_path)).delete(compute_digests(deleted_docs))

    incoming_docs = documents(spark, ["new", "gone", "stays", "twice"])
    assert index.repeated().isEmpty()
    assert index.probe(compute_digests(incoming_docs)).count() == 2
    assert dict(
        find_indexed_duplicates(incoming_docs, index, remaining_docs).collect()
    ) == {2: 3, 3: 0}
