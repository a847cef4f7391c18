import hashlib
import mmap
import os
import sys

import pytest

import corpus_pipeline
from tests.builders import collect_sorted_rows
from tests.llm import samples


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus with labels and return its directory.

    The corpus has clean documents, symbol-heavy documents, an exact duplicate, a near-duplicate with different
    line breaks, a document with a duplicated line, and edge-case rows.
    """
    clean_words = {doc_id: samples.generate_words(doc_id, 80) for doc_id in range(200)}
    rows = [
        (doc_id, " ".join(words), "en", f"src{doc_id % 9}")
        for doc_id, words in clean_words.items()
    ]
    rows += [
        (doc_id, "### ".join(samples.generate_words(doc_id, 80)))
        for doc_id in range(200, 240)
    ]
    rows += [
        (300, " ".join(clean_words[0])),
        (302, f"{samples.text(302, 60)}\n{' '.join(clean_words[2])}"),
    ]
    rows += [
        (301, " ".join(clean_words[1][:40]) + "\n" + " ".join(clean_words[1][40:])),
        *samples.make_edge_case_rows(),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = samples.make_corpus_df(spark, rows).selectExpr(
        "*", "'mine' AS domain", "'mine' AS kept", "'mine' AS epoch"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    samples.make_labels_df(
        spark, [(n, int(n < 200)) for n in range(230)]
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.schema == input_df.schema
        assert collect_sorted_rows(
            docs.select("domain", "kept", "epoch").distinct()
        ) == [("mine",) * 3]
        assert docs.where("n_chars <> length(text)").isEmpty()
        rows_by_stage[name] = collect_sorted_rows(docs, "doc_id", "text")

    def get_doc_ids(stage_name):
        return [
            doc_id
            for doc_id, _ in rows_by_stage[stage_name]
            if doc_id is not None and doc_id < 900
        ]

    assert get_doc_ids("quality_rules") == [*range(200), 300, 301, 302]
    assert (
        get_doc_ids("line_dedup") == [*range(200), 301, 302]
        and (302, samples.text(302, 60)) in rows_by_stage["line_dedup"]
    )
    assert get_doc_ids("near_duplicates") == [*range(200), 302]
    assert len(set(rows_by_stage["near_duplicates"])) == len(
        rows_by_stage["near_duplicates"]
    )
    assert set(rows_by_stage["mixing"]) < set(rows_by_stage["near_duplicates"])

    expected_digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in rows_by_stage["mixing"]
    ]
    actual_digests = collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256"
    )
    assert sorted(actual_digests, key=str) == sorted(expected_digests, key=str)


def get_resident_fraction(pid, addresses):
    """Return the fraction of ``addresses`` in process ``pid`` whose pages are resident in memory."""
    with open(f"/proc/{pid}/pagemap", "rb") as pagemap:
        entries = [
            os.pread(pagemap.fileno(), 8, address // mmap.PAGESIZE * 8)
            for address in addresses
        ]
    return sum(int.from_bytes(entry, sys.byteorder) >> 63 for entry in entries) / len(
        entries
    )


def test_stage_releases_freed_off_heap_memory_to_os(spark, folder):
    platform = getattr(spark._jvm, "org.apache.spark.unsafe.Platform")
    block_size = 2**16
    pid = spark.sparkContext._gateway.proc.pid
    blocks = [platform.allocateMemory(block_size) for _ in range(800)]
    for block in blocks:
        platform.putLong(None, block + block_size // 2, 1)
    # Interleave live and freed blocks so that freeing alone does not return memory to the OS.
    live_blocks = blocks[7::8]
    freed_blocks = [block for i, block in enumerate(blocks) if i % 8 < 7]
    for block in freed_blocks:
        platform.freeMemory(block)
    freed_addresses = [block + block_size // 2 for block in freed_blocks]
    try:
        assert get_resident_fraction(pid, freed_addresses) > 0.9
        corpus_pipeline.filter_by_quality(
            spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
        )
        assert get_resident_fraction(pid, freed_addresses) < 0.5
    finally:
        for block in live_blocks:
            platform.freeMemory(block)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    samples.make_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    samples.make_labels_df(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
