"""Test line deduplication and incremental inserts and deletes on the line index."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from schoolrun.llm import cuckoo
from schoolrun.llm.cuckoo import (
    FILTER_SCHEMA,
    CuckooFilter,
    with_filter_address,
    probe_filters,
    update_filters,
)
from schoolrun.llm.lines import LineIndex, remove_common_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents

COLUMNS = ("n_lines", "n_dropped", "kept_text")


def brute_force(texts, indexed_texts, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    counts = Counter(
        k
        for text in indexed_texts
        for k in set(map(normalize, (text or "").split("\n")))
        if k
    )
    results = []
    for lines in ((text or "").split("\n") for text in texts):
        kept_lines = [line for line in lines if counts[normalize(line)] < min_documents]
        results.append(
            (len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def test_drops_line_when_document_frequency_reaches_ten(spark):
    texts = ["nine\nnine\nTen"] * 9 + [" \ttEN\r\n\nÉ"] + ["é"] * 9
    result = collect_by_id(remove_common_lines(documents(spark, texts)), *COLUMNS)
    assert result == [(3, 1, "nine\nnine")] * 9 + [(3, 1, "\nÉ")] + [(1, 0, "é")] * 9


def test_handles_edge_case_texts(spark):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::2]
    result = remove_common_lines(documents(spark, texts), min_documents=2)
    assert collect_by_id(result, *COLUMNS) == brute_force(texts, texts, 2)


def test_incremental_updates_match_full_rebuild(spark, random, output):
    texts = [
        "\n".join(f"line {random.randrange(300)}" for _ in range(15)) for _ in range(90)
    ]
    docs = documents(spark, texts)

    def slice_docs(start, end):
        return docs.filter(col("doc_id").between(start, end - 1))

    def assert_index_matches(index, indexed_texts):
        assert collect_by_id(index.remove_common_lines(docs), *COLUMNS) == brute_force(
            texts, indexed_texts, 3
        )
        occupied_slots = sum(
            slot != 0 for row in index.filters.collect() for slot in row.slots
        )
        counts = Counter(
            line for text in indexed_texts for line in set(text.split("\n"))
        )
        assert occupied_slots == sum(count >= 3 for count in counts.values())

    small_index = LineIndex.empty(spark, min_documents=3, shards=2).insert(
        slice_docs(0, 12)
    )
    # The second insert includes already indexed documents and overflows the existing filters.
    full_index = small_index.insert(slice_docs(6, 90))
    assert_index_matches(full_index, texts)
    full_index.delete(slice_docs(40, 90).select("doc_id")).save(output)
    reloaded_index = LineIndex.load(spark, output).delete(
        slice_docs(30, 50).select("doc_id")
    )
    assert_index_matches(
        reloaded_index.insert(slice_docs(80, 90)), texts[:30] + texts[80:]
    )
    assert_index_matches(small_index, texts[:12])


def test_index_reshards_on_growth_and_still_supports_deletes(spark, random, output):
    texts = [
        "\n".join(f"line {random.randrange(900)}" for _ in range(30)) for _ in range(60)
    ]
    docs = documents(spark, texts)
    index = LineIndex.empty(spark, min_documents=2, shards=1, shard_lines=50)
    index = index.insert(docs.filter("doc_id < 5"))
    assert index.shards == 1
    index.insert(docs).save(output)

    resharded_index = LineIndex.load(spark, output)
    shard_sizes = [
        sum(map(bool, row.slots)) for row in resharded_index.filters.collect()
    ]
    counts = Counter(line for text in texts for line in set(text.split("\n")))
    assert sum(shard_sizes) == sum(count >= 2 for count in counts.values()) > 400
    assert max(shard_sizes) <= 50
    pruned_index = resharded_index.delete(docs.filter("doc_id < 30"))
    assert collect_by_id(
        pruned_index.remove_common_lines(docs), *COLUMNS
    ) == brute_force(texts, texts[30:], 2)


def test_duplicate_rows_count_as_one_document(spark):
    result = remove_common_lines(documents(spark, ["line"] * 10, ids=[5] * 10))
    assert collect_by_id(result, "n_dropped") == [0] * 10


def test_filter_false_positives_do_not_drop_lines(spark):
    docs = documents(spark, ["rare\ncommon", "common"])
    all_lines_index = LineIndex.empty(spark, min_documents=1).insert(docs)
    index = LineIndex(
        all_lines_index.members,
        all_lines_index.counts,
        all_lines_index.filters,
        min_documents=2,
    )
    assert collect_by_id(index.remove_common_lines(docs), "kept_text") == ["rare", ""]


@pytest.mark.parametrize("broadcast_bytes", [0, cuckoo.BROADCAST_BYTES])
def test_filters_have_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(cuckoo, "BROADCAST_BYTES", broadcast_bytes)
    keys = with_filter_address(spark.range(100_000), "id", shards=4)
    inserts = keys.filter("id < 5000").withColumn("added", lit(True))
    filters = update_filters(spark.createDataFrame([], FILTER_SCHEMA), inserts)
    matched_ids = {row.id for row in probe_filters(keys, filters).collect()}
    assert matched_ids >= set(range(5_000)) and len(matched_ids) < 5_030


def test_filter_allows_one_removal_per_insertion(random):
    keys = [
        (random.getrandbits(32), random.randrange(1, 2**15)) for _ in range(2_000)
    ] * 2
    shard = CuckooFilter.of(keys)
    for key in keys:
        shard.remove(*key)
    assert not any(shard.slots)
    with pytest.raises(KeyError):
        shard.remove(*keys[0])
