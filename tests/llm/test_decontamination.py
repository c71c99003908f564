"""Test benchmark decontamination against a dynamic programming edit distance reference."""

import re

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from schoolrun.llm import cgk, queries
from schoolrun.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_words_replaced,
)


def min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_token in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != item_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def with_edits(random, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos, (removed, added) = random.randrange(len(words)), random.choice(
            ["01", "10", "11"]
        )
        words[pos : pos + int(removed)] = ["edit"] * int(added)
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1),
    st.lists(st.integers(0, 4)),
    st.integers(1, 9),
)
def test_bit_parallel_edit_distance_matches_reference(item, text, limit):
    assert cgk.infix_edit_distance(item, text, limit) == min(
        min_edit_distance(item, text), limit
    )


def test_scan_finds_all_windows_with_colliding_embeddings():
    rng = np.random.default_rng(1)
    alphabet = rng.integers(2**64, size=3, dtype=np.uint64)
    item = rng.choice(alphabet, 20)
    text = rng.choice(alphabet, 3_000)
    table = cgk.HashTable({0: item}, 14, rng)

    def sample_pointers(window):
        return [
            cgk.random_walk(window, np.zeros(1, int), table.coins[:step])[0]
            for step in table.steps
        ]

    item_pointers = sample_pointers(item)
    expected = set()
    for start in range(len(text) - len(item)):
        window = text[start : start + len(item)]
        pointers = sample_pointers(window)
        if (
            pointers[-1] < len(window)
            and (window[pointers] == item[item_pointers]).all()
        ):
            expected.add(start + pointers[-1] - item_pointers[-1])
    assert expected and expected <= set(table.collisions(text)[1])


def test_meets_recall_target_without_false_positives(spark, random):
    items = [random_text(random, length) for length in range(10, 70, 2)]
    injected_ids = [random.randrange(len(items)) for _ in range(600)]
    edit_limits = [len(items[item_id].split()) * 15 // 100 for item_id in injected_ids]
    # Every second copy has more edits than are allowed.
    texts = [
        f"{random_text(random, 8)} {with_edits(random, items[item_id], limit + i % 2)} {random_text(random, 8)}"
        for i, (item_id, limit) in enumerate(zip(injected_ids, edit_limits))
    ]
    result = flag_contamination(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    detected = []
    matches = collect_by_id(result, "item_ids", "min_edits")
    for item_id, limit, text, actual in zip(injected_ids, edit_limits, texts, matches):
        edits = min_edit_distance(items[item_id].split(), text.split())
        assert actual == ([], None) or (actual == ([item_id], edits) and edits <= limit)
        detected += [bool(actual[0])] * (edits <= limit)
    assert len(detected) >= 300 and np.mean(detected) >= 0.95


def test_detection_ignores_case_punctuation_and_position(spark, random):
    item = random_text(random, 30)
    filler = random_text(random, 50_000)
    words = item.split()
    uppercased = ",\n".join(words).upper()
    contaminated = [item, f"{filler} {item}", f"«{uppercased}» {filler}"]
    halves = [" ".join(words[:15]), " ".join(words[15:])]
    clean = [filler, *halves, with_words_replaced(random, item, 5)]
    docs = (
        documents(spark, contaminated + clean + EDGE_CASE_TEXTS)
        .orderBy("doc_id")
        .coalesce(1)
    )
    result = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert collect_by_id(result, "text") == clean + EDGE_CASE_TEXTS


def test_long_item_is_verified_in_full(spark, random):
    item = random_text(random, 5_000)
    copies = [with_words_replaced(random, item, edits) for edits in (0, 750, 751)]
    docs = documents(
        spark, [f"{random_text(random, 99)} {text}" for text in [*copies, item[:9_000]]]
    )
    result = flag_contamination(docs, benchmark(spark, [(1, item)]))
    assert collect_by_id(result, "min_edits") == [0, 750, None, None]


def test_detects_item_fragments_after_line_dedup(spark, random):
    first, long, short, last = (random_text(random, length) for length in (5, 8, 7, 4))
    texts = [
        f"before {first}\n{last} after",
        f"only {long}",
        f"only {short}",
        f"only {first}",
    ]
    item = "\n".join([first, long, short, last])
    result = flag_contamination(documents(spark, texts), benchmark(spark, [(1, item)]))
    assert collect_by_id(result, "contaminated") == [True, True, False, False]


def test_detects_all_exact_copies_of_short_items():
    rng = np.random.default_rng(2)
    items = [rng.integers(2**64, size=1 + i % 12, dtype=np.uint64) for i in range(600)]
    offsets = np.cumsum([0, *map(len, items)])
    matches = cgk.ItemIndex(items, 0.15, 0.95).matches(np.concatenate(items), offsets)
    assert matches == {(i, i): 0 for i in range(600)}


def test_handles_edge_case_items_across_blocks(spark, random):
    first = random_text(random, 20)
    second = random_text(random, 20)
    items = [
        (1, first),
        (1, first),
        (2, first),
        (None, second),
        (3, None),
        (4, "?!"),
        (5, "Word"),
    ]
    docs = documents(spark, [f"{first} word", second, "nothing", None])
    result = flag_contamination(docs, benchmark(spark, items), block_bytes=200)
    expected = [(True, [1, 2, 5]), (True, []), (False, []), (False, [])]
    assert collect_by_id(result, "contaminated", "item_ids") == expected


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(documents(spark, ["text"]), benchmark(spark, [])).count() == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    def read_normalized_texts(table):
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        texts = rows.sort_by(rows.column_names[0])["text"].to_pylist()
        return [" ".join(re.findall(r"\w+", text.lower())) for text in texts]

    items = read_normalized_texts("benchmark")
    expected = [
        sum(item in text for item in items)
        for text in read_normalized_texts("documents")
    ]
    assert any(expected)
    assert (
        collect_by_id(queries.benchmark_contamination(spark, data_dir), "n_items")
        == expected
    )
