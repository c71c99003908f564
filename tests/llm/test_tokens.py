"""Test token counts and byte-level BPE against the reference tokenizer libraries."""

import base64
import hashlib
import struct
import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from schoolrun.llm import bpe, queries
from schoolrun.llm.model_proto import serialize_bpe_model
from schoolrun.llm.piece_counters import load_counter
from schoolrun.llm.pretokens import BYTE_LEVEL_PATTERN, PreTokens, vocabulary_path
from schoolrun.llm.token_counts import count_tokens, build_pre_token_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def library_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def library_counts(vocabulary_name, texts):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary_name)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def to_pre_token_lists(batch):
    pre_tokens = batch.distinct.take(batch.codes).to_pylist()
    return [pre_tokens[start:end] for start, end in pairwise(batch.offsets)]


def random_unicode_text(random, length):
    pools = [range(0x80), range(0x80, 0x3000), range(0xE000, 0x34000), b"  '\nstdre12"]
    return "".join(chr(random.choice(random.choice(pools))) for _ in range(length))


@pytest.fixture(scope="module")
def counter():
    return load_counter(vocabulary_path(queries.COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(vocabulary_path(queries.COUNTING_VOCABULARY)))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteVocabulary.from_file(vocabulary_path(queries.ENCODING_VOCABULARY))


@pytest.fixture(scope="module")
def encoding():
    lines = map(
        bytes.split,
        vocabulary_path(queries.ENCODING_VOCABULARY).read_bytes().splitlines(),
    )
    return library_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.mark.parametrize("max_common", [0, 50, 10**6])
def test_counts_are_independent_of_join_split_threshold(
    spark, counter, random, max_common
):
    texts = EDGE_CASE_TEXTS + [random_unicode_text(random, 200) for _ in range(100)]
    result = count_tokens(documents(spark, texts), counter, max_common)
    byte_lengths = [len((text or "").encode()) for text in texts]
    expected = zip(byte_lengths, library_counts(queries.COUNTING_VOCABULARY, texts))
    assert collect_by_id(result, "n_bytes", "n_tokens") == list(expected)


@settings(deadline=None)
@given(
    st.lists(st.text(max_size=8) | st.sampled_from([" ", "\n", "'s", "<|endoftext|>"]))
)
def test_pre_token_piece_counts_sum_to_token_count(counter, tokenizer, parts):
    text = "".join(parts)
    [pre_tokens] = to_pre_token_lists(counter.pre_tokens(pa.array([text])))
    assert sum(map(counter.pieces, pre_tokens)) == len(tokenizer.encode(text))


def test_word_by_word_split_matches_regex_for_all_whitespace():
    split = regex.compile(BYTE_LEVEL_PATTERN).findall
    spaces = [space for space in map(chr, range(sys.maxunicode + 1)) if space.isspace()]
    alphabets = ([space, "", " ", "\n", "s", "'", ".", "é", "—"] for space in spaces)
    texts = [
        "".join(parts) for symbols in alphabets for parts in product(symbols, repeat=4)
    ]
    texts += [f"a{chr(code_point)}a, " for code_point in range(0x500)]
    assert to_pre_token_lists(PreTokens.word_by_word(pa.array(texts), split)) == list(
        map(split, texts)
    )


@pytest.mark.parametrize("special", ["two words", "stop", "e.g"])
def test_special_tokens_match_across_and_within_words(tmp_path, special):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.COUNTING_VOCABULARY)))
    tokenizer.add_special_tokens([special])
    tokenizer.save(str(tmp_path / "extended.json"))
    counter = load_counter(tmp_path / "extended.json")
    text = "unstoppable, e.g. two words"
    [pre_tokens] = to_pre_token_lists(counter.pre_tokens(pa.array([text])))
    assert sum(map(counter.pieces, pre_tokens)) == len(tokenizer.encode(text))


def test_counts_match_tokenizer_with_custom_normalizer(spark, sample_texts):
    vocabulary_name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS + sample_texts[:20]
    result = count_tokens(
        documents(spark, texts), load_counter(vocabulary_path(vocabulary_name))
    )
    assert collect_by_id(result, "n_tokens") == library_counts(vocabulary_name, texts)


def test_counts_match_sentencepiece(spark, sample_texts, random):
    path = vocabulary_path("piece_bpe_32k.model")
    texts = (
        EDGE_CASE_TEXTS
        + sample_texts[:20]
        + [random_unicode_text(random, 200) for _ in range(200)]
    )
    processor = SentencePieceProcessor(model_file=str(path))
    result = count_tokens(documents(spark, texts), load_counter(path), max_common=50)
    assert collect_by_id(result, "n_tokens") == [
        len(processor.encode(text or "")) for text in texts
    ]


def test_rejects_model_with_multi_word_pieces(tmp_path):
    path = tmp_path / "phrases.model"
    path.write_bytes(serialize_bpe_model(["▁", "a", "a▁"]))
    with pytest.raises(ValueError, match="span several words"):
        load_counter(path)


def test_pre_token_table_has_no_duplicates(spark, counter):
    table = build_pre_token_table(
        documents(spark, ["the the the", "the the", None]), counter
    )
    assert sorted(map(tuple, table.collect())) == [(" the", 3, 1), ("the", 2, 1)]


def test_count_query_flags_long_documents(spark, small_data_dir, sample_texts):
    result = queries.document_token_counts(spark, small_data_dir)
    counts = library_counts(queries.COUNTING_VOCABULARY, sample_texts)
    assert collect_by_id(result, "n_tokens", "over_limit") == [
        (count, count > 1024) for count in counts
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, encoding, random):
    texts = EDGE_CASE_TEXTS + [random_unicode_text(random, 300) for _ in range(200)]
    result = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    expected = [
        (encoding.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert collect_by_id(result, "token_ids", "decoded") == expected


def test_merges_by_rank_then_leftmost_and_preserves_whole_tokens(spark):
    ranks = SINGLE_BYTES | {b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 259}
    texts = ["abc", "aaa", "xyz", "xyzx"]
    result = collect_by_id(
        bpe.encode(documents(spark, texts), bpe.ByteVocabulary(ranks)), "token_ids"
    )
    assert result == [[97, 256], [257, 97], [259], [120, 121, 122, 120]]
    assert result == list(map(library_encoding(ranks).encode_ordinary, texts))


def test_out_of_vocabulary_ids_decode_to_null(spark):
    rows = enumerate([[104, 105], [], None, [104, None], [256], [-1]])
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = bpe.decode(encoded, bpe.ByteVocabulary(SINGLE_BYTES))
    assert collect_by_id(decoded, "decoded") == [b"hi", b"", None, None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.ByteVocabulary({b"a": 0})


def test_round_trip_query_hashes_ids_and_bytes(
    spark, small_data_dir, sample_texts, encoding
):
    def build_expected_row(text):
        ids = encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed, text.encode())
        )

    result = queries.token_round_trips(spark, small_data_dir)
    assert collect_by_id(result, *result.columns[1:]) == list(
        map(build_expected_row, sample_texts)
    )
