"""Byte-level BPE tokenization from a ranks file, using sentencepiece to apply the merges.

Sentencepiece merges the adjacent pair with the highest score, leftmost first. Mapping each byte to
a unique character and scoring each token by its negative rank makes this equivalent to byte-level BPE.
"""

import base64
import codecs
import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from schoolrun.llm.arrays import list_array, sizes_to_offsets, slice_batches
from schoolrun.llm.corpus import sanitize_text, with_computed_columns
from schoolrun.llm.model_proto import serialize_bpe_model
from schoolrun.llm.pretokens import BYTE_LEVEL_PATTERN, PatternSplitter, PreTokens

# Byte b maps to U+0100 + b. These are all letters, so sentencepiece treats none of them specially.
_BYTE_TO_CHARACTER = "".join(map(chr, range(0x100, 0x200)))
_CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(_BYTE_TO_CHARACTER)
}

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PRE_TOKEN_CACHE_SIZE = 500_000


class ByteVocabulary:
    """A sentencepiece model built from ``ranks``, a mapping of byte strings to token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = BYTE_LEVEL_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must count up from 0 without gaps")
        self.model = serialize_bpe_model(
            map(_token_to_piece, sorted(ranks, key=ranks.get))
        )
        self._split = PatternSplitter(pattern, _extract_matches)
        self._by_word = pattern == BYTE_LEVEL_PATTERN

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = BYTE_LEVEL_PATTERN
    ) -> "ByteVocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize each text into matches of the split pattern."""
        pre_tokenize = (
            PreTokens.word_by_word if self._by_word else PreTokens.text_by_text
        )
        return pre_tokenize(texts, self._split)

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """Load the serialized model into a sentencepiece processor."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


def encode(
    docs: DataFrame, vocabulary: ByteVocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

    The ids are an array or, if ``packed``, one binary value of little-endian unsigned 32-bit
    integers, the format that training loaders memory-map. No special tokens are added.
    """
    return with_computed_columns(
        docs, partial(_encode, vocabulary, packed), sanitize_text(), _schema(packed)
    )


def decode(encoded_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a binary ``decoded`` column.

    The result is null if ``token_ids`` is null or contains an out-of-vocabulary id.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(vocabulary)
        return (pa.record_batch({"decoded": _decode(tokens, ids)}) for ids in batches)

    return with_computed_columns(
        encoded_df, decode_batches, col("token_ids"), "decoded binary"
    )


def round_trip(
    docs: DataFrame, vocabulary: ByteVocabulary, packed: bool = False
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(vocabulary)
        for encoded in _encode(vocabulary, packed, batches):
            yield encoded.append_column(
                "decoded", _decode(tokens, encoded["token_ids"])
            )

    return with_computed_columns(
        docs, encode_and_decode, sanitize_text(), f"{_schema(packed)}, decoded binary"
    )


def _schema(packed: bool) -> str:
    return f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"


class _PreTokenCache(dict):
    """A lazily populated cache of packed token ids, keyed by pre-token."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self._merge = processor.encode
        self._ids = {piece: rank for rank, piece in enumerate(_get_pieces(processor))}

    def ids_of(self, distinct_pre_tokens: pa.Array) -> pa.ListArray:
        if len(self) > _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        pre_tokens = distinct_pre_tokens.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        cache_misses = [pre_token for pre_token in pre_tokens if pre_token not in self]
        pieces = list(map(_token_to_piece, cache_misses))
        for pre_token, piece, ids in zip(
            cache_misses, pieces, self._merge(pieces, num_threads=1)
        ):
            # A pre-token in the vocabulary encodes as one token, even if no merges produce it.
            ids = [self._ids[piece]] if piece in self._ids else ids
            self[pre_token] = struct.pack(f"<{len(ids)}I", *ids)
        return _unpack_ids(list(map(self.__getitem__, pre_tokens)))


def _encode(
    vocabulary: ByteVocabulary, packed: bool, batches: Iterator[pa.Array]
) -> Iterator[pa.RecordBatch]:
    cache = _PreTokenCache(vocabulary.processor())
    for texts in slice_batches(batches):
        pre_tokens = vocabulary.pre_tokens(texts)
        pre_token_ids = cache.ids_of(pre_tokens.distinct).take(pre_tokens.codes)
        ids = list_array(
            pre_token_ids.offsets.to_numpy()[pre_tokens.offsets],
            pre_token_ids.flatten(),
        )
        n_tokens = ids.value_lengths().cast(pa.int64())
        yield pa.record_batch(
            {"token_ids": _pack(ids) if packed else ids, "n_tokens": n_tokens}
        )


def _token_bytes(vocabulary: ByteVocabulary) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    pieces = _get_pieces(vocabulary.processor())
    return pa.array(
        piece.translate(_CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces
    )


def _decode(tokens: pa.Array, raw_ids: pa.Array) -> pa.Array:
    ids = (
        raw_ids
        if pa.types.is_list(raw_ids.type)
        else _unpack_ids(raw_ids.fill_null(b"").to_pylist())
    )
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    )
    offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        raw_ids.is_null(), None, pc.binary_join(list_array(offsets, token_bytes), b"")
    )


def _pack(ids: pa.ListArray) -> pa.Array:
    rows = np.split(
        ids.flatten().to_numpy().astype(_TOKEN_ID_DTYPE), ids.offsets.to_numpy()[1:-1]
    )
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    if (sizes % _TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("packed token ids take four bytes each")
    flat_ids = np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE).astype(np.int32)
    return list_array(sizes_to_offsets(sizes // _TOKEN_ID_DTYPE.itemsize), flat_ids)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHARACTER)[0]


def _get_pieces(processor: sentencepiece.SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def _extract_matches(pattern: str, text: str) -> str:
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return matcher.decode(matcher.encode_ordinary(text))
