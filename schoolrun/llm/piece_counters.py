"""Tokenizer adapters that separate pre-tokenization from counting subword pieces."""

import json
import re
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, normalizers

from schoolrun.llm.model_proto import serialize_identity_normaliser
from schoolrun.llm.pretokens import BYTE_LEVEL_PATTERN, PatternSplitter, PreTokens

# Matches special tokens that can neither span words nor occur inside a purely alphabetic word.
_INTRA_WORD_PATTERN = re.compile(r"[^\s.,]*[^\s.,\w][^\s.,]*")

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "\u2581"
_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}+[^{_SPACE_MARKER}]*|[^{_SPACE_MARKER}]+")


class PieceCounter(Protocol):
    """Counts a text's tokens, excluding BOS and EOS, as the sum of its pre-tokens' piece counts."""

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Return the pre-tokens and special tokens of each text, in no particular order."""

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens that a pre-token encodes to."""


def load_counter(path: str | Path) -> PieceCounter:
    """Load a counter from a SentencePiece ``.model`` file, or otherwise a ``tokenizers`` file."""
    return (
        SentencePieceCounter(path)
        if Path(path).suffix == ".model"
        else TokenizersCounter(path)
    )


class TokenizersCounter:
    """Piece counter for a Hugging Face ``tokenizers`` file.

    Each special token counts as one token, matching the library's default.
    """

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_normaliser = self._tokenizer.normalizer is not None
        if any(
            t.lstrip or t.rstrip or t.single_word or t.normalized and has_normaliser
            for t in added_tokens
        ):
            raise ValueError(
                "added tokens that are not matched literally are not supported"
            )
        self._specials = {token.content for token in added_tokens}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        pre_tokenizer_config = (
            json.loads(self._tokenizer.to_str())["pre_tokenizer"] or {}
        )
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        # The library's pre-tokenizer tracks offsets and is several times slower than the regex.
        use_regex = (
            not has_normaliser
            and byte_level_config.items() <= pre_tokenizer_config.items()
        )
        self._splitter = (
            PatternSplitter(BYTE_LEVEL_PATTERN, _extract_matches) if use_regex else None
        )
        self._by_word = use_regex and all(
            map(_INTRA_WORD_PATTERN.fullmatch, self._specials)
        )

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        pre_tokenize = (
            PreTokens.word_by_word if self._by_word else PreTokens.text_by_text
        )
        return pre_tokenize(texts, self._split)

    def pieces(self, pre_token: str) -> int:
        if pre_token in self._specials:
            return 1
        if self._splitter:
            pre_token = "".join(self._split_by_library(pre_token))
        return len(self._tokenizer.model.tokenize(pre_token))

    def _split(self, text: str) -> list[str]:
        parts = self._special_pattern.split(text)
        pre_tokens = parts[1::2]
        for part in parts[::2]:
            pre_tokens += (
                self._splitter(part) if self._splitter else self._split_by_library(part)
            )
        return pre_tokens

    def _split_by_library(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normaliser is None else normaliser.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class SentencePieceCounter:
    """Piece counter for a SentencePiece model. Pre-tokens are normalised words with leading spaces.

    SentencePiece itself does not split text into words. Splitting gives the same counts as long as
    no piece crosses a word boundary, so models containing such pieces are rejected.
    """

    def __init__(self, path: str | Path):
        model = Path(path).read_bytes()
        self._for_texts = SentencePieceProcessor(model_proto=model)
        self._for_pre_tokens = SentencePieceProcessor(
            model_proto=model + serialize_identity_normaliser()
        )
        pieces = self._for_texts.id_to_piece(list(range(len(self._for_texts))))
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
            raise ValueError("pieces that span several words are not supported")

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        normalise = self._for_texts.normalize
        return PreTokens.text_by_text(
            texts, lambda text: _WORD_PATTERN.findall(normalise(text))
        )

    def pieces(self, pre_token: str) -> int:
        return len(self._for_pre_tokens.encode(pre_token))


def _extract_matches(pattern: str, text: str) -> str:
    return normalizers.Replace(Regex(f"(?!{pattern})(?m:.)"), "").normalize_str(text)
