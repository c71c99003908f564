"""Split texts into pre-tokens, the spans within which a tokenizer merges subword pieces."""

import os
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from schoolrun.llm.arrays import list_array, sizes_to_offsets

# The split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SURROGATES = range(0xD800, 0xE000)
_NONCHARACTER = 0xFFFF

# Latin and Cyrillic letters, which are classified the same in every Unicode version in use.
_SINGLE_PRE_TOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ]+$"


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class PatternSplitter:
    """Regex splitter that reproduces a tokenizer library's matches.

    Regex engines support different Unicode versions. ``library_matches(pattern, text)`` returns
    the characters that the library's engine matches. Letters and digits newer than its Unicode
    version are treated as unassigned code points, as they are in the library.
    """

    def __init__(self, pattern: str, library_matches: Callable[[str, str], str]):
        self._pattern = regex.compile(pattern)
        code_points = [
            *range(_SURROGATES.start),
            *range(_SURROGATES.stop, sys.maxunicode + 1),
        ]
        alphanumerics = "".join(
            regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, code_points)))
        )
        unsupported = set(alphanumerics) - set(
            library_matches(r"[\p{L}\p{N}]", alphanumerics)
        )
        self._unassign = dict.fromkeys(map(ord, unsupported), _NONCHARACTER)
        max_char = chr(sys.maxunicode)
        self._may_be_too_new = re.compile(
            f"[{min(unsupported, default=max_char)}-{max_char}]"
        )

    def __call__(self, text: str) -> list[str]:
        if not text.isascii() and self._may_be_too_new.search(text):
            if (masked := text.translate(self._unassign)) != text:
                return [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
        return self._pattern.findall(text, concurrent=False)


@dataclass(frozen=True)
class PreTokens:
    """Flattened pre-tokens of a text batch, dictionary-encoded as ``codes`` into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def text_by_text(
        cls, texts: pa.Array, split: Callable[[str], list[str]]
    ) -> "PreTokens":
        """Apply ``split`` to each text."""
        token_lists = _split_each(texts, split)
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )

    @classmethod
    def word_by_word(
        cls, texts: pa.Array, split: Callable[[str], list[str]]
    ) -> "PreTokens":
        """Like ``text_by_text``, but faster. ``split`` must use ``BYTE_LEVEL_PATTERN``.

        No match of that pattern extends from a word into whitespace, or from a letter into a period
        or comma. Each distinct word is therefore split once, and plain-letter words need no split.
        """
        words, word_offsets = _split_words_with_whitespace(texts)
        words = words.dictionary_encode()
        is_single = pc.match_substring_regex(
            words.dictionary, _SINGLE_PRE_TOKEN_PATTERN
        )
        plain_words, words_to_split = (
            words.dictionary.filter(mask) for mask in (is_single, pc.invert(is_single))
        )
        singletons = list_array(np.arange(len(plain_words) + 1), plain_words)
        token_lists = pa.concat_arrays([_split_each(words_to_split, split), singletons])
        list_indices = np.empty(len(token_lists), np.int64)
        list_indices[np.argsort(np.asarray(is_single), kind="stable")] = np.arange(
            len(token_lists)
        )

        encoded = token_lists.flatten().dictionary_encode()
        code_lists = list_array(token_lists.offsets, encoded.indices).take(
            list_indices[words.indices.to_numpy()]
        )
        return cls(
            encoded.dictionary,
            code_lists.flatten().to_numpy(),
            code_lists.offsets.to_numpy()[word_offsets],
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each pre-token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _split_each(texts: pa.Array, split: Callable[[str], list[str]]) -> pa.ListArray:
    return pa.array(
        list(map(split, texts.to_numpy(zero_copy_only=False))), pa.list_(pa.string())
    )


def _split_words_with_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and each text's offsets into that array.

    A period or comma following a-z starts a new word.
    """
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    # Non-ASCII whitespace starts with one of these lead bytes. Never split after such a character.
    is_non_space = data > 0x20
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)

    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_space = (after == ord(" ")) | (after == ord("\n"))
    is_punct = (after == ord(".")) | (after == ord(","))
    is_boundary[1:-1] = is_space & is_non_space[:-1] | is_punct & (
        before >= ord("a")
    ) & (before <= ord("z"))
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_offsets)
