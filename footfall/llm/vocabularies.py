"""Public tokenizer vocabularies, loaded inside tasks. The files must exist at the same path on every executor."""

import base64
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from footfall.llm.arrays import to_binary_array, get_bytes_and_offsets

# The pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_MAX_CACHED_WORDS = 650_000
# A run of Latin or Cyrillic letters with an optional leading space, which the split pattern never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(0x100)
]


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(directory, file_name)


@cache
def rank_encoding(path: str) -> tiktoken.Encoding:
    """Load a tiktoken encoding from a BPE rank file."""
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        os.path.basename(path),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes texts as token ids using a `tokenizers` file. Special-token strings are treated as ordinary text.

    A byte-level tokenizer never merges across the start of whitespace. For those tokenizers, each
    distinct word is tokenized once and cached, which gives the same ids several times faster.
    """

    def __init__(self, path: str):
        self._tokenizer = tokenizer = _tokenizer(path)
        self._merge = tokenizer.model.tokenize
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts, and the offset of each text within them."""
        if self._by_word:
            data, text_offsets = get_bytes_and_offsets(texts)
            boundaries = _find_word_boundaries(data, text_offsets)
            words = pc.dictionary_encode(to_binary_array(data, boundaries))
            ids, offsets = get_bytes_and_offsets(
                self._ids_of_words(words.dictionary).take(words.indices)
            )
            offsets = offsets[np.searchsorted(boundaries, text_offsets)]
        else:
            ids, offsets = get_bytes_and_offsets(
                pa.array(map(self._ids_of_text, texts.to_pylist()), pa.large_binary())
            )
        return ids.view(np.uint32), offsets // 4

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._remembered.get, words))
        for i, ids in enumerate(encoded):
            if ids is None:
                encoded[i] = self._remembered[words[i]] = self._ids_of_word(words[i])
        return pa.array(encoded, pa.large_binary())

    def _ids_of_word(self, word: bytes) -> bytes:
        if _PLAIN_WORD.fullmatch(text := word.decode()):
            tokens = self._merge(word.decode("latin-1").translate(_BYTE_TO_CODE_POINT))
            return array("I", [token.id for token in tokens]).tobytes()
        return self._ids_of_text(text)

    def _ids_of_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the split pattern always splits, regardless of the wider context.

    These are the text boundaries, a space or newline after a character that is definitely not
    whitespace, and a comma or period after a lowercase ASCII letter.
    """
    previous, current = data[1:-1], data[2:]
    spaces = (
        np.flatnonzero(
            ((current == ord(" ")) | (current == ord("\n"))) & (previous > ord(" "))
        )
        + 2
    )
    after_non_ascii = spaces[data[spaces - 1] >= 0x80]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2 : len(data)] = (
        ((current == ord(",")) | (current == ord(".")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_boundary[spaces] = True
    is_boundary[
        after_non_ascii[np.isin(data[after_non_ascii - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
