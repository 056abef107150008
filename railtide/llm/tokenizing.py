"""Encode whole documents as token ids with a pretrained tokenizer."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from railtide.llm.batches import WordCache, flatten_string_bytes, split_words

ID_TYPE = np.dtype("<u4")

_PROBE_TEXT = " It's  a\ttest,\r\nof 12 spaces.\f\vEnd "
# Latin and Cyrillic letters, except İ, whose lowercase form ends in a combining mark that
# would merge with the trailing punctuation.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-įı-žА-я]+[.,]?$"
_SEPARATOR = "¶"
_WORDS_PER_CALL = 256


class DocumentEncoder:
    """Encodes texts exactly as the ``tokenizers`` definition does, without special tokens.

    If the tokenizer ignores case and whitespace, a text's ids are the concatenated ids of its words
    and punctuation. Each is then encoded once and cached, which is several times faster than
    encoding full texts. A probe text determines whether the tokenizer supports this fast path.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core; Spark supplies the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordCache(self._encode_words)
        self._separator = self._encode(_SEPARATOR)
        self._goes_by_word = self._by_word(pa.array([_PROBE_TEXT])) == [
            self._encode(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian unsigned 32-bit integers."""
        if self._goes_by_word:
            return self._by_word(texts)
        return [self._encode(text) for text in texts.to_pylist()]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        raw_words = words.distinct
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD)
        normalised = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(raw_words, ".,")), raw_words
        )
        has_punctuation = pc.less(
            pc.binary_length(normalised), pc.binary_length(raw_words)
        )
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(raw_words, -1), ""
        )
        encoded = pc.binary_join_element_wise(
            self._recall(normalised), self._recall(punctuation), b""
        )
        content, offsets = flatten_string_bytes(
            encoded.cast(pa.large_binary()).take(words.ids)
        )
        return [
            content[start:stop].tobytes()
            for start, stop in pairwise(offsets[words.bounds])
        ]

    def _recall(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        return pa.array(self._memory.values(dict_array.dictionary), pa.binary()).take(
            dict_array.indices
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in separator-joined batches, or one by one if any contains the separator."""
        encoded = []
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = words[offset : offset + _WORDS_PER_CALL]
            parts = self._encode(f" {_SEPARATOR} ".join(batch)).split(self._separator)
            encoded += parts if len(parts) == len(batch) else map(self._encode, batch)
        return encoded

    def _encode(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.fromiter(encoding.ids, ID_TYPE).tobytes()
