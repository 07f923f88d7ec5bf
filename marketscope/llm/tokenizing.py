"""Encode batches of texts to token ids using a tokenizer definition from the ``tokenizers`` library."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from marketscope.llm.batches import from_utf8_buffers, to_utf8_buffers

_REMEMBERED_WORDS = 250_000
_WORDS_PER_RUN = 128
_TEXTS_PER_CALL = 32
_SPACES, _CLAUSE_ENDS = " \n", ",."
# Byte classes. A byte of class ``_VISIBLE`` or higher ends a character that is guaranteed not to be whitespace.
_OTHER, _SPACE, _VISIBLE, _CLAUSE_END, _ALPHANUMERIC = range(5)
_BYTE_TO_CHAR_CLASS = np.full(256, _OTHER, np.uint8)
_BYTE_TO_CHAR_CLASS[list(_SPACES.encode())] = _SPACE
_BYTE_TO_CHAR_CLASS[list(string.punctuation.encode())] = _VISIBLE
_BYTE_TO_CHAR_CLASS[list(_CLAUSE_ENDS.encode())] = _CLAUSE_END
_BYTE_TO_CHAR_CLASS[list((string.ascii_letters + string.digits).encode())] = (
    _ALPHANUMERIC
)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    char_classes = np.frombuffer(
        bytearray(data).translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    # No character from U+00C0 to U+07FF is whitespace.
    char_classes[1:][(data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)] = _VISIBLE
    return char_classes


class TextEncoder:
    """Encodes full texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Byte-level BPE never merges across word boundaries, so for those tokenizers the texts are split into words and
    each distinct word is encoded once, which is several times faster. The first 250,000 distinct words, which include
    the frequent ones, are cached for later batches. Other tokenizers encode each text without splitting it.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._token_bytes = (
            self._token_lengths() if self._stops_at_word_ends() else None
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = self._encode_each(self._known)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets, including 0 and the total length.

        Null is treated as empty text.
        """
        data, offsets = to_utf8_buffers(texts)
        if self._token_bytes is None:
            encoded_texts = self._encode_each(from_utf8_buffers(data, offsets))
            return encoded_texts.values.to_numpy(), encoded_texts.offsets.to_numpy()
        bounds = self._word_bounds(data, offsets)
        num_cached = len(self._known)
        words = pa.concat_arrays(
            [self._known, from_utf8_buffers(data, bounds)]
        ).dictionary_encode()
        token_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.dictionary[num_cached:])]
        )
        self._known, self._known_ids = (
            words.dictionary[:_REMEMBERED_WORDS],
            token_ids[:_REMEMBERED_WORDS],
        )
        encoded_words = token_ids.take(words.indices[num_cached:])
        return (
            encoded_words.values.to_numpy(),
            encoded_words.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _stops_at_word_ends(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not model.dropout
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None not in map(model.token_to_id, pre_tokenizer.alphabet())
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or set(token.content) & set(_SPACES + _CLAUSE_ENDS)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _token_lengths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by id. A byte-level token has one character per byte."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)

    @staticmethod
    def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where the byte-level regex always splits, regardless of the surrounding text."""
        char_classes = _classify_bytes(data)
        before = char_classes[:-1]
        after = char_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (before >= _VISIBLE) & (after == _SPACE) | (
            before == _ALPHANUMERIC
        ) & (after == _CLAUSE_END)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word.

        Words that start with a space and end in a non-whitespace character are concatenated and encoded together,
        since the pre-tokenizer still splits between them.
        """
        data, offsets = to_utf8_buffers(words)
        char_classes = _classify_bytes(data)
        is_joinable = (char_classes[offsets[:-1]] == _SPACE) & (
            char_classes[offsets[1:] - 1] >= _VISIBLE
        )
        data, offsets = to_utf8_buffers(words.filter(is_joinable))
        token_ids = self._encode_each(
            from_utf8_buffers(data, np.append(offsets[::_WORDS_PER_RUN], offsets[-1]))
        ).values
        token_ends = np.cumsum(self._token_bytes[token_ids.to_numpy()])
        joinable_ids = pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), token_ids
        )
        indices = (
            np.where(
                is_joinable,
                np.cumsum(is_joinable),
                len(joinable_ids) + np.cumsum(~is_joinable),
            )
            - 1
        )
        return pa.concat_arrays(
            [joinable_ids, self._encode_each(words.filter(~is_joinable))]
        ).take(indices)

    def _encode_each(self, strings: pa.Array) -> pa.LargeListArray:
        values = strings.to_numpy(zero_copy_only=False)
        token_ids = [np.empty(0, np.uint32)]
        counts = [0]
        for start in range(0, len(values), _TEXTS_PER_CALL):
            batch = values[start : start + _TEXTS_PER_CALL].tolist()
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            token_ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        return pa.LargeListArray.from_arrays(
            np.cumsum(counts), np.concatenate(token_ids)
        )
