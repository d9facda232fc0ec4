"""Encoding of the same bytes with two tokenizers within a Spark task."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wakeline.llm.arrays import (
    binary_array,
    binary_buffers,
    list_array,
    counts_to_offsets,
    run_sums,
)

_PROBE_TEXTS = ["Déjà vu,  it's 42nd.\n\n\tStraße... <s> <|endoftext|>  x.y, 語 ", " "]
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 2_000

# In UTF-8, non-ASCII whitespace is either two bytes starting with 0xC2 or three bytes starting with one of these.
_UNICODE_SPACE_LEAD_BYTES = (0xE1, 0xE2, 0xE3)


class Vocabulary(NamedTuple):
    """A serialized tokenizer and the decoded bytes of each token id."""

    definition: bytes
    is_byte_level: bool
    spellings: pa.Array

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level `tokenizers` file if the path ends in `.json`, otherwise a SentencePiece model."""
        definition = Path(path).read_bytes()
        is_byte_level = str(path).endswith(".json")
        tokens = (
            _decode_byte_level_tokens(definition)
            if is_byte_level
            else _decode_sentencepiece_tokens(definition)
        )
        return cls(definition, is_byte_level, pa.array(tokens, pa.binary()))

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self.spellings) <= 1 << 16 else "<u4")

    @property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy()

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a binary array into flat token ids and per-row offsets."""
        data, offsets = binary_buffers(packed)
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def encoder(self, by_word: bool) -> Callable[[list[str]], list[list[int]]]:
        """Return an encoder for words as they appear mid-text if `by_word`, otherwise for space-prefixed full texts."""
        if self.is_byte_level:
            # Disable tokenizer parallelism because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_buffer(self.definition)
            tokenizer.encode_special_tokens = True
            return lambda texts: [
                enc.ids
                for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
        sp = SentencePieceProcessor(model_proto=self.definition)
        if not by_word:
            return lambda texts: sp.encode([text[1:] for text in texts], num_threads=1)
        # SentencePiece prepends a space to its input. A newline prefix stops that space from merging with the word.
        prefix_len = len(sp.encode("\n"))
        return lambda words: [
            ids[prefix_len:]
            for ids in sp.encode([f"\n{word}" for word in words], num_threads=1)
        ]


class PairEncoder:
    """Encodes each text, prefixed with a space, with two vocabularies.

    If no token in either vocabulary spans a word boundary, each distinct word is encoded once per task and cached.
    """

    def __init__(self, *vocabularies: Vocabulary):
        self._vocabularies = vocabularies
        self._start(by_word=False)
        if not any(
            _contains_word_start(vocabulary.spellings) for vocabulary in vocabularies
        ):
            expected = self.encode(pa.array(_PROBE_TEXTS))
            self._start(by_word=True)
            if self.encode(pa.array(_PROBE_TEXTS)) != expected:
                self._start(by_word=False)

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the token ids of each text for each vocabulary.

        Texts that are empty or fail to round-trip through either vocabulary get an empty list in both.
        """
        data, offsets = binary_buffers(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        )
        is_start = (
            _find_word_starts(data)
            if self._by_word
            else np.zeros(len(data), dtype=bool)
        )
        is_start[offsets[:-1]] = True
        word_starts = np.append(np.flatnonzero(is_start), len(data))
        words = binary_array(data, word_starts).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        word_offsets = np.searchsorted(word_starts, offsets)

        is_valid = (run_sums(self._is_misspelt[cache_indices], word_offsets) == 0) & (
            np.diff(offsets) > 1
        )
        counts = np.diff(word_offsets)
        cache_indices, word_offsets = cache_indices[
            np.repeat(is_valid, counts)
        ], counts_to_offsets(counts * is_valid)
        ids_by_word = (ids.take(cache_indices) for ids in self._ids)
        return [
            list_array(ids.values, ids.offsets.to_numpy()[word_offsets])
            for ids in ids_by_word
        ]

    def _start(self, by_word: bool) -> None:
        self._by_word, self._encoders = by_word, [
            vocabulary.encoder(by_word) for vocabulary in self._vocabularies
        ]
        self._forget()

    def _forget(self) -> None:
        self._words, self._is_misspelt = pa.array([], pa.binary()), np.zeros(
            0, dtype=bool
        )
        self._ids = [
            pa.array([], pa.list_(pa.from_numpy_dtype(vocab.id_type)))
            for vocab in self._vocabularies
        ]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, then return the cache index of each word. `words` must be distinct."""
        if len(self._words) > _REMEMBERED_WORDS or not self._by_word:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        strings = new_words.view(pa.string())
        is_lossy = np.zeros(len(new_words), dtype=bool)
        for vocab_index, (vocabulary, encode) in enumerate(
            zip(self._vocabularies, self._encoders, strict=True)
        ):
            cached_ids = self._ids[vocab_index]
            batches = (
                strings[start : start + _WORDS_PER_CALL]
                for start in range(0, len(new_words), _WORDS_PER_CALL)
            )
            encoded = (
                pa.array(
                    encode(b.to_numpy(zero_copy_only=False).tolist()), cached_ids.type
                )
                for b in batches
            )
            ids = pa.concat_arrays([cached_ids[:0], *encoded])
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(
                    ids.offsets, vocabulary.spellings.take(ids.values)
                ),
                b"",
            )
            is_lossy |= pc.not_equal(decoded, new_words).to_numpy(zero_copy_only=False)
            self._ids[vocab_index] = pa.concat_arrays([cached_ids, ids])
        self._words, self._is_misspelt = pa.concat_arrays(
            [self._words, new_words]
        ), np.append(self._is_misspelt, is_lossy)
        return cache_indices


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: spaces not preceded by whitespace, and periods or commas preceded by a-z."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    spaces = np.flatnonzero(data == ord(" "))
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    may_follow_unicode_space = (padded[spaces + 1] == 0xC2) | np.isin(
        padded[spaces], _UNICODE_SPACE_LEAD_BYTES
    )
    is_start = np.zeros(len(data), dtype=bool)
    is_start[spaces] = (padded[spaces + 2] > ord(" ")) & ~may_follow_unicode_space
    is_start[punctuation] = (padded[punctuation + 2] >= ord("a")) & (
        padded[punctuation + 2] <= ord("z")
    )
    return is_start


def _contains_word_start(tokens: pa.Array) -> bool:
    data, offsets = binary_buffers(tokens)
    return len(np.setdiff1d(np.flatnonzero(_find_word_starts(data)), offsets)) > 0


def _decode_byte_level_tokens(definition: bytes) -> list[bytes]:
    """Decode each token to bytes. Visible Latin-1 characters map to their own byte; other bytes use U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(b): bytes([b]) for b in printable} | {
        chr(256 + n): bytes([b]) for n, b in enumerate(remapped)
    }
    tokenizer = Tokenizer.from_buffer(definition)
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        b"".join(char_to_byte.get(char) or char.encode() for char in token)
        for token in tokens
    ]


def _decode_sentencepiece_tokens(definition: bytes) -> list[bytes]:
    """Decode each token to bytes, mapping U+2581 to a space and `<0xHH>` to a raw byte."""
    sp = SentencePieceProcessor(model_proto=definition)
    tokens = (
        (sp.id_to_piece(token_id), sp.is_byte(token_id))
        for token_id in range(sp.get_piece_size())
    )
    return [
        bytes.fromhex(token[3:5]) if is_byte else token.replace("▁", " ").encode()
        for token, is_byte in tokens
    ]
