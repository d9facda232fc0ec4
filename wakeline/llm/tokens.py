"""Tokenizing batches of texts inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wakeline.llm.arrays import counts_to_offsets
from wakeline.llm.words import text_slices

# Letters that no normal form changes and that have a one-letter lower case.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PUNCTUATION_AFTER_LETTER = "([a-zß-öø-ÿ])([.,])"
_PROBE_TEXTS = [
    "Déjà vu, ÉTÉ. It's 42nd\tStraße...\n\nİ. x.y (Ωmega), naïve,café!",
    "",
    " Zero ",
]
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 20_000


class BatchTokenizer:
    """Gives the ids that `tokenizers` gives, without special tokens added.

    A lower-casing BPE with word ends never merges across white space, so each distinct word needs encoding only once
    per task, which is some ten times faster. Any other tokenizer is run on whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(word_end)
        if self._by_word:
            self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
            for token, token_id in self._tokenizer.get_vocab().items():
                self._ends_word[token_id] = token.endswith(word_end)
            self._bare = Tokenizer(self._tokenizer.model)
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.WhitespaceSplit(),
                    pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )
            probe = pa.array(_PROBE_TEXTS)
            self._by_word = self._encode_by_word(probe).equals(
                self._encode_whole(probe)
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. No text may be null."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        parts = [self._ids[:0]]
        for part in text_slices(texts, 1 << 18):
            encodings = self._tokenizer.encode_batch_fast(
                texts[part].to_pylist(), add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(parts)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        chunks = pc.ascii_split_whitespace(
            pc.replace_substring_regex(
                texts.cast(pa.string()), _PUNCTUATION_AFTER_LETTER, r"\1 \2"
            )
        )
        distinct = chunks.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(distinct.dictionary, _PLAIN_WORD)
        places = self._remember(
            pc.if_else(
                is_plain, pc.utf8_lower(distinct.dictionary), distinct.dictionary
            )
        )
        ids = self._ids.take(places).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(chunks.offsets), ids.values)

    def _remember(self, words: pa.Array) -> pa.Array:
        """Encode the words that are new, and say where all of them are kept."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._words, self._ids = (
                self._words[: _REMEMBERED_WORDS // 2],
                self._ids[: _REMEMBERED_WORDS // 2],
            )
        places = pc.index_in(words, self._words)
        new = pc.unique(words.filter(places.is_null()))
        is_plain = pc.match_substring_regex(new, _PLAIN_WORD)
        plain = new.filter(is_plain)
        other = new.filter(pc.invert(is_plain))
        new_places = pc.add(
            pc.index_in(words, pa.concat_arrays([plain, other])),
            pa.scalar(len(self._words), pa.int32()),
        )
        self._words = pa.concat_arrays([self._words, plain, other])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_plain(plain), self._encode_whole(other)]
        )
        return pc.coalesce(places, new_places)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Lower-case words need no normalising, and the word-end tokens tell their ids apart afterwards."""
        words = words.to_numpy(zero_copy_only=False)
        parts = [np.zeros(0, np.uint32)]
        for first in range(0, len(words), _WORDS_PER_CALL):
            [encoding] = self._bare.encode_batch_fast(
                [" ".join(words[first : first + _WORDS_PER_CALL])],
                add_special_tokens=False,
            )
            parts.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(parts)
        bounds = counts_to_offsets(
            np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
