"""Turning texts into token ids with a tokenizer file of the `tokenizers` library."""

import os
from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 16 << 20
_WORDS_PER_BATCH = 256
_LETTER_THEN_PUNCTUATION = "([A-Za-zÀ-ÖØ-öø-ÿ])([!-/:;?])"


class Encoder:
    """Gives each text's ids as bytes of the type `ID`, without special tokens.

    `by_word` is for tokenizers that drop white space, part letters from punctuation and mark the
    end of each word. Each distinct word is then encoded once and remembered, which gives the same
    ids several times faster.
    """

    def __init__(self, definition: str, by_word: bool):
        # A task has one core, so the library's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        if by_word:
            suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
            if not suffix:
                raise ValueError("This tokenizer does not mark the ends of words")
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [n for token, n in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if not self._by_word:
            return self._one_by_one(texts).to_pylist()
        return _encode_by_word(
            pa.array(texts, pa.string()), self._with_punctuation
        ).to_pylist()

    def _one_by_one(self, texts: Sequence[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [np.array(one.ids, TOKEN_ID_DTYPE).tobytes() for one in encodings],
            pa.binary(),
        )

    def _with_punctuation(self, words: pa.Array) -> pa.Array:
        parted = pc.replace_substring_regex(words, _LETTER_THEN_PUNCTUATION, r"\1 \2")
        return _encode_by_word(parted, self._from_memory)

    def _forget(self) -> None:
        self._words, self._spellings = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _from_memory(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _CACHE_BYTES:
            self._forget()
        found = pc.index_in(words, self._words)
        letters = pc.utf8_is_alpha(words)
        for kind, spell in (
            (letters, self._together),
            (pc.invert(letters), self._one_by_one),
        ):
            is_new = pc.and_(kind, found.is_null())
            new = words.filter(is_new)
            known = len(self._words)
            groups = batched(new.to_numpy(zero_copy_only=False), _WORDS_PER_BATCH)
            self._spellings = pa.concat_arrays([self._spellings, *map(spell, groups)])
            self._words = pa.concat_arrays([self._words, new])
            places = np.arange(known, len(self._words), dtype=np.int32)
            found = pc.replace_with_mask(found, is_new, places)
        return self._spellings.take(found)

    def _together(self, words: Sequence[str]) -> pa.Array:
        """Encode words of letters as one text, and cut it apart if each has just one end."""
        ids = self._one_by_one([" ".join(words)])[0].as_buffer()
        ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, TOKEN_ID_DTYPE)]) + 1
        if len(ends) != len(words):
            return self._one_by_one(words)
        offsets = pa.py_buffer(
            (np.append(0, ends) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, offsets, ids])


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode the distinct words of the texts, and put each text together from its words' ids."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    spelled = encode(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, spelled), b"")
