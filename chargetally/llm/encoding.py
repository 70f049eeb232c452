"""Encode texts as token ids, using caching and fast paths to avoid running the full tokenizer on every word.

Each optimization is validated against the tokenizer when the encoder is created, and disabled if the output differs.
"""

import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chargetally.llm.arrays import lengths_to_bounds, encode, to_list_array, split_words

_REMEMBERED_WORDS = 1_000_000
_SPACING_PROBE = " Two  words,\tthen\n\nanother's 12 3 \r\nend .\x0b(é)\x0c"
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]*)([{re.escape(string.punctuation)}]*)")


class Encoder:
    """Tokenizes texts. If the tokenizer ignores whitespace, each distinct word is tokenized once and cached.

    Plain words (Latin letters followed by optional punctuation) go directly to the tokenizer's model, with
    a translation table that reproduces normalization and pre-tokenization for each letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = self._whole(_SPACING_PROBE) == [
            *chain(*map(self._whole, _SPACING_PROBE.split()))
        ]
        self._spelling = self._letter_spelling()
        probes = [
            _LATIN_LETTERS,
            *(
                f"{word}{punct}!"
                for word in ("Word", "ÉTÉ")
                for punct in string.punctuation
            ),
        ]
        if self._tokenize(probes).to_pylist() != [*map(self._whole, probes)]:
            self._spelling = None
        self._words, self._ids = pa.array([], pa.binary()), self._tokenize([])

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_spelling(self) -> dict[int, str] | None:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            not self._by_word
            or normalizer is None
            or pre_tokenizer is None
            or any(map(_PLAIN_WORD.fullmatch, added_tokens))
        ):
            return None
        letter_pieces = {
            letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in _LATIN_LETTERS
        }
        return {
            ord(letter): "".join(piece for piece, _ in pieces)
            for letter, pieces in letter_pieces.items()
        }

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        ids = []
        offsets = [0]
        suffix_cache = {"": []}
        model = self._tokenizer.model
        for text in texts:
            if self._spelling and (word_match := _PLAIN_WORD.fullmatch(text)):
                letters, suffix = word_match.groups()
                if suffix not in suffix_cache:
                    suffix_cache[suffix] = self._whole(suffix)
                ids += [
                    token.id
                    for token in model.tokenize(letters.translate(self._spelling))
                ]
                ids += suffix_cache[suffix]
            else:
                ids += self._whole(text)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.uint32), np.array(offsets))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching misses. A full cache keeps its older half (the common words)."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > 32 * _REMEMBERED_WORDS
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._tokenize(_decoded(new_words))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_idx)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        if self._by_word:
            words, offsets = split_words(texts)
            word_idx, distinct_words = encode(words)
            ids = self._recall(distinct_words.cast(pa.binary())).take(word_idx)
        else:
            ids = self._tokenize(_decoded(texts))
            offsets = lengths_to_bounds(np.ones(len(texts), int))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets].astype(
            np.int64
        )


def _decoded(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]
