"""Token ids of whole texts by a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np

from shelfcast.llm.wordtable import WordTable

WORDS_PER_CALL = 500


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``definition`` is the content of the vocabulary file, so that only the
    driver needs the file. Strings that look like special tokens are ordinary
    text. Vocabularies with GPT-2's byte-level split go through a word table;
    for any other, each text is encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task owns one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self._table = None
        if split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") \
                and not spec.get("normalizer") and not spec.get("truncation"):
            vocabulary = self._tokenizer.get_vocab()
            self._spaced = np.zeros(max(vocabulary.values()) + 1, bool)
            self._spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
            self._table = WordTable(self._words, self._texts)

    def _texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum())), count

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many words in one call; the tokens that begin with a space tell them apart."""
        joined = [" " + " ".join(words[i : i + WORDS_PER_CALL]) for i in range(0, len(words), WORDS_PER_CALL)]
        ids, _ = self._texts(joined)
        first = np.flatnonzero(self._spaced[ids])
        return ids, np.diff(np.append(first, len(ids)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one uint32 array, and the number of ids of each text."""
        return self._table.encode(texts) if self._table else self._texts(texts)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs in turn, so that its word table stays warm."""
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
