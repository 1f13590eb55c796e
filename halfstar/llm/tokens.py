"""Token ids of whole texts, each distinct word encoded once.

The tokenizer's pre-tokenizer never joins characters across a blank, and it
folds case, so a text's ids are the ids of its blank-separated, ASCII
lower-cased words in order. Special tokens such as ``<|endoftext|>`` are
found before case is folded, so texts that may hold one keep their case.
Texts are split and their distinct words found by Arrow; only words not met
before reach the tokenizer.
"""

from __future__ import annotations

import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_WORDS = 1_200_000


class WordIds:
    """Token ids by word, for a case-folding tokenizer that splits at blanks."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = array("I")
        self.start = array("q")
        self.count = array("q")

    def _add(self, word: str, ids: list[int]) -> None:
        self.known[word] = len(self.start)
        self.start.append(len(self.ids))
        self.count.append(len(ids))
        self.ids.extend(ids)

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.known) > KEPT_WORDS:
            self._forget()
        known = self.known
        new = [w for w in words if w not in known]
        if new:
            stems = {}
            for word in new:
                # A mark after an ASCII letter starts a token of its own.
                if word[-1:] in (".", ",") and "a" <= word[-2:-1] <= "z":
                    stems[word] = word[:-1]
            missing = list(dict.fromkeys(w for w in (stems.get(w, w) for w in new) if w not in known))
            missing += [mark for mark in (".", ",") if mark not in known and mark not in missing]
            for word, found in zip(missing, self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)):
                self._add(word, found.ids)
            for word, stem in stems.items():
                if word not in known:
                    ids = []
                    for part in (stem, word[-1]):
                        at = known[part]
                        ids += self.ids[self.start[at] : self.start[at] + self.count[at]]
                    self._add(word, ids)
        return np.fromiter((known[w] for w in words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text ends in it; null is empty."""
        plain = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        plain = pc.if_else(pc.match_substring(plain, "<|"), plain, pc.ascii_lower(plain))
        words = pc.split_pattern(plain, " ")
        per_text = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        places = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        counts = np.frombuffer(self.count, np.int64)[places]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        starts = np.frombuffer(self.start, np.int64)[places]
        take = np.repeat(starts - (ends - counts), counts) + np.arange(total)
        ids = np.frombuffer(self.ids, np.uint32)[take] if total else np.empty(0, np.uint32)
        text_ends = np.concatenate(([0], ends))[np.cumsum(per_text)]
        return ids, text_ends


@cache
def word_ids(path: str) -> WordIds:
    """The encoder for the tokenizer file at ``path``; a Python worker keeps it, and the words it knows, between tasks."""
    return WordIds(path)
