"""Token ids of many texts, with the ids of words that were met before remembered."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

#: Words that a Python worker remembers, and their characters; then it starts anew. A text without spaces is one word.
MOST_WORDS, MOST_CHARACTERS = 1_000_000, 32 << 20
#: Between a character and a single space before another: byte-level tokenizers always split there.
GAP = re.compile(r"(?<=\S)(?= \S)")


class _Numbers(dict):
    """Numbers the words in the order in which they are first met, and counts their characters."""

    characters = 0

    def __missing__(self, word: str) -> int:
        self.characters += len(word)
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does, each with ``end`` added.

    A byte-level tokenizer without a normaliser never joins a word with the space after it, so a text's
    ids are those of its words, each with the space before it. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end: int):
        parts = json.loads(tokenizer_json)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (
            parts.get("normalizer") is None
            and (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True)) == ("ByteLevel", False, True)
            and all(" " not in t["content"] and not t["lstrip"] and not t["rstrip"] for t in parts["added_tokens"])
        )
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.end = end
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True  # a space
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers({None: 0})  # None stands for the end
        self.ids, self.first, self.count = np.array([self.end], np.uint32), np.array([0]), np.array([1])
        self.loose = np.array([False])

    def _learn(self) -> None:
        """Encode the words that were numbered since the last call."""
        new = list(islice(self.numbers, len(self.loose), None))
        if not new:
            return
        loose = np.array([not (w := key.removeprefix(" ")) or w[0].isspace() or w[-1].isspace() for key in new])
        alone = loose | np.array([" " in key for key in new])
        apart, rest = np.flatnonzero(alone).tolist(), np.flatnonzero(~alone).tolist()
        pieces = [key[1:] if key[:1] == " " else " " + key for key in (new[i] for i in apart)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = [np.array([len(ids) for ids in found], np.int64)]
        # The others are encoded many at a time; a word begins where a token begins with a space.
        for start in range(0, len(rest), 200):
            text = " " + " ".join([new[i] for i in rest[start : start + 200]])
            found.append(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
            counts.append(np.diff(np.flatnonzero(self.opens[found[-1]]), append=len(found[-1])))
        count = np.concatenate(counts)
        first, order = len(self.ids) + np.cumsum(count) - count, np.argsort(apart + rest)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.first, self.count = np.concatenate([self.first, first[order]]), np.concatenate([self.count, count[order]])
        self.loose = np.concatenate([self.loose, loose])

    def _number(self, words: list[list[str | None]]) -> list[np.ndarray]:
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        self._learn()
        return np.split(numbers, np.cumsum([len(ws) for ws in words])[:-1])

    def _pieces(self, text: str) -> list[str | None]:
        """Keys of a text's pieces: a word stands for itself with a space before it."""
        pieces = GAP.split(text) if self.by_word else [text]
        return [*(p[1:] if p[:1] == " " and p[1:2].strip() else " " + p for p in pieces if p), None]

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if len(self.numbers) > MOST_WORDS or self.numbers.characters > MOST_CHARACTERS:
            self._forget()
        texts = [t or "" for t in texts]
        if self.by_word:
            numbers = self._number([[" " + (ws := t.split(" "))[0], *ws[1:], None] for t in texts])
            # White space beside a space: only single spaces between other characters split such a text.
            again = [i for i, own in enumerate(numbers) if self.loose[own].any()]
        else:
            numbers, again = [None] * len(texts), list(range(len(texts)))
        if again:
            for i, own in zip(again, self._number([self._pieces(texts[i]) for i in again])):
                numbers[i] = own
        flat = np.concatenate(numbers)
        n = self.count[flat]
        before = np.cumsum(n) - n
        ids = self.ids[np.repeat(self.first[flat] - before, n) + np.arange(int(n.sum()))]
        last = np.cumsum([len(own) for own in numbers]) - 1
        return ids, np.diff((before + n)[last], prepend=0)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str, end: int) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(tokenizer_json, end)
