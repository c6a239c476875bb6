"""Token ids of whole texts by a tokenizer file, word by word.

Tokenizers that split a text before they merge never merge across the start of a white-space run.
A text can therefore be cut before each such run and its pieces encoded one by one. Corpora repeat
most of their words, so a worker keeps the ids of the pieces that it has met and hands the
tokenizer new ones only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np

#: What a tokenizer's patterns count as white space.
_SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: White space and a word of Latin script. Such pieces stay apart when they follow each other, and the
#: tokenizer tells their places right; it may not once it has composed characters or changed their number.
_JOINABLE = re.compile(r"[\t-\r ]+[!-~\u00a1-\u012f\u0131-\u024f]+")
#: Pieces that a worker remembers; beyond them it starts afresh.
REMEMBERED_PIECES = 600_000
#: New pieces that the tokenizer gets as one text, since each text costs it far more than a piece.
PIECES_AT_ONCE = 100


class _Numbers(dict):
    """Numbers pieces in the order of their first appearance."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class WordwiseTokenizer:
    """Encodes texts as `tokenizers.Tokenizer.encode(text, add_special_tokens=False)` does."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)

    def _learn(self) -> None:
        """Encode the pieces that were numbered since the last call."""
        new = list(islice(self._numbers, len(self._lengths), None))
        if not new:
            return
        joint = np.fromiter((m is not None for m in map(_JOINABLE.fullmatch, new)), bool, len(new))
        together, alone = np.flatnonzero(joint), np.flatnonzero(~joint)
        groups = [together[i : i + PIECES_AT_ONCE] for i in range(0, len(together), PIECES_AT_ONCE)]
        groups += [alone[i : i + 1] for i in range(len(alone))]
        lengths = np.zeros(len(new), np.int64)
        found = []
        texts = ["".join([new[i] for i in group]) for group in groups]
        for group, encoding in zip(groups, self._tokenizer.encode_batch(texts, add_special_tokens=False)):
            found.append(np.array(encoding.ids, np.uint32))
            if len(group) == 1:
                lengths[group] = len(found[-1])
            else:
                ends = np.cumsum([len(new[i]) for i in group])
                places = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(found[-1]))
                lengths[group] = np.bincount(np.searchsorted(ends, places, "right"), minlength=len(group))
        order = np.concatenate((together, alone))
        before = np.empty(len(new), np.int64)
        before[order] = np.cumsum(lengths[order]) - lengths[order]
        self._ids = np.concatenate((self._ids, *found))
        self._starts = np.concatenate((self._starts, len(self._ids) - lengths.sum() + before))
        self._lengths = np.concatenate((self._lengths, lengths))

    def _pieces(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        if len(self._numbers) > REMEMBERED_PIECES:
            self._forget()
        number = self._numbers.__getitem__
        cut = [_PIECES.findall(t) if t else [] for t in texts]
        numbers = [np.fromiter(map(number, pieces), np.int64, len(pieces)) for pieces in cut]
        self._learn()
        return numbers

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; none for null and empty texts."""
        found = []
        for pieces in self._pieces(texts):
            starts, lengths = self._starts[pieces], self._lengths[pieces]
            before = np.cumsum(lengths) - lengths
            found.append(self._ids[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))])
        return found

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """Number of ids of each text."""
        numbers = self._pieces(texts)
        return np.array([self._lengths[pieces].sum() for pieces in numbers], np.int64)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordwiseTokenizer:
    """The worker's own tokenizer for a file, with what it remembers from earlier tasks."""
    return WordwiseTokenizer(path)


def default_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
