"""Fast exact encoding of many texts with a tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Distinct chunks and runs remembered in a process before the memory starts afresh; they take about 100 MB.
REMEMBERED = 1 << 19
#: Marks a text's first chunk, which has no space before it.
_FIRST = "\uffff"
_WIDE_GAP = re.compile(r" (?=\s|$)")
_BEFORE_WORD = re.compile(r"(?= \S)")
#: Runs that pre-tokenization always keeps apart: letters with the space before them, ASCII punctuation without the
#: apostrophe, single line ends.
_RUNS = re.compile(r" ?[^\W\d_]+|[!-&(-/:-@\[-`{-~]+|\n(?!\n)")


class _Places(dict):
    """Numbers keys in the order in which they first appear."""

    def __missing__(self, key: str) -> int:
        place = self[key] = len(self)
        return place


class _Symbols(dict):
    """Maps characters to the symbols that stand for their bytes in the vocabulary."""

    def __init__(self, split):
        self.split = split

    def __missing__(self, code: int) -> str:
        symbols = self[code] = "".join(part for part, _ in self.split(chr(code)))
        return symbols


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, but each distinct chunk only once.

    A chunk begins at a space before a visible character.  Pre-tokenization
    of the supported byte-pair tokenizers never joins text over such a
    point, so the ids of a text are those of its chunks in order.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(tokenizer_json)
        # The tokenizer's own steps; a whole encoding also tracks offsets and masks, which cost more than the ids.
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.symbols = _Symbols(self.split)
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        self.runs: dict[str, bytes | None] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.bounds = np.zeros(1 << 16, np.int64)
        self.uses = np.zeros(0, np.int64)
        self.known = 0

    def _forget_rare(self) -> None:
        """Make room: keep the chunks that were used again, unless they alone take too much of it."""
        again = self.uses > 1
        chunks = [chunk for chunk, keep in zip(self.places, again.tolist()) if keep]
        lengths = np.diff(self.bounds[:self.known + 1])
        ids = self.ids[:self.bounds[self.known]][np.repeat(again, lengths)]
        self._forget()
        if len(chunks) < REMEMBERED // 2:
            self.places.update(zip(chunks, range(len(chunks))))
            self.ids, self.bounds = ids, np.append(0, np.cumsum(lengths[again]))
            self.uses, self.known = np.ones(len(chunks), np.int64), len(chunks)

    def _learn_runs(self, runs: Iterable[str]) -> None:
        """The ids of runs as 32-bit numbers, or None for a run that may join what follows it."""
        new = [run for run in dict.fromkeys(runs) if run not in self.runs]
        # No run has a digit, so that all can be normalized at once and taken apart again.
        for run, word in zip(new, self.normalize("0".join(new)).split("0")):
            if word.lstrip(" ").isalpha():
                # Letters alone are one part, so the costly splitting can be left out.
                self.runs[run] = array("i", [token.id for token in self.merge(word.translate(self.symbols))]).tobytes()
            else:
                self.runs[run] = None if run[-1].isalnum() else self._split_ids(run)

    def _ids(self, chunk: str) -> bytes:
        """The ids of a chunk whose runs are known; bytes, unlike lists, cost the garbage collector nothing.

        Invented and rare words end in all kinds of punctuation, so runs are remembered too.
        """
        runs = _RUNS.findall(chunk)
        if len("".join(runs)) == len(chunk):
            try:
                return b"".join(map(self.runs.__getitem__, runs))
            except TypeError:  # a run that may join what follows it
                pass
        return self._split_ids(chunk)

    def _split_ids(self, text: str) -> bytes:
        parts = self.split(self.normalize(text))
        return array("i", [token.id for part, _ in parts for token in self.merge(part)]).tobytes()

    def _learn(self) -> None:
        new = self._latest(len(self.places) - self.known)
        chunks = [k[1:] if k.startswith(_FIRST) else " " + k for k in new]
        self._learn_runs(_RUNS.findall("0".join(chunks)))
        # Most chunks are a single run, whose ids are known by now.
        found = [self.runs.get(c) or self._ids(c) for c in chunks]
        ends = np.cumsum([len(i) // 4 for i in found]) + self.bounds[self.known]
        while len(self.bounds) < len(self.places) + 1:
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + 1024, np.int32)])
        self.ids[self.bounds[self.known]:ends[-1]] = np.frombuffer(b"".join(found), np.int32)
        self.bounds[self.known + 1:len(self.places) + 1] = ends
        self.known = len(self.places)

    def _latest(self, n: int) -> list[str]:
        backwards = reversed(self.places)
        return [next(backwards) for _ in range(n)][::-1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        if len(self.places) + len(self.runs) > REMEMBERED:
            self._forget_rare()
        chunks: list[str] = []
        counts = []
        for text in texts:
            if _FIRST in text:
                parts = [text]
            elif _WIDE_GAP.search(text):
                parts = _BEFORE_WORD.split(text)
                parts[1:] = [p[1:] for p in parts[1:]]
            else:
                parts = text.split(" ")
            parts[0] = _FIRST + parts[0]
            chunks += parts
            counts.append(len(parts))
        if not chunks:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        places = np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks))
        if len(self.places) > self.known:
            self._learn()
        uses = np.bincount(places, minlength=self.known)
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        starts = self.bounds[places]
        lengths = self.bounds[places + 1] - starts
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
        totals = np.concatenate([[0], ends])[np.cumsum([0, *counts])]
        return ids, np.diff(totals)


_encoders: dict[int, TextEncoder] = {}


def encoder_of(tokenizer_json: str) -> TextEncoder:
    """The process's encoder of this tokenizer; it lasts over tasks, so what it remembers helps later ones."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def encoded_texts(column: pa.Array, tokenizer_json: str, end_id: int, rows: int = 256) -> Iterator[np.ndarray]:
    """The ids of each text followed by ``end_id``; a null text is empty."""
    encoder = encoder_of(tokenizer_json)
    for low in range(0, len(column), rows):
        ids, counts = encoder.encode([t or "" for t in column.slice(low, rows).to_pylist()])
        for part in np.split(ids, np.cumsum(counts)[:-1]):
            yield np.append(part, np.int32(end_id))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read by the driver and sent to tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
