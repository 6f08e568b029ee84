"""Finding licence notices by the Dice coefficient over word bigrams.

Windows slide over the words of the whole text, so a notice is found on a line of its own, inside a
sentence and across lines alike. Dice is twice the shared bigrams over the sum of both bigram counts.
A template is looked for only in texts that hold enough of its bigrams. Window starts are skipped where
the Dice of an earlier start shows that they can't reach the threshold.

Of overlapping matches, the one that shares most stays. A match is named by its first line and its
number of lines.

Rules for odd rows: a null or empty text matches nothing; ties go to the template first in the
alphabet; repeated rows match alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.frames import read
from txnrisk.llm.licence_wordings import full_texts, phrases

MIN_DICE = 0.8
WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower().replace("licence", "license"))


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    words = words_of(text)
    return frozenset(zip(words, words[1:]))


def dice(a: frozenset, b: frozenset) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


class Templates:
    """Texts to look for, one or several per licence. ``phrases`` must occur word for word."""

    def __init__(
        self, texts: dict[str, str | list[str]], least: float = MIN_DICE, phrases: dict[str, list[str]] | None = None
    ):
        self.least = least
        known = [(name, text, least) for name, some in texts.items() for text in ([some] if isinstance(some, str) else some)]
        known += [(name, text, 1.0) for name, some in (phrases or {}).items() for text in some]
        known = sorted({entry for entry in known if bigrams(entry[1])})
        self.names = [name for name, _, _ in known]
        self.bigrams = {(name, text): bigrams(text) for name, text, _ in known}
        self.leasts = np.array([each for _, _, each in known])
        sets = [bigrams(text) for _, text, _ in known]
        self.sizes = np.array([len(s) for s in sets], np.int64)
        spread = (2 - self.leasts) / self.leasts
        #: Fewest shared bigrams that can reach the threshold, and most bigrams in a row of a window.
        self.needed = np.ceil(self.sizes / spread - 1e-9).astype(np.int64)
        self.reach = np.floor([len(words_of(text)) - 1 for _, text, _ in known] * spread + 1e-9).astype(np.int64)
        self.words = {w: i for i, w in enumerate(sorted({w for s in sets for pair in s for w in pair}), 1)}
        codes = [np.array([self._code(*map(self.words.get, pair)) for pair in s], np.int64) for s in sets]
        self.codes = np.unique(np.concatenate([*codes, np.zeros(0, np.int64)]))
        #: Per template the numbers of its bigrams, and per bigram the templates that hold it.
        self.parts = [np.searchsorted(self.codes, c) for c in codes]
        holders = [[] for _ in self.codes]
        for template, part in enumerate(self.parts):
            for number in part:
                holders[number].append(template)
        self.holders = [np.array(h, np.int64) for h in holders]

    def _code(self, left, right):
        return left * (len(self.words) + 1) + right

    def best(self, passage: frozenset) -> tuple[float, str] | None:
        """The closest template to a whole passage, if close enough."""
        scores = [(-dice(passage, b), name) for (name, _), b in self.bigrams.items()]
        score, name = min(scores, default=(0, ""))
        return (-score, name) if -score >= self.least else None

    def _numbers(self, words: list[str]) -> np.ndarray:
        """For each two neighbouring words, the number of their bigram, or -1 if no template holds it."""
        known = np.fromiter((self.words.get(w, 0) for w in words), np.int64, len(words))
        numbers = np.full(max(len(words) - 1, 0), -1)
        both = np.flatnonzero((known[:-1] > 0) & (known[1:] > 0))
        if len(both):
            codes = self._code(known[both], known[both + 1])
            place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            numbers[both] = np.where(self.codes[place] == codes, place, -1)
        return numbers

    def _windows(self, template: int, numbers: np.ndarray, previous: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """Best windows of one template that don't overlap: shared bigrams times Dice, Dice, start, end.

        A start ``k`` further on loses at most ``k`` bigrams of the window's size, which bounds its Dice."""
        size, least, reach = int(self.sizes[template]), self.leasts[template], int(self.reach[template])
        mine = np.zeros(len(self.codes) + 1, bool)
        mine[self.parts[template]] = True
        held = mine[numbers]
        starts = np.flatnonzero(held)
        at, best = 0, None
        while True:
            next_start = np.searchsorted(starts, at)
            at = int(starts[next_start]) if next_start < len(starts) else len(numbers)
            if best and at >= best[3]:
                yield best
                at, best = best[3], None
                continue
            if at >= len(numbers):
                return
            new = previous[at:at + 2 * reach] < at
            shared = np.cumsum(new & held[at:at + 2 * reach])
            scores = 2 * shared / (size + np.cumsum(new))
            end = int(np.argmax(scores[:reach]))
            if scores[end] >= max(least, best[1] + 1e-12 if best else 0):
                best = (float(shared[end] * scores[end]), float(scores[end]), at, at + end + 1)
            aim = best[1] if best else least
            fewest = size + int(self.needed[template])
            at += min(max(ceil(fewest * (1 - scores.max() / aim) - 1e-9), 1), reach)

    def scan(self, text: str) -> list[dict]:
        """Matches as licence, dice, line (from 0) and lines; a bigram of the text belongs to one match."""
        words = words_of(text)
        numbers = self._numbers(words)
        present = np.unique(numbers[numbers >= 0])
        if not len(present):
            return []
        shared = np.bincount(np.concatenate([self.holders[n] for n in present]), minlength=len(self.names))
        likely = np.flatnonzero(shared >= self.needed)
        if not len(likely):
            return []
        last: dict[tuple[str, str], int] = {}
        previous = np.empty(len(numbers), np.int64)
        for i, pair in enumerate(zip(words, words[1:])):
            previous[i] = last.get(pair, -1)
            last[pair] = i
        windows = [(-rank, self.names[t], *rest) for t in likely for rank, *rest in self._windows(t, numbers, previous)]
        taken, chosen = np.zeros(len(numbers), bool), []
        for _, name, score, start, end in sorted(windows):
            if not taken[start:end].any():
                taken[start:end] = True
                chosen.append((start, end, name, score))
        return self._placed(text, sorted(chosen))

    @staticmethod
    def _placed(text: str, chosen: list[tuple[int, int, str, float]]) -> list[dict]:
        """Matches with the lines of their first and last words."""
        if not chosen:
            return []
        text = text.lower()
        offsets = [word.start() for word in WORD.finditer(text)]
        breaks = np.array([i.start() for i in re.finditer("\n", text)], np.int64)
        found = []
        for start, end, name, score in chosen:
            first, last = (int(np.searchsorted(breaks, offsets[i])) for i in (start, end))
            found.append({"licence": name, "dice": score, "line": first, "lines": last - first + 1})
        return found


def common_licences(least: float = MIN_DICE) -> Templates:
    """The full texts and short forms of common licences."""
    return Templates(full_texts(), least, phrases())


def scan_licences(docs: DataFrame, templates: dict[str, str] | None = None, least: float = MIN_DICE) -> DataFrame:
    """(doc_id, licences, matches) of every document: names of the licences found, and each match.

    Without ``templates``, common licences are looked for."""
    known = common_licences(least) if templates is None else Templates(templates, least)
    match = pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("line", pa.int32()), ("lines", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.scan(t.as_py() or "") for t in batch.column(1)]
            names = [sorted({m["licence"] for m in each}) for each in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.list_(pa.string())), pa.array(found, pa.list_(match))],
                ["doc_id", "licences", "matches"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, licences array<string>, "
        "matches array<struct<licence: string, dice: double, line: int, lines: int>>"
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(read(spark, data_dir, "documents"))
