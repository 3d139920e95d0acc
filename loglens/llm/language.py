"""Languages of documents, also of mixed ones.

The model is learned from documents of known language: letter trigrams, hashed
to a fixed number of buckets, and the scripts that each language is written in.
In a text, a word's script narrows the languages it may belong to, its trigrams
give each of them a score, and a Viterbi search labels the words so that the
scores are high and changes of language, which cost ``switch``, are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: First code point of each stretch of characters and its script; 0 stands for no letters.
SCRIPTS = [(0, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xC0, 1), (0x250, 9), (0x370, 2), (0x400, 3),
           (0x530, 9), (0x590, 4), (0x600, 5), (0x780, 9), (0x900, 6), (0x980, 9), (0xE00, 7), (0xE80, 9),
           (0x1100, 8), (0x1200, 9), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x2E80, 10), (0x3040, 11), (0x3100, 10),
           (0xA000, 9), (0xAC00, 8), (0xD800, 9), (0xF900, 10), (0xFB00, 9), (0x20000, 10)]
_STARTS = np.array([s for s, _ in SCRIPTS], np.uint32)
_SCRIPT = np.array([s for _, s in SCRIPTS], np.uint8)
N_SCRIPTS = int(_SCRIPT.max()) + 1
#: Characters handled at a time, and words to a search: both bound memory for texts of any length.
_CHARS, _STRETCH = 1 << 21, 2048


@dataclass
class Words:
    """The words of a stretch of text, with a bucket for each character's trigram."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, text: str) -> Words:
        lowered = text.lower()
        if len(lowered) != len(text):  # a few letters become two, which would shift all places
            lowered = "".join(c.lower()[0] for c in text)
        chars = np.frombuffer(f" {lowered} ".encode("utf-32-le", "replace"), np.uint32)
        blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
        edge = np.flatnonzero(np.diff(blank))
        starts, ends = edge[::2] + 1, edge[1::2] + 1
        chars = np.where(blank, 32, chars)
        script = _SCRIPT[np.searchsorted(_STARTS, chars, side="right") - 1]
        # A trigram belongs to its middle character, so that words keep their first and last letters' marks.
        mixed = np.zeros(len(chars), np.uint32)
        mixed[1:-1] = (chars[:-2] * np.uint32(0x9E3779B1)) ^ (chars[1:-1] * np.uint32(0x85EBCA6B)) ^ (
            chars[2:] * np.uint32(0xC2B2AE35))
        mixed ^= mixed >> np.uint32(15)
        buckets = np.where(script > 0, mixed % np.uint32(BUCKETS), BUCKETS)
        if not len(starts):
            return cls(starts, ends, starts.astype(np.uint8), starts, buckets)
        letters = np.concatenate(([0], np.cumsum(script > 0)))
        return cls(starts, ends, np.maximum.reduceat(script, starts), letters[ends] - letters[starts], buckets)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log-probability of each bucket by language; the last bucket, of no letter, tells nothing.
    scores: np.ndarray
    #: Whether a language is written in a script.
    written_in: np.ndarray
    switch: float = 12.0

    def emissions(self, words: Words) -> np.ndarray:
        """Score of each word (row) in each language; languages not written in its script are ruled out."""
        out = np.empty((len(words.starts), len(self.languages)), np.float32)
        for i, of_language in enumerate(self.scores):
            sums = np.concatenate(([0.0], np.cumsum(of_language[words.buckets], dtype=np.float64)))
            out[:, i] = sums[words.ends] - sums[words.starts]
        return np.where(self.written_in[words.scripts], out, out - 1e6)

    def label(self, texts: list[str]) -> list[tuple[np.ndarray, Words]]:
        """For each text, the language of each word."""
        read = [Words.of(t) for t in texts]
        scores = [self.emissions(w) for w in read]
        pieces = [(i, a) for i, s in enumerate(scores) for a in range(0, len(s), _STRETCH)]
        pieces.sort(key=lambda p: p[1] - len(scores[p[0]]) if len(scores[p[0]]) - p[1] < _STRETCH else -_STRETCH)
        labels = [np.zeros(len(s), np.int16) for s in scores]
        if pieces:
            found = self._search([scores[i][a:a + _STRETCH] for i, a in pieces])
            for (i, a), path in zip(pieces, found):
                labels[i][a:a + len(path)] = path
        return list(zip(labels, read))

    def _search(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi over all stretches at once, longest first, one word of each at a step."""
        lengths = np.array([len(s) for s in stretches])
        first = np.cumsum(lengths) - lengths
        score = np.concatenate(stretches)
        came_from = np.zeros(score.shape, np.int16)
        own = np.arange(score.shape[1], dtype=np.int16)
        alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        for step in range(1, lengths[0]):
            at = first[:alive[step]] + step
            before = score[at - 1]
            top = before.argmax(axis=1)
            changed = before[np.arange(len(at)), top][:, None] - self.switch
            came_from[at] = np.where(before >= changed, own, top[:, None])
            score[at] += np.maximum(before, changed)
        path = np.zeros(len(score), np.int16)
        path[first + lengths - 1] = score[first + lengths - 1].argmax(axis=1)
        for step in range(lengths[0] - 1, 0, -1):
            at = first[:alive[step]] + step
            path[at - 1] = came_from[at, path[at]]
        return [path[a:a + n] for a, n in zip(first, lengths)]


def _in_parts(text: str) -> Iterator[str]:
    """Stretches of a long text, cut after a blank where there is one."""
    start = 0
    while start < len(text):
        end = start + _CHARS
        if end < len(text):
            end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
            end = end if end > start else start + _CHARS
        yield text[start:end]
        start = end


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """A model of all documents with a language and a text; None if there are none.

    Each task counts its documents, so the driver gets no more than a count for
    each language and bucket.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trigrams, scripts = {}, {}
        for batch in batches:
            for body, name in zip(batch["text"], batch["lang"]):
                for part in _in_parts(body):
                    words = Words.of(part)
                    if name not in trigrams:
                        trigrams[name], scripts[name] = np.zeros(BUCKETS + 1, np.int64), np.zeros(N_SCRIPTS, np.int64)
                    np.add.at(trigrams[name], words.buckets, 1)
                    scripts[name] += np.bincount(words.scripts, minlength=N_SCRIPTS)
        for name, counts in trigrams.items():
            both = np.concatenate((counts[:BUCKETS], scripts[name]))
            used = np.flatnonzero(both)
            yield pd.DataFrame({"lang": name, "slot": used, "n": both[used]})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counted = known.mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + N_SCRIPTS))
    counts[np.searchsorted(languages, rows["lang"]), rows["slot"]] = rows["n"]
    trigrams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    scores = np.log(trigrams / trigrams.sum(axis=1, keepdims=True))
    scores = np.hstack((scores - scores.mean(axis=0), np.zeros((len(languages), 1)))).astype(np.float32)
    written_in = (scripts > 0.01 * scripts[:, 1:].sum(axis=1, keepdims=True)).T
    written_in[0] = True
    written_in[~written_in.any(axis=1)] = True
    return LanguageModel(languages, scores, written_in)


def label_languages(docs: DataFrame, model: LanguageModel | None, id_columns: list[str], text: str = "text") -> DataFrame:
    """``id_columns``, ``lang_pred``, ``score`` and ``spans`` for every row.

    ``lang_pred`` has the most letters of the text, ``score`` is its share of
    them. ``spans`` lists (start, end, lang) in code points. Null texts and texts
    without a letter, and all texts without a model, are ``und`` with score 0.
    """
    spans_type = "array<struct<start:long,end:long,lang:string>>"

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = [t or "" for t in batch["_text"]]
            parts = [(i, p) for i, t in enumerate(bodies) if model and any(map(str.isalpha, t)) for p in _in_parts(t)]
            letters = np.zeros((len(bodies), len(model.languages) if model else 1))
            spans, offset = [[] for _ in bodies], [0] * len(bodies)
            group, size = [], 0
            for k, (i, part) in enumerate(parts):
                group.append((i, part))
                size += len(part)
                if size < _CHARS and k + 1 < len(parts):
                    continue
                for (doc, body), (path, words) in zip(group, model.label([p for _, p in group])):
                    if len(path):
                        letters[doc] += np.bincount(path, words.letters, letters.shape[1])
                        change = np.flatnonzero(np.diff(path)) + 1
                        for a, b in zip([0, *change], [*change, len(path)]):
                            name, end = model.languages[path[a]], offset[doc] + int(words.ends[b - 1]) - 1
                            if spans[doc] and spans[doc][-1]["lang"] == name:
                                spans[doc][-1]["end"] = end
                            else:
                                spans[doc].append({"start": offset[doc] + int(words.starts[a]) - 1, "end": end,
                                                   "lang": name})
                    offset[doc] += len(body)
                group, size = [], 0
            labelled = {i for i, _ in parts}
            top = letters.argmax(axis=1)
            share = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
            out = batch.drop(columns="_text")
            out["lang_pred"] = [model.languages[t] if i in labelled else "und" for i, t in enumerate(top)]
            yield out.assign(score=share, spans=spans)

    chosen = docs.select(*id_columns, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInPandas(label, f"{schema}, lang_pred string, score double, spans {spans_type}")
