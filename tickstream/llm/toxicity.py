"""Toxicity by a weighted lexicon, found in one pass over each text with an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters and digits in words do not hide an entry. The
lexicon is learned from labelled documents: whole words and beginnings of words that toxic documents
use far more often. Exception phrases take back the matches inside them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l",
    "​": "", "‌": "", "‍": "", "­": "",
}
"""Characters shown alike and the letters they stand for; invisible ones vanish."""
SAMPLE = 20_000
"""Most labelled documents that a lexicon is learned from."""
BEGINNINGS = range(4, 8)
"""Lengths of the beginnings of words that may become entries."""
LEAST_WEIGHT = 2.5
LEAST_EVIDENCE = 15.0
LEAST_CLEAN_USES = 5
"""Clean documents that must hold a phrase, and no toxic one, before it is an exception."""
THRESHOLD = 0.7

INNER = re.compile(r"(?<=[^\W\d_])[0-9@$!|]+(?=[^\W\d_])")
WORD = re.compile(r"[^\W\d_]+")
SIGNS = re.compile(r"[013457@$!|]+")
BEFORE, AFTER = re.compile(r"[^\W\d_]{1,30} \Z"), re.compile(r" [^\W\d_]{1,30}(?![^\W\d_])")
_LETTERS = {ord(k): v for k, v in LOOKALIKES.items() if not INNER.fullmatch(f"a{k}a", 1, 2) and k not in "013457@$!|"}
_DIGITS = {ord(k): v for k, v in LOOKALIKES.items() if k in "013457@$!|"}


def fold(text: str | None) -> str:
    """Lower case, look-alikes as Latin letters, and digits between letters as the letters they mimic."""
    text = (text or "").lower()
    if not text.isascii():
        text = text.translate(_LETTERS)
    return INNER.sub(lambda found: found[0].translate(_DIGITS), text)


@dataclass
class Lexicon:
    """``entries``: weight by text, where a final ``*`` stands for any end of the word."""

    entries: dict[str, float]
    exceptions: tuple[str, ...] = ()
    scale: tuple[float, float, float] = (-4.0, 2.0, 0.5)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def _built(self):
        import ahocorasick

        if self._automaton is None:
            automaton = ahocorasick.Automaton()
            for entry, weight in self.entries.items():
                text = entry.rstrip("*")
                known = automaton.get(text, (len(text), 0.0, 0.0))
                automaton.add_word(text, (len(text), weight, known[2]) if entry == text else (len(text), known[1], weight))
            for phrase in map(fold, self.exceptions):
                automaton.add_word(phrase, (len(phrase), -1.0, 0.0))
            automaton.make_automaton()
            self._automaton = automaton
        return self._automaton

    def _weight(self, word: str) -> float:
        return max(self.entries.get(word, 0.0), *(self.entries.get(word[:n] + "*", 0.0) for n in range(1, len(word) + 1)))

    def _at_edges(self, folded: str, hits: dict[int, float]) -> Iterator[tuple[int, float]]:
        """Start and weight of the words that are entries once digits or signs before or after them are letters.

        Such signs may as well be punctuation, so words that match without them are left as they are.
        """
        longest = max(map(len, self.entries))
        done = 0
        for signs in SIGNS.finditer(folded):
            start = signs.start()
            while start > done and folded[start - 1].isalpha():
                start -= 1
            if start == signs.start():
                start = signs.end()
            word = WORD.match(folded, start)
            if start < done or not word:
                continue
            done = word.end()
            if start in hits:
                continue
            core = word[0][: longest + 1]  # no entry reaches further
            before = signs[0][-longest:].translate(_DIGITS) if start == signs.end() else ""
            after = SIGNS.match(folded, done)
            after = after[0][:longest].translate(_DIGITS) if after and len(core) <= longest else ""
            found = [(self._weight(before[len(before) - i :] + core + after[:j]), i) for i in range(len(before) + 1) for j in range(len(after) + 1)]
            weight, lead = max(found)
            if weight:
                yield start - lead, weight

    def hits(self, folded: str) -> dict[int, float]:
        """Where words match and their weight: each counts once, with its heaviest entry, but not inside an exception phrase."""
        if not self.entries or not folded:
            return {}
        hits: dict[int, float] = {}
        spared = []
        for last, (size, whole, start) in self._built().iter(folded):
            first = last - size + 1
            if first and folded[first - 1].isalpha():
                continue
            ends = last + 1 == len(folded) or not folded[last + 1].isalpha()
            if whole < 0:
                if ends:
                    spared.append((first, last))
            elif weight := max(whole if ends else 0.0, start):
                hits[first] = max(weight, hits.get(first, 0.0))
        for at, weight in self._at_edges(folded, hits):
            hits[at] = max(weight, hits.get(at, 0.0))
        inside = {at for a, b in spared for at in range(a, b + 1)}
        return {at: weight for at, weight in hits.items() if at not in inside}

    def phrases(self, text: str | None) -> set[str]:
        """Each matched word with the word before it and with the one after it."""
        folded, found = fold(text), set()
        for at in self.hits(folded):
            word = WORD.match(folded, at)
            if word and len(word[0]) <= 30:
                before, after = BEFORE.search(folded[max(0, at - 31) : at]), AFTER.match(folded, word.end())
                found |= {before[0] + word[0]} if before else set()
                found |= {word[0] + after[0]} if after else set()
        return found

    def measure(self, text: str | None) -> tuple[float, float]:
        """Summed weight of the words matched, and the same by a thousand characters."""
        folded = fold(text)
        total = sum(self.hits(folded).values())
        return total, 1000 * total / (len(folded) + 100)

    def score(self, text: str | None) -> float:
        """From 0 to 1, rising with the matched weight and its density."""
        total, density = self.measure(text)
        base, by_density, by_total = self.scale
        return float(1 / (1 + np.exp(-(base + by_density * np.log1p(density) + by_total * np.log1p(total)))))


def _candidates(text: str | None) -> set[str]:
    words = set(WORD.findall(fold(text)))
    return {word for word in words if 3 <= len(word) <= 30} | {word[:n] + "*" for word in words for n in BEGINNINGS if len(word) >= n}


def _calibrated(measures: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on both measures, by Newton steps with a small penalty."""
    x = np.column_stack([np.ones(len(toxic)), np.log1p(measures[:, 1]), np.log1p(measures[:, 0])])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        beta += np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * beta)
    return tuple(beta.tolist())


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from at most ``sample`` labelled documents, drawn by a hash of their id.

    ``labels`` holds ``doc_id, toxic`` (0 or 1); nulls are left out. An entry's weight is the log of how
    much more often toxic documents use it, and it needs evidence that chance does not give. Without
    labels of both kinds the lexicon is empty.
    """
    chosen = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64(F.lit(11), "doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id").select("text", "toxic").checkpoint()
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, exceptions)

    def used(terms) -> DataFrame:
        """In how many toxic and clean documents each of the terms that ``terms`` finds in a text occurs."""

        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                toxic, clean = Counter(), Counter()
                for text, label in zip(frame["text"], frame["toxic"]):
                    (toxic if label else clean).update(terms(text))
                yield pd.DataFrame([(entry, n, clean[entry]) for entry, n in toxic.items()] + [(e, 0, n) for e, n in clean.items() if e not in toxic], columns=["entry", "toxic", "clean"])

        return texts.mapInPandas(count, "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    bad, good = F.col("toxic"), F.col("clean")
    share = sizes[1] / (sizes[0] + sizes[1])
    weight = F.log((bad + 0.5) / (sizes[1] + 1)) - F.log((good + 0.5) / (sizes[0] + 1))
    part = bad / (bad + good)
    evidence = bad * F.log(part / share) + F.when(good > 0, good * F.log((1 - part) / (1 - share))).otherwise(0.0)
    found = used(_candidates).where(bad > 0).select("entry", weight.alias("weight"), evidence.alias("evidence")).where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
    entries = {row["entry"]: row["weight"] for row in found.select("entry", "weight").collect()}
    lexicon = Lexicon(_shortest(entries), exceptions)
    harmless = used(lexicon.phrases).where((bad == 0) & (good >= LEAST_CLEAN_USES)).select("entry").collect()
    exceptions = (*exceptions, *sorted(row["entry"] for row in harmless))
    lexicon = Lexicon(lexicon.entries, exceptions)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(*lexicon.measure(text), label) for text, label in zip(frame["text"], frame["toxic"])], columns=["total", "density", "toxic"])

    rows = texts.mapInPandas(measure, "total double, density double, toxic int").toPandas()
    return Lexicon(lexicon.entries, exceptions, _calibrated(rows[["total", "density"]].to_numpy(), rows["toxic"].to_numpy()))


def _shortest(entries: dict[str, float]) -> dict[str, float]:
    """Without entries that a shorter beginning of the word covers with as much weight."""
    def covered(entry: str, weight: float) -> bool:
        text = entry.rstrip("*")
        return any(entries.get(text[:n] + "*", 0.0) >= weight - 0.5 for n in BEGINNINGS if text[:n] + "*" != entry and n <= len(text))

    return {entry: weight for entry, weight in entries.items() if not covered(entry, weight)}


def score(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` of every row of ``docs`` (``doc_id, text``), by its whole text alone.

    A null or empty text has no matches and gets the lowest score. Repeated rows get equal scores.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": [lexicon.score(text) for text in frame["text"]]})

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
