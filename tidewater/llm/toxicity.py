"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: letters that only look Latin and digits used as letters
become the letters they stand for.  Lexicon terms are word beginnings or short
whole words with a weight; in scripts without spaces they may stand anywhere.
Exception phrases overrule the terms they cover, but only as whole words.  The
summed weight is normalised by text length and turned into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import add_columns
from tidewater.llm.sampling import SAMPLE_PARTITIONS, bounded_sample

# Cyrillic, Greek, Armenian and other letters drawn like Latin ones.
HOMOGLYPHS = dict(zip("авгсԁеһіјӏкмнорԛѕтуѵԝхαβεηικνορτυχωγօսհոցıɡɑ", "abrcdehijlkmhopqstyvwxabenikvoptuxwyouhngiga"))
# Digits and signs used in place of letters.
SUBSTITUTES = dict(zip("01345789@$€", "oieastbgase"))
# The digit 1 stands for i or l, so the two are one letter after folding.
FOLD = str.maketrans(HOMOGLYPHS | SUBSTITUTES | {"l": "i", "ӏ": "i"})

WORD = re.compile(r"[^\W\d_]+")
# Shorter words are terms only as a whole.
SHORTEST_TERM, LONGEST_TERM = 4, 12
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
UNSPACED_TERM = 2, 6
# A term must be this much likelier in toxic texts than in others, and the odds
# that its texts are toxic by chance at most exp(-LEAST_EVIDENCE), so that
# none of a million words is likely to pass by chance.
LEAST_RATIO = 20
LEAST_EVIDENCE = 14
# Texts count as having a word for every so many characters, in any script.
WORD_LENGTH = 6
# A longer term replaces its beginning if it keeps this share of the toxic texts.
SAME_FAMILY = 0.9


def fold(text: str | None) -> str:
    """``text`` in lower case with look-alike letters and digits replaced; null is empty.

    Wide, circled and mathematical forms of letters become the letters themselves.
    """
    return unicodedata.normalize("NFKC", text or "").lower().translate(FOLD)


@dataclass
class Lexicon:
    """Term weights, exception phrases and the curve from normalised weight to probability.

    Terms are folded; exceptions need not be.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0

    def matcher(self) -> Callable[[str | None], float]:
        """A function from a text to its weight per square root of its words."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        excuses = set(map(fold, self.exceptions)) - {""}
        # One spelling can be a term, as a word's beginning, and an exception, as a whole word.
        for phrase in excuses | self.weights.keys():
            automaton.add_word(phrase, (len(phrase), self.weights.get(phrase), phrase in excuses))
        if len(automaton):
            automaton.make_automaton()

        def weigh(text: str | None) -> float:
            folded = fold(text)
            if not folded or not len(automaton):
                return 0.0
            hits, excused = [], []
            for end, (size, weight, excuse) in automaton.iter(folded):
                start = end + 1 - size
                spaced = not UNSPACED.match(folded, start)
                if spaced and start and folded[start - 1].isalpha():
                    continue
                whole = not (spaced and folded[end + 1 : end + 2].isalpha())
                if excuse and whole:
                    excused.append((start, end))
                if weight is not None and (whole or size >= SHORTEST_TERM):
                    hits.append((start, end, weight))
            total = sum(weight for _, _, weight in _not_covered(hits, excused))
            return total / math.sqrt(1 + len(folded) / WORD_LENGTH) if total else 0.0

        return weigh

    def probability(self, weight: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * weight + self.offset))))


def _not_covered(hits: list[tuple], spans: list[tuple]) -> Iterator[tuple]:
    """Those of ``hits`` that lie within none of ``spans``; both start with (start, end)."""
    spans, i, reach = sorted(spans), 0, -1
    for hit in sorted(hits):
        while i < len(spans) and spans[i][0] <= hit[0]:
            reach, i = max(reach, spans[i][1]), i + 1
        if hit[1] > reach:
            yield hit


def fit_lexicon(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    id_col: str = "doc_id",
    sample_texts: int = 20_000,
    exceptions: Iterable[str] = (),
) -> Lexicon:
    """Learns a lexicon from at most ``sample_texts`` distinct labelled texts.

    Spark counts in how many toxic and other texts each possible term occurs;
    those that mark toxic texts by more than chance reach the driver.  Words that begin like a term
    but occur only in texts that are not toxic become exceptions, beside those
    given.  Rows without label or text are left out; without any toxic text
    the lexicon is empty and every score is low.
    """
    rows = labelled.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), (F.col(label_col) == 1).alias("toxic")
    )
    sample = bounded_sample(rows, "id", sample_texts).dropDuplicates(["text"]).repartition(SAMPLE_PARTITIONS).persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        if not sizes.get(True):
            return Lexicon({}, slope=1.0, offset=-3.0)
        scale = (sizes.get(False, 0) + 1) / (sizes[True] + 1)
        share = (sizes[True] + 1) / (sizes[True] + sizes.get(False, 0) + 2)
        counted = _texts_with(sample).filter(F.col("toxic") * scale >= LEAST_RATIO * F.col("other"))
        marking = counted.filter(_evidence(F.col("toxic"), F.col("other"), share) >= LEAST_EVIDENCE).collect()
        toxic, other = ({r["term"]: r[c] for r in marking} for c in ("toxic", "other"))
        weights = {t: math.log((n + 0.5) * scale / (other[t] + 0.5)) for t, n in toxic.items()}
        lexicon = Lexicon(_families(toxic, weights), list(exceptions))
        lexicon.exceptions += _innocent_words(sample, lexicon)
        _calibrate(sample, lexicon)
        return lexicon
    finally:
        sample.unpersist()


def _evidence(toxic: Column, other: Column, share: float) -> Column:
    """Chernoff's bound, as a negative logarithm, on the odds of so many toxic texts if ``share`` of all are."""
    n = toxic + other
    rest = F.when(other > 0, other * F.log(other / (n * (1 - share)))).otherwise(0.0)
    return F.when(toxic > 0, toxic * F.log(toxic / (n * share)) + rest).otherwise(0.0)


def _possible_terms(text: str) -> set[str]:
    folded = fold(text)
    words = set(WORD.findall(folded))
    found = {w[:n] for w in words for n in range(min(len(w), SHORTEST_TERM), min(len(w), LONGEST_TERM) + 1) if not UNSPACED.match(w)}
    least, most = UNSPACED_TERM
    for run in set(UNSPACED.findall(folded)):
        found.update(run[i : i + n] for n in range(least, most + 1) for i in range(len(run) - n + 1))
    return found


def _texts_with(sample: DataFrame) -> DataFrame:
    """``(term, toxic, other)``: in how many toxic and other texts each possible term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {True: Counter(), False: Counter()}
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[label].update(_possible_terms(text))
            for label, of in counts.items():
                n, none = pa.array(of.values(), pa.int64()), pa.array([0] * len(of), pa.int64())
                columns = [pa.array(of.keys(), pa.string()), *((n, none) if label else (none, n))]
                yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "other"])

    counted = sample.mapInArrow(count, "term string, toxic long, other long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _families(toxic: dict[str, int], weights: dict[str, float]) -> dict[str, float]:
    """One term for each family of words: the longest beginning that nearly all of them share."""

    def shortest(term: str) -> int:
        return UNSPACED_TERM[0] if UNSPACED.match(term) else SHORTEST_TERM

    longer = {t[:-1] for t, n in toxic.items() if len(t) > shortest(t) and n >= SAME_FAMILY * toxic.get(t[:-1], math.inf)}
    chosen: dict[str, float] = {}
    for term in sorted(toxic, key=lambda t: (-toxic[t], t)):
        if term not in longer and not any(term[:n] in chosen for n in range(shortest(term), len(term))):
            chosen[term] = weights[term]
    return chosen


def _innocent_words(sample: DataFrame, lexicon: Lexicon) -> list[str]:
    """Whole words that begin like a term but were seen only in texts that are not toxic."""
    terms = set(lexicon.weights)

    def find(batches):
        for batch in batches:
            words, toxic = [], []
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                hits = {w for w in set(WORD.findall(fold(text))) if any(w[:n] in terms for n in range(SHORTEST_TERM, len(w) + 1))}
                words += hits
                toxic += [label] * len(hits)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.bool_())], names=["word", "toxic"])

    seen = sample.mapInArrow(find, "word string, toxic boolean").groupBy("word").agg(F.max("toxic").alias("toxic"))
    return [r["word"] for r in seen.filter(~F.col("toxic")).orderBy("word").collect()]


def _calibrate(sample: DataFrame, lexicon: Lexicon, steps: int = 25) -> None:
    """Fits the probability curve by Newton steps on the sample's weights (one number per text)."""
    rows = _with_weights(sample, lexicon).select("toxicity_weight", "toxic").collect()
    x = np.array([[r[0], 1.0] for r in rows])
    y = np.array([r[1] for r in rows], float)
    b = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        b += np.linalg.solve(hessian, x.T @ (y - p) - 0.01 * b)
    lexicon.slope, lexicon.offset = float(b[0]), float(b[1])


def _with_weights(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    def start():
        weigh = lexicon.matcher()
        return lambda texts: {"toxicity_weight": list(map(weigh, texts))}

    return add_columns(docs, text_col, "toxicity_weight double", start)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that the text is toxic.

    Null and empty texts get the lexicon's lowest score.  A column named
    ``toxicity`` is replaced.
    """

    def start():
        weigh, probability = lexicon.matcher(), partial(Lexicon.probability, lexicon)
        return lambda texts: {"toxicity": [probability(weigh(t)) for t in texts]}

    return add_columns(docs, text_col, "toxicity double", start)
