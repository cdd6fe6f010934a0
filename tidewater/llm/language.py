"""Language identification by unigrams over all segmentations of each word.

The pieces are those of a fixed public vocabulary.  Each language has a
probability for every piece.  A forward algorithm sums the probability of all
ways to cut a word into pieces, so no single segmentation has to be right, and
a text's likelihood is the product over its words.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import add_columns
from tidewater.llm.sampling import bounded_sample

WORD = regex.compile(r"\p{L}+")
WORD_START = "▁"
UNKNOWN = "und"
# Longer words are scored letter by letter, each on its own: few exist, and some are whole texts.
LONGEST_WORD = 40
# Probability of a letter that a language has never shown.
UNSEEN = 1e-7
# Words scored together; bounds the memory of their sums.
WORDS_AT_ONCE = 20_000
# Words whose scores a task keeps before it starts afresh.
KEPT_WORDS = 200_000


def vocabulary_pieces(model_path: str) -> set[str]:
    """The letter pieces of a sentencepiece vocabulary, lower case only."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return {p for p in pieces if p == p.lower() and p.lstrip(WORD_START).isalpha()}


def default_vocabulary() -> str:
    """The sentencepiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class LanguageModel:
    """Piece probabilities, one per language in the order of ``languages``.

    The pieces form a tree of letters, so all words of a length walk it at once.
    """

    # Nodes of the tree: its root, the end of strings that begin no piece, and any letter that begins none.
    ROOT, NOTHING, STRANGE_LETTER = range(3)

    def __init__(self, languages: list[str], pieces: dict[str, tuple[float, ...]]):
        self.languages = languages
        self.longest = max(map(len, pieces), default=1)
        # Code points of known letters; one that is not among them has the number len(letters).
        self.letters = np.array(sorted(map(ord, set("".join(pieces)))), np.int64)
        number = {chr(c): i for i, c in enumerate(self.letters)}
        unseen, none = (UNSEEN,) * len(languages), (0.0,) * len(languages)
        rows, edges = [none, none, unseen], {}
        for piece in sorted(pieces, key=len):
            node = self.ROOT
            for letter in piece:
                edge = self._edge(node, number[letter])
                if edge not in edges:
                    edges[edge] = len(rows)
                    rows.append(unseen if node == self.ROOT else none)
                node = edges[edge]
            rows[node] = pieces[piece]
        self.table = np.array(rows)
        # The last edge is larger than any that is looked up.
        self.edges = np.array([*sorted(edges), np.iinfo(np.int64).max])
        self.ends = np.array([*(edges[e] for e in sorted(edges)), self.NOTHING])
        self.tree: dict[int, int] | None = None

    def _edge(self, node, letter):
        return node * (len(self.letters) + 1) + letter

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """Log-probability of each word in each language, summed over all segmentations."""
        logs = np.zeros((len(words), len(self.languages)))
        by_size: dict[int, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            by_size[len(word) + 1].append(i)
        for size, rows in by_size.items():
            for i in range(0, len(rows), WORDS_AT_ONCE):
                some = rows[i : i + WORDS_AT_ONCE]
                numbers = self._numbers([WORD_START + words[r] for r in some], size)
                if size <= LONGEST_WORD:
                    logs[some] = np.log(self._forward(numbers))
                else:
                    logs[some] = [self._long_word(word) for word in numbers.T.tolist()]
        return logs

    def _numbers(self, words: list[str], size: int) -> np.ndarray:
        """The letters of words of equal ``size`` as numbers, one row per position."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        at = np.searchsorted(self.letters, points)
        known = np.append(self.letters, -1)[at] == points
        return np.where(known, at, len(self.letters)).reshape(-1, size).T

    def _forward(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of each word in each language."""
        size, n = numbers.shape
        forward = np.zeros((size + 1, n, len(self.languages)))
        forward[0] = 1.0
        for i in range(size):
            words, node = np.arange(n), np.full(n, self.ROOT)
            for j in range(i, min(size, i + self.longest)):
                edge = self._edge(node, numbers[j, words])
                at = np.searchsorted(self.edges, edge)
                node = np.where(self.edges[at] == edge, self.ends[at], self.STRANGE_LETTER if i == j else self.NOTHING)
                # Only words whose letters may still become a piece go on.
                going = node != self.NOTHING
                words, node = words[going], node[going]
                if not len(words):
                    break
                forward[j + 1, words] += forward[i, words] * self.table[node]
        return forward[size]

    def _long_word(self, letters: list[int]) -> list[float]:
        """Log-probability of one word of any length in each language.

        The sums ahead are divided by the one reached, whose logarithm is kept, so none gets too small.
        """
        follow, table = self._follow(), self.table.tolist()
        logs = []
        for language in range(len(self.languages)):
            ahead, log = [1.0] + [0.0] * self.longest, 0.0
            for i in range(len(letters)):
                reached, node = ahead.pop(0), self.ROOT
                log += math.log(reached)
                ahead = [p / reached for p in ahead] + [0.0]
                for j, letter in enumerate(letters[i : i + self.longest]):
                    node = follow.get(self._edge(node, letter), self.NOTHING if j else self.STRANGE_LETTER)
                    if node == self.NOTHING:
                        break
                    ahead[j] += table[node][language]
            logs.append(log + math.log(ahead[0]))
        return logs

    def _follow(self) -> dict[int, int]:
        if self.tree is None:
            self.tree = dict(zip(self.edges[:-1].tolist(), self.ends.tolist()))
        return self.tree


def _expected_pieces(word: str, probability: dict[str, float], longest: int) -> Iterator[tuple[str, float]]:
    """Each piece of ``word`` with how often it is expected over all segmentations."""
    word, size = WORD_START + word, len(word) + 1
    found = [
        (i, j, p)
        for i in range(size)
        for j in range(i + 1, min(size, i + longest) + 1)
        if (p := probability.get(word[i:j], UNSEEN if j == i + 1 else 0.0))
    ]
    forward, backward = [1.0] + [0.0] * size, [0.0] * size + [1.0]
    for i, j, p in found:
        forward[j] += forward[i] * p
    for i, j, p in reversed(found):
        backward[i] += p * backward[j]
    if forward[size] > 0:
        for i, j, p in found:
            yield word[i:j], forward[i] * p * backward[j] / forward[size]


def fit_languages(
    docs: DataFrame,
    vocabulary_path: str,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    sample_texts: int = 10_000,
    words_per_language: int = 5_000,
    rounds: int = 3,
) -> LanguageModel:
    """Learns piece probabilities from at most ``sample_texts`` labelled texts.

    Spark counts the sample's words; the most frequent ``words_per_language``
    of each language reach the driver, where expectation-maximisation fits the
    pieces.  Rows without text or language are left out.
    """
    rows = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    counted = bounded_sample(rows, "id", sample_texts).mapInArrow(_count_words, "lang string, word string, n long")
    ranked = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    )
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for r in ranked.filter(F.col("_rank") <= words_per_language).collect():
        counts[r["lang"]][r["word"]] = r["n"]
    languages = sorted(counts)
    known = vocabulary_pieces(vocabulary_path)
    fitted = [_fit_pieces(counts[lang], known, rounds) for lang in languages]
    pieces = {p: tuple(f.get(p, UNSEEN) for f in fitted) for p in set().union(*fitted)}
    return LanguageModel(languages, pieces)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            counts[lang].update(WORD.findall(text.lower()))
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "word", "n"])


def _fit_pieces(words: dict[str, int], known: set[str], rounds: int) -> dict[str, float]:
    # A word too long for plain products is no word to learn from.
    words = {w: n for w, n in words.items() if len(w) < LONGEST_WORD}
    longest = max(map(len, known), default=1)
    marked = [WORD_START + w for w in words]
    seen = {w[i:j] for w in marked for i in range(len(w)) for j in range(i + 1, min(len(w), i + longest) + 1)}
    usable = (seen & known) | {p for p in seen if len(p) == 1}
    probability = dict.fromkeys(usable, 1 / len(usable)) if usable else {}
    for _ in range(rounds):
        expected: dict[str, float] = defaultdict(float)
        for word, n in words.items():
            for piece, share in _expected_pieces(word, probability, longest):
                expected[piece] += n * share
        total = sum(expected.values()) + len(usable) * UNSEEN
        probability = {p: max(UNSEEN, expected.get(p, 0.0) / total) for p in usable}
    return probability


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language, and ``lang_score``, its probability.

    Texts that are null or have no letter get the language ``und`` and score 0.
    Columns with the new names are replaced.
    """
    def start():
        judge = _Judge(model)

        def compute(texts: list) -> dict[str, list]:
            judged = judge.languages_of(texts)
            return {"lang_pred": [j[0] for j in judged], "lang_score": [j[1] for j in judged]}

        return compute

    return add_columns(docs, text_col, "lang_pred string, lang_score double", start)


class _Judge:
    """Scores texts with one model, keeping the scores of words seen before."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def languages_of(self, texts: list) -> list[tuple[str, float]]:
        split = [WORD.findall((text or "").lower()) for text in texts]
        if len(self.rows) > KEPT_WORDS:
            self.rows, self.scores = {}, self.scores[:0]
        new = list(set().union(*split) - self.rows.keys())
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        return list(map(self._language_of, split))

    def _language_of(self, words: list[str]) -> tuple[str, float]:
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        total = self.scores[list(map(self.rows.__getitem__, words))].sum(0)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())
