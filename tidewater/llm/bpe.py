"""BPE encoding and decoding with a tokenization automaton.

The automaton reads tokens: a path spells a word, and it accepts exactly the
path that applying the merges in order would give.  It is compiled by one
merge gadget per merge, in merge order.  The gadget for ``a b -> ab`` changes
every state ``p`` with a path ``p -a-> q -b-> r``:

* it adds the arc ``p -ab-> r``;
* it takes the arc ``b`` away from the state that ``a`` leads to.

A token's arcs all lead to one state, which starts as the state its right part
led to when the token was made.  So the compiled automaton is a few tables over
tokens and merges (:class:`Automaton`), and whether a state has an arc is looked
up in them; looked-up arcs are kept as transitions.

Encoding follows the longest arc that continues the word and steps back where
no arc does.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import cache
from itertools import groupby

import numpy as np
import regex
from pyspark.sql import DataFrame

from tidewater.llm.rows import add_columns

WORD_END = "</w>"
# One character for the end of a word, so that a token's text and its length agree.
END = "\n"
# Ranges of code points whose Unicode properties are settled and whose normal
# and lower-case forms stay among them: Latin, Greek and Cyrillic letters and
# common punctuation.
SETTLED = (range(0x0, 0x180), range(0x391, 0x3CF), range(0x400, 0x530), range(0x2000, 0x208F))
# Words and transitions kept by a worker; later ones are worked out each time.
KEPT_WORDS = 600_000
KEPT_ARCS = 2_000_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _spelled_out(pattern: str) -> str:
    """``pattern`` with its Unicode classes written as ranges of settled characters."""
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        has = regex.compile(name).fullmatch
        found = [c for r in SETTLED for c in r if has(chr(c))]
        ranges = [[c for _, c in run] for _, run in groupby(enumerate(found), lambda x: x[1] - x[0])]
        written = "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in ranges)
        pattern = pattern.replace(f"[{name}]", f"[{written}]").replace(name, written)
    return pattern


class Splitter:
    """Normalises a text and splits it into words as a tokenizer file prescribes.

    Texts are put into NFC, lower-cased and cut by the file's pattern; special
    tokens are cut out first.  Texts with characters outside :data:`SETTLED`
    go through the tokenizer library's own normaliser and splitter, whose
    Unicode tables may be of another version.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if kinds != ["NFC", "Replace", "Lowercase"] or spec["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path} is not a lower-casing BPE file with word ends")
        self.spec = spec
        self.library = Tokenizer.from_file(path)
        self._find = re.compile(_spelled_out(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._unsettled = re.compile("[^" + "".join(f"{chr(r[0])}-{chr(r[-1])}" for r in SETTLED) + "]")
        self._bytes = {ord(c): b for b, c in enumerate(byte_letters())}

    def words(self, text: str) -> list[str]:
        """The words of ``text`` in order, special tokens among them."""
        if not any(s in text for s in self.special):
            return self._words(text)
        return [w for part in self._special.split(text) for w in ([part] if part in self.special else self._words(part))]

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self._find(text.lower())
        if self._unsettled.search(text):
            split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [bytes(map(self._bytes.__getitem__, map(ord, w))).decode("utf-8") for w, _ in split]
        # The library lower-cases letter by letter, so a final sigma is like any other.
        return self._find(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class Automaton:
    """The tokenization automaton of a BPE file's merges."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        self.ids = {(t[: -len(WORD_END)] + END if t.endswith(WORD_END) else t): i for t, i in vocab.items()}
        size = max(vocab.values()) + 1
        #: Merge that made a token (0: there from the start), and its two parts.
        self.made = [0] * size
        self.left = list(range(size))
        self.right = [0] * size
        #: Merge that took the arc of the second token from the first one's state.
        self.taken: dict[tuple[int, int], int] = {}
        for step, merge in enumerate(spec["model"]["merges"], 1):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(vocab[a], vocab[b], vocab[a + b], step)
        self.longest = max(map(len, self.ids))
        self.arcs: dict[tuple[int, int], bool] = {}

    def _add_gadget(self, a: int, b: int, ab: int, step: int) -> None:
        self.taken.setdefault((a, b), step)
        if not self.made[ab]:
            self.made[ab], self.left[ab], self.right[ab] = step, a, b

    def has_arc(self, state: int, token: int) -> bool:
        """Whether the state that the token ``state`` leads to has an arc ``token``."""
        found = self.arcs.get((state, token))
        if found is None:
            found = self._look_up(state, token)
            if len(self.arcs) < KEPT_ARCS:
                self.arcs[state, token] = found
        return found

    def _look_up(self, state: int, token: int) -> bool:
        # The arc for a token was added where its left part had an arc at that
        # merge, so each ancestor on the left must have had its arc until the
        # next one was made.  A state has lost what its right part's state had
        # lost when the state was made, and what merges took from it later.
        until = len(self.made) + 1
        while True:
            # A merge of two equal tokens pairs them from the left, so the state
            # loses their arc before it could get the arc for the pair.
            at, before = state, until + 1
            while True:
                taken = self.taken.get((at, token))
                if taken is not None and taken < before:
                    return False
                if not self.made[at]:
                    break
                before = min(before, self.made[at])
                at = self.right[at]
            if not self.made[token]:
                return True
            until = self.made[token]
            token = self.left[token]

    def encode(self, word: str) -> list[int]:
        """The ids of one word, given in byte letters."""
        word += END
        size, ids, find, has_arc = len(word), [], self.ids.get, self.has_arc
        path: list[tuple[int, int]] = []  # start and end of each arc followed
        at, end = 0, min(len(word), self.longest)
        dead: set[int] = set()
        while at < size:
            token = None
            while end > at:
                if end not in dead:
                    token = find(word[at:end])
                    if token is not None and (not ids or has_arc(ids[-1], token)):
                        break
                    token = None
                end -= 1
            if token is not None:
                ids.append(token)
                path.append((at, end))
                at, end = end, min(size, end + self.longest)
            elif path:
                # The path to a place is unique, so a place without a way on is never tried again.
                dead.add(at)
                at, end = path.pop()
                ids.pop()
                end -= 1
            else:
                raise ValueError(f"the vocabulary cannot spell {word[:-1]!r}")
        return ids


class Codec:
    """Encodes texts to ids and decodes ids to text with one tokenizer file."""

    def __init__(self, path: str):
        self.splitter = Splitter(path)
        self.spell = self._speller()
        self.letters = byte_letters()
        self.kept: dict[str, bytes] = {s: _pack([i]) for s, i in self.splitter.special.items()}
        labels = {i: t for t, i in self.splitter.spec["model"]["vocab"].items()}
        labels |= {i: s for s, i in self.splitter.special.items()}
        self.labels = np.array([labels.get(i) for i in range(max(labels) + 1)], dtype=object)

    def _speller(self) -> Callable[[str], Iterable[int]]:
        """The function from a word in byte letters to its ids."""
        return Automaton(self.splitter.spec).encode

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; null is empty."""
        kept = self.kept
        words = self.splitter.words(text or "")
        try:
            return b"".join(map(kept.__getitem__, words))
        except KeyError:
            return b"".join([kept.get(w) or self._encode_word(w) for w in words])

    def _encode_word(self, word: str) -> bytes:
        spelled = "".join(map(self.letters.__getitem__, word.encode("utf-8")))
        ids = _pack(self.spell(spelled))
        if len(self.kept) < KEPT_WORDS:
            self.kept[word] = ids
        return ids

    def decode(self, ids: bytes) -> str:
        """The labels of the ids, one space between them, word ends included."""
        return " ".join(self.labels[np.frombuffer(ids, "<u4")].tolist())


def _pack(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, "<u4").tobytes()


class LibraryCodec(Codec):
    """A codec that has the tokenizer library spell each new word."""

    def _speller(self) -> Callable[[str], Iterable[int]]:
        tokenize = self.splitter.library.model.tokenize
        return lambda word: [token.id for token in tokenize(word)]


@cache
def codec(path: str, kind: type[Codec] = Codec) -> Codec:
    """The codec of a tokenizer file, made once per worker process."""
    return kind(path)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the text's tokens as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  A column named ``ids`` is replaced.
    The tokenizer file must lie at the same path on every worker.
    """

    def start():
        encode = codec(tokenizer_path).encode
        return lambda texts: {"ids": list(map(encode, texts))}

    return add_columns(docs, text_col, "ids binary", start)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the text that its ids stand for; null ids give an empty text."""

    def start():
        decode = codec(tokenizer_path).decode
        return lambda rows: {"decoded": [decode(ids or b"") for ids in rows]}

    return add_columns(encoded, ids_col, "decoded string", start)
