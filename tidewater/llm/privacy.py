"""Replaces personal data in texts by surrogates of the same type and format.

A surrogate is drawn from a keyed hash of the entity, so equal entities get
equal surrogates in all texts, whatever format each mention has.  Surrogates of
all distinct entities are checked against each other and against the entities
themselves; those that collide are drawn again.

A personal name is found by a known given name or a title before it.  Its words
are replaced one by one, so later mentions of a given or family name alone still
refer to the same person.  Given names keep their gender, all names their script.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.llm.rows import add_columns

# Given names by script and gender; detection and surrogates use the same lists.
GIVEN_NAMES = {
    "latin female": "Anna Emma Maria Laura Sofia Julia Sarah Elena Clara Alice Nora Lucia Emily Hannah Camille Ines "
    "Jennifer Elizabeth Patricia Linda Barbara Susan Jessica Karen Lisa Nancy Margaret Sandra Ashley Olivia Charlotte Amelia "
    "Katharina Petra Monika Sabine Ursula Claudia Stefanie Marie Sophie Isabelle Nathalie Carmen Pilar Dolores Marta Ana",
    "latin male": "John Peter Paul Thomas Michael David Daniel Lukas Hugo Oscar James Robert Martin Felix Louis Carlos "
    "William Richard Joseph Charles Christopher Matthew Anthony Steven Andrew Joshua Kenneth George Kevin Brian Edward Henry "
    "Hans Klaus Wolfgang Stefan Andreas Jürgen Pierre Jean François Philippe Nicolas Antonio José Manuel Francisco Javier",
    "cyrillic female": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана",
    "cyrillic male": "Иван Пётр Сергей Алексей Дмитрий Андрей Николай Михаил",
    "greek female": "Μαρία Ελένη Άννα Σοφία Ειρήνη Κατερίνα",
    "greek male": "Γιώργος Νίκος Γιάννης Δημήτρης Κώστας Ανδρέας",
}
SYLLABLES = {
    "latin": "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split(),
    "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во".split(),
    "greek": "βα βε βο δα δε δο κα κε κο λα λε λο μα με μο να νε νο ρα ρε ρο σα σε σο τα τε το".split(),
}
_GROUP_OF = {name: group for group, names in GIVEN_NAMES.items() for name in names.split()}
TITLES = "Dr Prof Mr Mrs Ms Herr Frau Monsieur Madame Mme Señor Señora Sra"

PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)[\w+/.-]{8,}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w+-])(?:\d{4}(?P<gap>[ -]?)(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{5})|\d{13,19})(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
}
MARKED = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Every entity but a name has one of these.
MARKS = re.compile(r"[@\d]|(?i:token|secret|passw|key)")
WORD = re.compile(r"[^\W\d_]+")
NAME = re.compile(rf"\b(?:(?:{'|'.join(TITLES.split())})\.? (?=([\w-]+(?: [\w-]+)?))|(?:\w+-)?(?:{'|'.join(_GROUP_OF)}) (?=([\w-]+)))")
# No phone number has fewer digits.
PHONE_DIGITS = 7
# From this draw on, surrogates get longer, so that some are always free.
SCARCE = 8
ASSIGNMENT = re.compile(r"^.*?[=:]\s*[\"']?", re.S)
DIGIT_KINDS = ("ip", "social", "card", "phone")


@dataclass(frozen=True)
class Mention:
    """A span of a text, the kind of entity it names, and the entity in a common form."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str | None) -> Iterator[Mention]:
    """The personal data of ``text`` in order, without overlaps."""
    text = text or ""
    found = []
    if MARKS.search(text):
        for match in MARKED.finditer(text):
            kind, start, end = match.lastgroup, match.start(), match.end()
            if kind == "secret":
                start += ASSIGNMENT.match(match[0]).end()
            value = _common_form(kind, text[start:end])
            if kind == "card" and not _luhn(value) or kind == "phone" and len(value) < PHONE_DIGITS:
                continue
            found.append(Mention(start, end, kind, value))
    if names := _names(text):
        found += [Mention(m.start(), m.end(), names[m[0]], m[0]) for m in WORD.finditer(text) if m[0] in names]
    end = 0
    for mention in sorted(found, key=lambda m: m.start):
        if mention.start >= end:
            yield mention
            end = mention.end


def _names(text: str) -> dict[str, str]:
    """The words of personal names in ``text`` with their kinds."""
    found = {}
    for match in NAME.finditer(text):
        titled, family = match.groups()
        words = WORD.findall(titled or match[0] + family)
        # After a title, one capitalised word is a name, and so is a second.
        capitalised = list(takewhile(lambda word: word[0].isupper() and len(word) > 1, words))
        if len(capitalised) > (0 if titled else 1):
            found |= {word: f"given {_GROUP_OF[word]}" if word in _GROUP_OF else f"family {_script(word)}" for word in capitalised}
    return found


def _script(word: str) -> str:
    return "greek" if "Ͱ" <= word[0] <= "Ͽ" else "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "latin"


def _common_form(kind: str, mention: str) -> str:
    if kind == "email":
        return mention.lower()
    if kind in ("social", "card", "phone"):
        return "".join(c for c in mention if c.isdigit())
    return mention.replace(" ", "") if kind == "iban" else mention


class Draw:
    """Keyed pseudo-random choices for one entity."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self.seed = b"\0".join([kind.encode(), value.encode("utf-8", "replace"), str(attempt).encode()])
        self.key, self.count, self.number = key, 0, 0

    def below(self, limit: int) -> int:
        if self.number < 1 << 32:
            digest = hashlib.blake2b(self.seed + b"\0" + str(self.count).encode(), key=self.key, digest_size=32)
            self.number, self.count = int.from_bytes(digest.digest()), self.count + 1
        self.number, drawn = divmod(self.number, limit)
        return drawn

    def like(self, text: str, hex_only: bool = False) -> str:
        """``text`` with every ASCII letter and digit replaced by one of its class."""
        return "".join(
            str(self.below(10))
            if "0" <= c <= "9"
            else chr(ord("a" if c >= "a" else "A") + self.below(6 if hex_only else 26))
            if c.isascii() and c.isalpha()
            else c
            for c in text
        )


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity, in the common form of its kind."""
    draw = Draw(key, kind, value, attempt)
    if kind.startswith("given "):
        # A keyed order of the names: each is replaced by the next, so no two share a surrogate.
        names = sorted(GIVEN_NAMES[kind[6:]].split(), key=lambda name: hashlib.blake2b(name.encode(), key=key).digest())
        return names[(names.index(value) + 1) % len(names)]
    if kind.startswith("family "):
        syllables = SYLLABLES[kind[7:]]
        return "".join(syllables[draw.below(len(syllables))] for _ in range(4 + attempt // SCARCE)).capitalize()
    if attempt >= SCARCE:
        more = draw.like("0" * (attempt - SCARCE + 1))
        return more + surrogate(key, kind, value) if kind == "email" else surrogate(key, kind, value) + more
    if kind == "email":
        local, _, domain = value.partition("@")
        return f"{draw.like(local)}@{draw.like(domain.split('.')[0])}.example.{'org' if domain.endswith('.org') else 'com'}"
    if kind == "ip":
        # The reserved block from 240.0.0.0 on belongs to no machine.
        return ".".join(str(n) for n in (240 + draw.below(15), draw.below(256), draw.below(256), draw.below(256)))
    if kind == "iban":
        return value[:2] + draw.like(value[2:])
    if kind == "card":
        drawn = value[0] + draw.like(value[1:-1])
        return drawn + next(str(d) for d in range(10) if _luhn(drawn + str(d)))
    if kind == "phone":
        # Codes never start with 0 or 1, so higher digits stay higher; a country code of one digit is kept.
        kept = 1 if len(value) == 11 else 0
        return value[:kept] + "".join(str(2 + draw.below(8) if c > "1" else draw.below(10)) for c in value[kept:])
    return draw.like(value, hex_only=re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) is not None)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits)))
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def _formatted(kind: str, mention: str, replacement: str) -> str:
    """``replacement`` in the format of ``mention``: its separators and letter case."""
    if kind in ("social", "card", "phone", "iban"):
        characters = iter(replacement)
        return "".join([*(next(characters, "") if c.isalnum() else c for c in mention), *characters])
    return replacement.upper() if kind == "email" and mention.isupper() else replacement


def draw_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, surrogate, attempt)`` for distinct ``(kind, value)``; all surrogates of a kind differ.

    An entity whose surrogate is another entity, or also the surrogate of a
    smaller one, draws again until no collision is left.  ``attempt`` counts
    its further draws.
    """

    def drawn(rows: DataFrame) -> DataFrame:
        def start():
            def compute(todo: list) -> dict[str, list]:
                return {"surrogate": [surrogate(key, e["kind"], e["value"], e["attempt"]) for e in todo]}

            return compute

        entity = F.struct("kind", "value", "attempt")
        return materialize(
            add_columns(rows.select("kind", "value", "attempt", entity.alias("entity")), "entity", "surrogate string", start).drop("entity"),
            "surrogates",
        )

    current = drawn(entities.withColumn("attempt", F.lit(0)))
    while True:
        claims = current.select("kind", F.col("surrogate").alias("text"), F.col("value").alias("owner"), "attempt")
        # An entity claims its own text before any surrogate can.
        own = current.select("kind", F.col("value").alias("text"), F.lit("").alias("owner"), F.lit(-1).alias("attempt"))
        first = claims.unionByName(own).groupBy("kind", "text").agg(
            F.min(F.struct("attempt", "owner")).alias("first"), F.count(F.lit(1)).alias("n")
        )
        clashing = first.filter("n > 1").select("kind", F.col("text").alias("surrogate"), F.col("first.owner").alias("owner"))
        lost = current.join(clashing, ["kind", "surrogate"]).filter("value <> owner").select("kind", "value", F.lit(1).alias("again"))
        lost = materialize(lost, "collisions")
        if lost.isEmpty():
            return current.select("kind", "value", "surrogate", "attempt")
        again = current.join(lost, ["kind", "value"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0)))
        current = drawn(again.select("kind", "value", "attempt"))


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``n_entities``, the number of replacements.

    Texts without personal data are unchanged, null texts stay null.  Repeated
    rows are handled like any others.  A column named ``n_entities`` is replaced.

    Texts are rewritten with first draws, which depend on nothing but the key
    and the entity.  Only texts with one of the few surrogates that had to be
    drawn again are then mended.
    """
    plain = docs.toDF(*[text_col if c == text_col else f"column {i}" for i, c in enumerate(docs.columns)])
    mention = "array<struct<start: int, end: int, kind: string, value: string>>"
    written = materialize(
        add_columns(plain, text_col, f"`{text_col}` string, mentions {mention}", lambda: _rewriter(key, text_col)).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "rewritten-texts",
    )
    # Given names never collide.
    mentions = written.select("row", F.inline("mentions")).filter("kind not like 'given %'")
    drawn = draw_surrogates(mentions.select("kind", "value").distinct(), key)
    again = materialize(drawn.filter("attempt > 0").select("kind", "value", "surrogate"), "drawn-again")
    changes = mentions.join(again, ["kind", "value"]).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "kind", "surrogate")), asc=False).alias("changes")
    )
    changes = materialize(changes, "changes")
    to_mend = written.join(changes, "row").withColumn("text and changes", F.struct(F.col(text_col).alias("text"), "changes"))
    mended = add_columns(to_mend, "text and changes", f"`{text_col}` string", lambda: lambda rows: {text_col: list(map(_mended, rows))})
    whole = written.join(changes.select("row"), "row", "left_anti").unionByName(mended.select(written.columns))
    kept = [F.col(new).alias(old) for new, old in zip(plain.columns, docs.columns) if old.lower() != "n_entities"]
    return whole.select(*kept, F.size("mentions").cast("long").alias("n_entities"))


def _rewriter(key: bytes, text_col: str):
    """A function from texts to texts with surrogates, and where those stand."""

    def rewrite(text: str | None) -> tuple[str | None, list[dict]]:
        parts, made, at, length = [], [], 0, 0
        for m in find_mentions(text):
            replacement = _formatted(m.kind, text[m.start : m.end], surrogate(key, m.kind, m.value))
            parts += text[at : m.start], replacement
            length += m.start - at + len(replacement)
            made.append({"start": length - len(replacement), "end": length, "kind": m.kind, "value": m.value})
            at = m.end
        return "".join([*parts, text[at:]]) if made else text, made

    def compute(texts: list) -> dict[str, list]:
        rewritten = list(map(rewrite, texts))
        return {text_col: [r[0] for r in rewritten], "mentions": [r[1] for r in rewritten]}

    return compute


def _mended(row: dict) -> str:
    """The text with later draws in place of first ones; the last change comes first."""
    text = row["text"]
    for c in row["changes"]:
        # A surrogate has the format of what it replaced.
        text = text[: c["start"]] + _formatted(c["kind"], text[c["start"] : c["end"]], c["surrogate"]) + text[c["end"] :]
    return text
