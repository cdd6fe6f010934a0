"""Text operators against brute force, the tokenizer library and odd rows."""

import math
import re
import time
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import language, licenses, packing, privacy, simhash, toxicity
from tidewater.llm.bpe import Codec, codec, decode_ids, default_tokenizer, encode_texts
from tidewater.llm.packing import pack_documents, pack_lengths
from tidewater.llm.sampling import bounded_sample

# Made-up texts: copies, a near copy, blanks, a null, repeated ids and a long text.
WORDS = " ".join(f"wort{i % 97}x{i % 31}" for i in range(400))
TEXTS = [
    (1, WORDS),
    (2, WORDS),
    (3, WORDS + " ende"),
    (4, ""),
    (5, None),
    (6, " \n "),
    (7, "One, two!"),
    (7, "One, two!"),
    (None, "Ünïcode ½ ẞ don't <|endoftext|> 日本 x"),
    (9, "a" * 3000 + " " + WORDS * 12),
]


@pytest.fixture(scope="module")
def docs(spark):
    # ``ids``, ``simhash`` and ``offset`` clash with columns that operators add.
    rows = [(i, t, "x", 1, None) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, simhash int, offset date")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ("", None, "One two", "a b c a b c", WORDS):
        assert simhash.fingerprint(text, 3) == brute_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_all_near_fingerprints_are_connected(spark, distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(-(2**63), 2**63 - 1, 12)
    values = {int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 63, (25, 2))} | {0, -1}
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "simhash long"), distance)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    def groups(pairs):
        root.update({v: v for v in values})
        for a, b in pairs:
            root[find(a)] = find(b)
        return sorted(sorted(v for v in values if find(v) == r) for r in {find(v) for v in values})

    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    assert groups([tuple(r) for r in links.collect()]) == groups(near)


def test_near_duplicate_groups(docs, no_docs):
    got = simhash.near_duplicate_groups(docs.filter("doc_id is not null"))
    component = {r["doc_id"]: r["component_id"] for r in got.collect()}
    assert component[2] == 1 and component[5] == component[6] == 4 and component[7] == 7
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.filter("doc_id in (2, 5, 6)").isEmpty() and kept.filter("doc_id = 7").count() == 1
    assert simhash.near_duplicate_groups(no_docs).isEmpty() and simhash.drop_near_duplicates(no_docs).isEmpty()


def test_codec_equals_the_library(docs, no_docs):
    path = default_tokenizer()
    library = Codec(path).splitter.library
    coded = decode_ids(encode_texts(docs, path), path)
    for row in coded.collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)
    assert encode_texts(no_docs, path).isEmpty()


def test_automaton_on_repeated_letters():
    spell = codec(default_tokenizer()).spell
    model = codec(default_tokenizer()).splitter.library.model
    rng = np.random.default_rng(5)
    for _ in range(3000):
        word = "".join(rng.choice(list("lanther"), rng.integers(1, 14)))
        assert spell(word) == [t.id for t in model.tokenize(word)]


def test_packing_keeps_every_id_once(docs, no_docs):
    path = default_tokenizer()
    pieces = pack_documents(docs.filter("doc_id <> 7"), path, capacity=256).collect()
    encode = codec(path).encode
    for doc, text in TEXTS:
        if doc in (None, 7):
            continue
        own = sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in own) == encode(text) + b"\1\0\0\0"
    for sequence in {p["sequence_id"] for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 256
    assert pack_documents(no_docs, path).isEmpty()


def test_windows_are_filled_as_far_as_possible():
    assert list(pack_lengths({7: 1, 5: 2, 3: 1, 2: 2}, 10)) == [[7, 3], [5, 5], [2, 2]]
    rng = np.random.default_rng(9)
    for _ in range(300):
        lengths = rng.integers(1, 30, rng.integers(1, 9)).tolist()
        first = next(pack_lengths({n: lengths.count(n) for n in lengths}, 40))
        others = list(lengths)
        others.remove(max(lengths))
        sums = {max(lengths) + sum(some) for size in range(len(lengths)) for some in combinations(others, size)}
        assert sum(first) == max(s for s in sums if s <= 40)


def test_lengths_that_fit_no_window_are_not_hoarded(spark, monkeypatch):
    monkeypatch.setattr(packing, "HELD_REMAINDERS", 64)
    # Texts of 150 ids leave a window of 256 clearly short, and no two share one.
    rows = spark.createDataFrame([(i, "a " * 149) for i in range(1000)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(rows, default_tokenizer(), capacity=256).collect()
    first = {p["doc_id"]: i for i, p in reversed(list(enumerate(pieces)))}
    assert all(i < 3 * (doc + 64) for doc, i in first.items())
    lengths = Counter()
    for p in pieces:
        lengths[p["sequence_id"]] += p["length"]
    assert sum(lengths.values()) == 150_000 and sum(n < 256 for n in lengths.values()) <= 1


def test_toxicity(spark, docs):
    # Made-up insults: words beginning with "grobian".
    rows = [(i, f"{WORDS[i:]} {'grobian' + 'xyz'[i % 3] if i % 4 == 0 else 'nett'}", int(i % 4 == 0)) for i in range(80)]
    labelled = spark.createDataFrame([*rows, (99, None, 1), (98, "x", None)], "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(labelled, exceptions=["grobianische kunst"])
    assert list(lexicon.weights) == [toxicity.fold("grobian")]
    texts = ["Grobianer!", "gr0b1an", "grоbian", "unser supergrobian", "grobianische kunst", "", None]
    scored = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), lexicon)
    assert [r["toxicity"] >= 0.3 for r in scored.collect()] == [True, True, True, False, False, False, False]
    # One spelling may be a term and, as a whole word, an exception; other words that begin like it still count.
    weigh = toxicity.Lexicon({"grob": 1.0}, ["grob"]).matcher()
    assert weigh("grobian") > 0 and weigh("ein grobianer, grob") > 0 and weigh("GROB!") == 0 and weigh("ｇｒοbheit") > 0
    none = toxicity.fit_lexicon(labelled.limit(0))
    assert toxicity.score_toxicity(docs, none).filter("toxicity >= 0.3").isEmpty()


def test_matches_equal_a_plain_search():
    rng = np.random.default_rng(10)
    words = ["ab", "abba", "abbas", "babb", "bb", "aabb"]
    for _ in range(500):
        terms = {w: 1.0 for w in rng.choice(words, 3)}
        excuses = rng.choice(words, 2).tolist()
        text = " ".join("".join(rng.choice(list("ab"), rng.integers(1, 7))) + "s" * rng.integers(0, 2) for _ in range(8))
        want = sum(
            word == term or len(term) >= toxicity.SHORTEST_TERM
            for word in text.split()
            if word not in excuses
            for term in terms
            if word.startswith(term)
        )
        assert toxicity.Lexicon(terms, excuses).matcher()(text) == pytest.approx(want / (1 + len(text) / toxicity.WORD_LENGTH) ** 0.5)


def test_rare_short_and_unspaced_insults(spark):
    # Made-up insults: "grobian", "dux" and "壞蛋" are each in 15 of 1,000 toxic texts, "schurke" in all others.
    rare = {0: "du grobian", 1: "du dux", 2: "他是壞蛋"}
    rows = [(i, f"text {i} {rare.get(i % 67, 'du schurke')}{'嗎吧啊呢了'[i % 5] if i % 67 == 2 else ''}", 1) for i in range(1000)]
    # Harmless words that begin like an insult outnumber the insults.
    rows += [(i, f"text {i} du 他是好人嗎 schurke{chr(97 + i % 26)}x", 0) for i in range(1000, 5000)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    weigh = lexicon.matcher()
    assert all(weigh(t) > 0 for t in ("ein grobian", "ein dux", "那個壞蛋來了"))
    assert not any(weigh(t) for t in ("duxe", "他是好人嗎", "text du"))


def test_samples_of_huge_tables_are_not_empty(spark):
    assert 0 < bounded_sample(spark.range(20_000_000), "id", 15).count() < 60


def test_languages(spark, docs):
    samples = {"de": "der hund und die katze schlafen nicht", "en": "the dog and the cat are not asleep"}
    rows = [(i, text, lang) for i in range(20) for lang, text in samples.items()]
    train = spark.createDataFrame([*rows, (0, None, "fr"), (0, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(train, language.default_vocabulary())
    texts = ["Die Hunde schlafen", "The cats", "", None, "123 !? ½ ² ①", "ü" * 500]
    got = language.identify_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [r["lang_pred"] for r in got[:5]] == ["de", "en", "und", "und", "und"]
    assert all(0 <= r["lang_score"] <= 1 for r in got)
    assert language.identify_languages(docs, language.fit_languages(train.limit(0), language.default_vocabulary())).count() == len(TEXTS)


def test_word_score_sums_all_segmentations():
    start = language.WORD_START
    model = language.LanguageModel(["x"], {start: (0.5,), "a": (0.2,), "b": (0.1,), "ab": (0.3,), start + "a": (0.05,)})
    want = 0.5 * 0.2 * 0.1 + 0.5 * 0.3 + 0.05 * 0.1
    assert np.exp(model.word_scores(["ab"])[0, 0]) == pytest.approx(want)


def test_random_words_equal_exact_sums():
    rng = np.random.default_rng(11)
    known = sorted(language.vocabulary_pieces(language.default_vocabulary()))
    chances = {p: tuple(rng.uniform(1e-6, 1e-2, 2)) for p in known}
    model = language.LanguageModel(["x", "y"], chances)
    words = ["".join(rng.choice(known, n)).replace(language.WORD_START, "") + "ßж"[n % 2] for n in (1, 2, 3, 5, 30, 200)]
    for word, scores in zip(words, model.word_scores(words)):
        marked = language.WORD_START + word
        for i in range(2):
            sums = [Fraction(1)]
            for end in range(1, len(marked) + 1):
                pieces = ((start, marked[start:end]) for start in range(max(0, end - model.longest), end))
                unseen = (language.UNSEEN,) * 2
                sums.append(sum(sums[s] * Fraction(chances.get(p, unseen if len(p) == 1 else (0, 0))[i]) for s, p in pieces))
            assert scores[i] == pytest.approx(math.log(sums[-1].numerator) - math.log(sums[-1].denominator))


def test_licenses(spark, docs, no_docs):
    texts = [
        "Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.",
        f"{WORDS} permission is hereby granted, free of charge, to any person who obtains a copy of this software {WORDS}",
        "Under the license of the general public",
        None,
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = licenses.scan_licenses(rows, licenses.rank_templates(rows, threshold=0.8)).collect()
    assert [sorted(b["label"] for b in r["license_blocks"] if b["closest"]) for r in found] == [["mit"], ["gpl-3"], ["mit"], [], []]
    assert found[0]["license_phrases"][0]["word"] == 1 and found[4]["n_words"] == 0
    assert licenses.scan_licenses(docs, licenses.rank_templates(no_docs)).count() == len(TEXTS)


def test_every_block_above_the_threshold_is_found(spark, monkeypatch):
    # Made-up notices and texts of few words, so that many blocks come close.
    rng = np.random.default_rng(12)
    words = [f"w{i}" for i in range(30)]
    notices = {f"l{i}": [" ".join(rng.choice(words, 12, replace=False))] for i in range(6)}
    texts = [" ".join(rng.choice(words[: 14 + i % 16], rng.integers(5, 90))) for i in range(150)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    compared = {}
    for hits in (1, 3):
        monkeypatch.setattr(licenses, "HITS", hits)
        templates = licenses.rank_templates(rows, notices, threshold=0.75)
        scanner = licenses.Scanner(templates, {})
        for text in texts:
            found = {(b["label"], b["word"]) for b in scanner.scan(text)[2]}
            for t in templates:
                starts = range(0, len(text.split()), t.block // 2)
                match = [len({w.encode() for w in text.split()[s : s + t.block]} & set(t.words)) >= t.needed for s in starts]
                # A block may be left out only if the half it shares with the one before holds the notice.
                half = [len({w.encode() for w in text.split()[s : s + t.block // 2]} & set(t.words)) >= t.needed for s in starts]
                for i, start in enumerate(starts):
                    assert ((t.label, start) in found) <= match[i]
                    assert (t.label, start) in found or not match[i] or i and half[i] and match[i - 1]
        compared[hits] = scanner.compared
    assert compared[3] < 0.9 * compared[1]


def test_full_license_texts(spark):
    texts = {"mit": licenses.MIT_TEXT, "bsd": licenses.BSD_TEXT, "isc": licenses.ISC_TEXT, "zlib": licenses.ZLIB_TEXT, "apache-2": licenses.APACHE_HEADER}
    rows = spark.createDataFrame([(f"{WORDS} {text} {WORDS}", label) for label, text in texts.items()], "text string, label string")
    for r in licenses.scan_licenses(rows, licenses.rank_templates(rows)).collect():
        assert {b["label"] for b in r["license_blocks"] if b["closest"]} == {r["label"]}


def test_license_headers_and_repeated_notices(spark):
    header = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {}"
    wanted = {
        header.format("General Public License", "2 of the License"): {"gpl-2"},
        header.format("General Public License", "3 of the License"): {"gpl-3"},
        header.format("Lesser General Public License", "2.1"): {"lgpl"},
        header.format("Affero General Public License", "3"): {"agpl-3"},
        "Licensed under CC BY 4.0": {"cc-by"},
        "Licensed under CC BY-NC 4.0": {"cc-by-nc"},
        f"Released under the MIT License. {WORDS} Released under the MIT License.": {"mit"},
    }
    rows = spark.createDataFrame([(t,) for t in wanted], "text string")
    found = {r["text"]: r["license_blocks"] for r in licenses.scan_licenses(rows, licenses.rank_templates(rows)).collect()}
    assert {t: {b["label"] for b in blocks if b["closest"]} for t, blocks in found.items()} == wanted
    places = [b["word"] for b in found[list(wanted)[-1]]]
    assert min(places) < 5 and max(places) > 390


def test_surrogates(spark, docs, no_docs):
    # Made-up personal data.
    texts = [
        (1, "Call +1 (454) 555-9913 or mail ann.b@mail.example.com, card 4401478003071227"),
        (2, 'ANN.B@MAIL.EXAMPLE.COM; +1-454-555-9913; token = "0641917ea4e9feb9cda83477b57ac265"'),
        (2, "Anna Schmidt and Иван Петров at 17.57.238.115, version 3.11"),
        (None, "mail ann.b@mail.example.com"),
        (5, None),
    ]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    got = [r["text"] for r in privacy.pseudonymise(rows, b"key").orderBy(F.monotonically_increasing_id()).collect()]
    text = "\n".join(filter(None, got))
    for secret in ("454", "9913", "ann.b", "ANN.B", "44014", "0641917", "Schmidt", "Петров", "17.57"):
        assert secret not in text
    phones = re.findall(r"\+1 \((\d{3})\) (\d{3})-(\d{4})", text) + re.findall(r"\+1-(\d{3})-(\d{3})-(\d{4})", text)
    assert len(phones) == 2 and phones[0] == phones[1]
    assert len({m.lower() for m in re.findall(r"\S+@\S+\.com", text)}) == 1 and "version 3.11" in text
    assert None in got
    assert privacy.pseudonymise(docs, b"key").count() == len(TEXTS) and privacy.pseudonymise(no_docs, b"key").isEmpty()


def test_names_keep_their_person():
    def replaced(text):
        parts, at = [], 0
        for m in privacy.find_mentions(text):
            parts += text[at : m.start], privacy.surrogate(b"key", m.kind, m.value)
            at = m.end
        return "".join([*parts, text[at:]])

    # Made-up people.
    words = replaced("Jennifer Smith met Dr. William Brown. Smith left, Jennifer Smith said. Brown stayed.").replace(".", "").split()
    assert not {"Jennifer", "Smith", "William", "Brown"} & set(words)
    assert words[0] == words[8] and words[1] == words[6] == words[9].rstrip(",") and words[5] == words[11]
    for text in ("Anna went home", "the Dr. said", "+1500 points", "number 4401478003071228", "v1.2.3.4.5"):
        assert replaced(text) == text
    assert not any(replaced(f"card {n}").endswith(n) for n in ("4401478003071227", "4401 4780 0307 1227"))


def test_texts_with_colliding_surrogates_are_mended(spark, monkeypatch):
    # With so short a draw, first surrogates of the made-up addresses surely collide.
    monkeypatch.setattr(privacy, "SYLLABLES", {"latin": ["ba", "bo"]})
    names = [f"{a}{b}x" for a in "BCDFGH" for b in "aeiou"]
    texts = [(i, f"Mr {name} and Mr {names[i - 1]} left; {name} came back.") for i, name in enumerate(names)]
    rows = privacy.pseudonymise(spark.createDataFrame(texts, "doc_id long, text string"), b"key").collect()
    found = {r["doc_id"]: re.fullmatch(r"Mr (\w+) and Mr (\w+) left; (\w+) came back\.", r["text"]).groups() for r in rows}
    assert len({f[0] for f in found.values()}) == len(names)
    assert all(found[i][0] == found[i][2] and found[i][1] == found[(i - 1) % len(names)][0] for i in found)
    assert {r["n_entities"] for r in rows} == {3}


def test_surrogates_of_a_full_range_are_still_found(spark):
    entities = spark.createDataFrame([("other", str(i)) for i in range(10)], "kind string, value string")
    rows = privacy.draw_surrogates(entities, b"key").collect()
    assert len({r["surrogate"] for r in rows} - {str(i) for i in range(10)}) == 10


@pytest.mark.parametrize("text", ["a." * 50_000 + "@ 1", "1." * 50_000, "Dr. " * 50_000, "Anna " * 50_000])
def test_long_texts_take_linear_time(text):
    start = time.process_time()
    list(privacy.find_mentions(text))
    assert time.process_time() - start < 3


def test_surrogates_never_collide(spark):
    # Three-digit numbers: so few that first draws surely collide.
    entities = spark.createDataFrame([("other", f"{i:03}") for i in range(0, 1000, 4)], "kind string, value string")
    rows = privacy.draw_surrogates(entities, b"key").collect()
    assert len({r["surrogate"] for r in rows}) == len(rows) == 250
    assert not {r["surrogate"] for r in rows} & {r["value"] for r in rows}
