"""License scan: phrases, and an exact set-similarity join of text blocks with notice templates.

A block matches a template if it contains enough of the template's distinct
words, so at most a few, the slack, may be missing.  Candidates are found without
comparing every block with every template:

* template words are ordered by how many documents hold them, rarest first;
* prefix filter: only the first slack + HITS words are looked up, and a matching
  block holds at least HITS of them;
* positional filter: the words before a hit that are no hits are missing, and the
  block goes as soon as they are more than the slack;
* length filter: the block must have enough distinct words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import add_columns

# Words are runs of ASCII letters, digits and non-ASCII characters (as UTF-8 bytes).
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# So many words of a template's prefix must be found before a block is compared with it.
HITS = 3

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU_HEADER = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation either version {}"

# Full texts of the short licenses, without copyright lines.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
ZLIB_TEXT = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.
"""

# Notices and file headers by which works commonly name their license.
TEMPLATES = {
    "mit": (
        "released under the MIT License",
        "licensed under the MIT License",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        MIT_TEXT,
    ),
    "apache-2": ("licensed under the Apache License Version 2.0", APACHE_HEADER),
    "bsd": (
        "licensed under the BSD License",
        "redistribution and use in source and binary forms with or without modification are permitted",
        BSD_TEXT,
    ),
    "isc": ("licensed under the ISC License", ISC_TEXT),
    "zlib": ("licensed under the zlib License", ZLIB_TEXT),
    "gpl-2": (
        "licensed under the GNU General Public License version 2",
        _GNU_HEADER.format("General Public License", 2),
    ),
    "gpl-3": (
        "licensed under the GNU General Public License version 3",
        _GNU_HEADER.format("General Public License", 3),
    ),
    "lgpl": (
        "licensed under the GNU Lesser General Public License",
        "licensed under the GNU Lesser General Public License version 2.1",
        "licensed under the GNU Lesser General Public License version 3",
        _GNU_HEADER.format("Lesser General Public License", 2.1),
        _GNU_HEADER.format("Lesser General Public License", 3),
    ),
    "agpl-3": (
        "licensed under the GNU Affero General Public License version 3",
        _GNU_HEADER.format("Affero General Public License", 3),
    ),
    "mpl-2": (
        "subject to the terms of the Mozilla Public License v. 2.0",
        "licensed under the Mozilla Public License 2.0",
    ),
    "cc-by": ("licensed under CC BY 4.0", "licensed under a Creative Commons Attribution license"),
    "cc-by-nc": ("licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution NonCommercial license"),
    "cc-by-sa": ("licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution ShareAlike license"),
}


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z lower-cased; null has none."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


@dataclass(frozen=True)
class Template:
    """A notice's distinct words, rarest first, and how many of them a block needs."""

    label: str
    words: tuple[bytes, ...]
    needed: int
    block: int

    @property
    def slack(self) -> int:
        return len(self.words) - self.needed

    @property
    def hits(self) -> int:
        """How many words of the prefix a matching block holds at least."""
        return min(HITS, self.needed)

    def allows(self, places: int) -> bool:
        """Whether a block may match that holds the words of the prefix whose bits are set in ``places``."""
        found = at = 0
        while found < self.hits:
            if at - found > self.slack:
                return False
            found += places >> at & 1
            at += 1
        return True


def rank_templates(
    docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, threshold: float = 0.9, text_col: str = "text"
) -> list[Template]:
    """Templates with their words in the order of their document frequency in all of ``docs``.

    Only words of the templates are counted, so a bounded table reaches the driver.
    """
    notices = [(label, words_of(notice)) for label, texts in templates.items() for notice in texts]
    wanted = {w for _, words in notices for w in words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(wanted.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    counted = docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {bytes(r["word"]): r["n"] for r in counted.collect()}
    ranked = []
    for label, words in notices:
        order = tuple(sorted(set(words), key=lambda w: (frequency.get(w, 0), w)))
        # A notice of n words lies whole in one of the blocks of 2n words that start every n words.
        ranked.append(Template(label, order, math.ceil(threshold * len(order)), 2 * len(words)))
    return ranked


class Scanner:
    """Finds phrases and template matches in one text after another."""

    def __init__(self, templates: Sequence[Template], phrases: Mapping[str, str]):
        self.phrases = [(b" " + p.encode() + b" ", label) for p, label in phrases.items()]
        self.index: dict[bytes, list[tuple[Template, int]]] = defaultdict(list)
        for template in templates:
            for i, word in enumerate(template.words[: template.slack + template.hits]):
                self.index[word].append((template, i))
        # Blocks whose words were compared with a template's.
        self.compared = 0

    def scan(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """Number of words, phrase places, and every block with a notice that matches a template."""
        words = words_of(text)
        places, blocks = [], []
        present = self.index.keys() & set(words)
        if present:
            blocks = self._blocks(words, present)
        spaced = b" " + b" ".join(words) + b" "
        for phrase, label in self.phrases:
            at = spaced.find(phrase)
            while at >= 0:
                places.append({"label": label, "word": spaced.count(b" ", 0, at)})
                at = spaced.find(phrase, at + 1)
        return len(words), places, blocks

    def _blocks(self, words: list[bytes], present: set[bytes]) -> list[dict]:
        matches: list[tuple[Template, int, set[bytes]]] = []
        candidates: dict[tuple[Template, int], int] = {}
        for at, word in enumerate(words):
            if word in present:
                for template, i in self.index[word]:
                    step = template.block // 2
                    for k in (at // step - 1, at // step):
                        if k >= 0:
                            candidates[template, k] = candidates.get((template, k), 0) | 1 << i
        reported: set[tuple[Template, int]] = set()
        for (template, k), places in sorted(candidates.items(), key=lambda c: c[0][1]):
            if not template.allows(places):
                continue
            start = k * (template.block // 2)
            block = set(words[start : start + template.block])
            if len(block) < template.needed:
                continue
            self.compared += 1
            common = block.intersection(template.words)
            if len(common) < template.needed:
                continue
            # A notice that lies whole in the half shared with the block before was reported there.
            if (template, k - 1) in reported:
                shared = set(words[start : start + template.block // 2]).intersection(template.words)
                if len(shared) >= template.needed:
                    continue
            reported.add((template, k))
            matches.append((template, start, common))
        # Notices of related licenses share most words; where blocks overlap, the one with
        # all words found for another is the closest, if it has more of them or lacks fewer.
        blocks: dict[tuple[str, int], tuple[bool, float]] = {}
        last = max((t.block for t, _, _ in matches), default=0)
        matches.sort(key=lambda m: m[1])
        starts = [start for _, start, _ in matches]
        for template, start, common in matches:
            around = matches[bisect_left(starts, start - last) : bisect_left(starts, start + template.block)]
            share = len(common) / len(template.words)
            closer = (common < c or common == c and share < len(c) / len(t.words) for t, s, c in around if t.label != template.label and s + t.block > start)
            at = template.label, start
            blocks[at] = max((not any(closer), share), blocks.get(at, (False, 0.0)))
        return [{"label": label, "word": word, "share": share, "closest": closest} for (label, word), (closest, share) in blocks.items()]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template], phrases: Mapping[str, str] = PHRASES, text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, the ``license_phrases`` and the ``license_blocks`` of each text.

    A phrase place is ``(label, word)`` and a block ``(label, word, share,
    closest)``, where ``word`` counts words from 0 and ``share`` is the part of
    the template's distinct words that the block contains.  Every block that
    meets the threshold is listed; ``closest`` is false where another license's
    notice fits the same words better.  Null and empty texts
    have no words and no matches.  Columns with the new names are replaced.
    """

    def start():
        scanner = Scanner(templates, phrases)

        def compute(texts: list) -> dict[str, list]:
            columns = zip(*map(scanner.scan, texts))
            return dict(zip(("n_words", "license_phrases", "license_blocks"), map(list, columns)))

        return compute

    place, block = "struct<label: string, word: long>", "struct<label: string, word: long, share: double, closest: boolean>"
    return add_columns(docs, text_col, f"n_words long, license_phrases array<{place}>, license_blocks array<{block}>", start)
