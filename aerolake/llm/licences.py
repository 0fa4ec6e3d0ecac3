"""Licence texts and notices inside documents, by Dice similarity of word pairs.

Wherever enough word pairs of a template stand close together, the span that fits it
best is compared with it. Line ends don't matter, so a notice inside a sentence is
found as well as a full licence.
"""

from __future__ import annotations

import bisect
import pkgutil
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import words as W

_AS_IS_MIT = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_AS_IS_BSD = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""



def _full(name: str) -> str:
    """The whole text of a licence."""
    return pkgutil.get_data("aerolake.llm", f"licence_texts/{name}.txt").decode()


def _gnu_notices(licence: str, version: str) -> list[str]:
    """The notices that the GNU licences recommend, with the endings in use, and a short one."""
    endings = ["If not, see <https://www.gnu.org/licenses/>.",
               "if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA "
               "02110-1301 USA."]
    return [f"This work is licensed under the {licence}, version {version}."] + [
        f"""This {subject} is free software: you can redistribute it and/or modify it under the terms of the {licence}
        as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version. This {subject} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {licence} for
        more details. You should have received a copy of the {licence} along with this {subject}. {ending}"""
        for subject in (("library", "program") if "Lesser" in licence else ("program",)) for ending in endings]


def _affero() -> str:
    """The GNU Affero licence: the third GNU General Public License with a section of its own on network use."""
    text = _full("GPL-3.0")
    begin, end = text.index("  13. Use with the GNU Affero"), text.index("  14. Revised Versions")
    other = (text[:begin] + text[end:]).replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    cut = other.index("  14. Revised Versions")
    return other[:cut] + """13. Remote Network Interaction; Use with the GNU General Public License.
    Notwithstanding any other provision of this License, if you modify the Program, your modified version must
    prominently offer all users interacting with it remotely through a computer network (if your version supports such
    interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
    Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
    copying of software. """ + other[cut:]


# Licence identifiers with the texts and the usual notices that stand for them.
TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. """ + _AS_IS_MIT],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""],
    "BSD-2-Clause": [_BSD_CLAUSES + " " + _AS_IS_BSD],
    "BSD-3-Clause": [
        _BSD_CLAUSES + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission. """
        + _AS_IS_BSD],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
        _full("Apache-2.0")],
    "GPL-2.0": [*_gnu_notices("GNU General Public License", "2"), _full("GPL-2.0")],
    "GPL-3.0": [*_gnu_notices("GNU General Public License", "3"), _full("GPL-3.0")],
    "LGPL-2.1": [*_gnu_notices("GNU Lesser General Public License", "2.1"), _full("LGPL-2.1")],
    "LGPL-3.0": [*_gnu_notices("GNU Lesser General Public License", "3"), _full("LGPL-3.0")],
    "AGPL-3.0": [*_gnu_notices("GNU Affero General Public License", "3"), _affero()],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        _full("MPL-2.0")],
    "EPL-2.0": [
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License
        2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""],
    "Unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws,
        the author or authors of this software dedicate any and all copyright interest in the software to the public
        domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and
        successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
        future rights to this software under copyright law. """ + _AS_IS_MIT.replace("OR COPYRIGHT HOLDERS ", "")
        + " For more information, please refer to <https://unlicense.org>"],
    "CC0-1.0": [_full("CC0-1.0")],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "All rights reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}

# Letters lower-cased, ASCII punctuation as white space except line ends; other bytes stay.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[[b for b in range(128) if not chr(b).isalnum() and b != 10]] = 32


def _word_pairs(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of neighbouring words; where each pair's words begin, and which pairs lie in one row."""
    start, end, first = W.word_spans(offsets, text)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return W.window_hashes(W.word_hashes(text, start, end), 2), np.stack([start[:-1], start[1:]]), row[1:] == row[:-1]


class Template:
    """A licence text as counts of its word pairs; ``pairs`` are numbers in the list of all known pairs."""

    def __init__(self, name: str, pairs: np.ndarray, n_known: int):
        self.name, self.size = name, len(pairs)
        self.counts = np.bincount(pairs, minlength=n_known)

    def _reach(self, at: np.ndarray, pairs: np.ndarray) -> tuple[int, int]:
        """How many of the hits ``at``, from the first on, fit best, and how many pairs they share."""
        order = np.argsort(pairs, kind="stable")
        ranked = pairs[order]
        nth = np.empty(len(pairs), np.int64)
        nth[order] = np.arange(len(pairs)) - np.searchsorted(ranked, ranked)
        shared = np.cumsum(nth < self.counts[pairs])
        best = int(np.argmax(shared / (np.maximum(np.abs(at - at[0]) + 1, self.size) + self.size)))
        return best, int(shared[best])

    def spans(self, at: np.ndarray, pairs: np.ndarray, row: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
        """First and last pair of spans that may reach ``least``, with the number of shared pairs.

        ``at`` are the places of this template's pairs. A span that reaches it shares
        ``size * least / (2 - least)`` pairs within the inverse multiple of ``size``.
        """
        need = max(1, int(np.ceil(self.size * least / (2 - least) - 1e-9)))
        width = int(self.size * (2 - least) / least + 1e-9)
        if len(at) < need:
            return
        last = at[need - 1:]
        seeds = np.flatnonzero((last - at[:len(last)] < width) & (row[need - 1:] == row[:len(last)]))
        free, next_seed = 0, 0
        while next_seed < len(seeds):
            first = int(seeds[next_seed])
            low = max(free, int(np.searchsorted(row, row[first])))
            high = int(np.searchsorted(row, row[first], side="right"))
            shared = 0
            while True:
                stop = min(high, int(np.searchsorted(at, at[first] + width)))
                end = first + self._reach(at[first:stop], pairs[first:stop])[0]
                start = max(low, int(np.searchsorted(at, at[end] - width, side="right")))
                back, now = self._reach(at[start:end + 1][::-1], pairs[start:end + 1][::-1])
                if now <= shared:
                    break
                first, shared = end - back, now
                span = int(at[first]), int(at[end]), shared
            if 2 * shared >= least * (max(span[1] - span[0] + 1, shared) + self.size) - 1e-9:
                yield span
            if 2 * shared >= least * (max(span[1] - span[0] + 1, self.size) + self.size) - 1e-9:
                free = end + 1
                next_seed = max(next_seed + 1, int(np.searchsorted(seeds, free)))
            else:
                next_seed = int(np.searchsorted(seeds, seeds[next_seed] + 1 + self.size // 32))


class Templates:
    """All licence templates, with the sorted hashes of the word pairs that occur in any."""

    def __init__(self, texts: Mapping[str, list[str]]):
        found = []
        for name, variants in texts.items():
            for text in variants:
                data = _NORMAL[np.frombuffer(text.encode().replace(b"\n", b" "), np.uint8)]
                found.append((name, _word_pairs(data, np.array([0, len(data)]))[0]))
        self.pairs = np.unique(np.concatenate([pairs for _, pairs in found]))
        self.all = [Template(name, np.searchsorted(self.pairs, pairs), len(self.pairs)) for name, pairs in found]


def _scan(templates: Templates, least: float):
    def licences(data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        text = _NORMAL[data]
        found: list[list[dict]] = [[] for _ in offsets[1:]]
        pairs, word, in_row = _word_pairs(text, offsets)
        known = np.minimum(np.searchsorted(templates.pairs, pairs), len(templates.pairs) - 1)
        places = np.flatnonzero((templates.pairs[known] == pairs) & in_row)
        if not len(places):
            return found
        known = known[places]
        rows = np.searchsorted(offsets, word[0][places], side="right") - 1
        # Lines are numbered through the slice; a row's end ends its last line.
        line_starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(text == 10) + 1]))
        line, to_line = np.searchsorted(line_starts, word, side="right") - 1
        taken: list[tuple[int, int]] = []
        part = rows
        while len(places):
            spans, crossed = [], set()
            for template in templates.all:
                own = template.counts[known] > 0
                for a, b, shared in template.spans(places[own], known[own], part[own], least):
                    # Words beside the span count where the template has more, up to the ends of its lines.
                    around = np.searchsorted(to_line, to_line[b], side="right") - np.searchsorted(line, line[a])
                    n = max(b - a + 1, min(template.size, int(around)))
                    score = 2 * shared / (n + template.size)
                    if score >= least:
                        spans.append((-shared * score, template.size, template.name, a, b, score))
            # Of overlapping spans the one that explains most of the text counts.
            for _, _, name, a, b, score in sorted(spans):
                row = int(np.searchsorted(offsets, word[0][a], side="right")) - 1
                at = bisect.bisect(taken, (a, b))
                if (at and taken[at - 1][1] >= a) or (at < len(taken) and taken[at][0] <= b):
                    crossed.add(row)
                    continue
                taken.insert(at, (a, b))
                start = np.searchsorted(line_starts, offsets[row])
                found[row].append({"licence": name, "score": float(score), "first_line": int(line[a] - start) + 1,
                                   "last_line": int(to_line[b] - start) + 1})
            # What lies outside of the spans found may hold another licence that was hidden by an overlap.
            if not crossed:
                break
            before = np.searchsorted([a for a, _ in taken], places, side="right")
            rest = np.isin(rows, list(crossed)) & (places > np.array([-1, *(b for _, b in taken)])[before])
            places, known, rows, part = places[rest], known[rest], rows[rest], (rows + before)[rest]
        for row in found:
            row.sort(key=lambda x: (x["first_line"], x["last_line"]))
        return found

    kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64()),
                               ("first_line", pa.int32()), ("last_line", pa.int32())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in W.slices(whole, "text")):
            offsets, data = W.binary_buffers(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(licences(data, offsets), kind)], ["id", "licences"])
    return rows


def scan_licences(docs: DataFrame, templates: Mapping[str, list[str]] | None = None, least: float = 0.8,
                  text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Find licence texts and notices in every whole text.

    Returns one row per input row: the id and ``licences``, a list of the licence,
    its Dice coefficient (``least`` at least) and the lines it was found in, counted
    from 1. Findings don't overlap: of several the one that covers most of the text
    counts. Null and empty texts have none.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        _scan(Templates(templates or TEMPLATES), least),
        f"id {id_type}, licences array<struct<licence:string,score:double,first_line:int,last_line:int>>"
    ).withColumnRenamed("id", id_col)
