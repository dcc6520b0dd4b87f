"""Licence scan: statements in a text compared with licence templates by shared word pairs."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.tables import texts_of

#: Names that short notices give a licence, by SPDX identifier.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

#: How short notices begin.
OPENINGS = ["Licensed under", "Released under", "Distributed under", "This work is licensed under",
            "This software is released under"]

#: Whole licences, in files named after their SPDX identifiers.
FOLDER = Path(__file__).parent / "license_texts"

#: Other long templates: short licences, and the notices that projects put at the top of files.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either version 3
        of the License, or (at your option) any later version. This program is distributed in the hope
        that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details.""",
}
TEXTS |= {"AGPL-3.0": TEXTS["GPL-3.0"].replace("GNU General", "GNU Affero General")}

#: What the Affero licence has in place of section 13 of the GPL; otherwise they differ in little but the name.
AFFERO = """13. Remote Network Interaction; Use with the GNU General Public License.
    Notwithstanding any other provision of this License, if you modify the Program, your modified version
    must prominently offer all users interacting with it remotely through a computer network (if your
    version supports such interaction) an opportunity to receive the Corresponding Source of your version
    by providing access to the Corresponding Source from a network server at no charge, through some
    standard or customary means of facilitating copying of software. This Corresponding Source shall
    include the Corresponding Source for any work covered by version 3 of the GNU General Public License
    that is incorporated pursuant to the following paragraph.
    Notwithstanding any other provision of this License, you have permission to link or combine any
    covered work with a work licensed under version 3 of the GNU General Public License into a single
    combined work, and to convey the resulting work. The terms of this License will continue to apply to
    the part which is the covered work, but the work with which it is combined will remain governed by
    version 3 of the GNU General Public License.
    """


def words_of(text: str) -> list[str]:
    """The words of a template, normalised as texts are."""
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def pairs_of(text: str) -> list[str]:
    """The distinct word pairs of a template."""
    words = words_of(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def templates() -> list[tuple[str, str]]:
    """Licence and text of every template."""
    notices = [(licence, f"{opening} {name}") for licence, names in NAMES.items()
               for name in names for opening in OPENINGS]
    whole = {path.stem: path.read_text() for path in sorted(FOLDER.glob("*.txt"))}
    before, after = re.split(r"13\. Use with.*?(?=14\. Revised)", whole["GPL-3.0"], flags=re.S)
    renamed = [re.sub("GNU general", "GNU Affero general", part, flags=re.I) for part in (before, after)]
    whole["AGPL-3.0"] = AFFERO.join(renamed)
    return [*notices, *TEXTS.items(), *whole.items()]


def _key(pair: str) -> int:
    """The hash that Spark's xxhash64 gives the two words of a pair."""
    seed = 42
    for word in pair.split():
        seed = xxhash.xxh64_intdigest(word.encode(), seed)
    return seed - 2**64 if seed >= 2**63 else seed


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out only once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _passages(marks: Column, template: Column, least: float) -> Column:
    """From every place where one can begin, the passage closest to the template, if it reaches ``least``.

    ``marks`` are the places of the template's word pairs.  Taking in another such pair next to a
    passage never makes it less similar, so passages begin and end where a run of them does.
    """
    size, longest = F.size(template["keys"]), F.floor(template["words"] * (2 - least) / least)
    shortest = F.floor(size * least / (2 - least))

    def edges(step: int) -> Column:
        def at_edge(m: Column, i: Column) -> Column:
            beside = F.when(i + step >= 0, F.get(marks, i + step)["at"])
            return F.struct(m["at"].alias("at"), i.alias("i"), (~beside.eqNullSafe(m["at"] + step)).alias("edge"))
        return F.filter(F.transform(marks, at_edge), lambda m: m["edge"])

    def closest(first: Column, ends: Column) -> Column:
        # Which end is best is judged with repeated pairs counted each time, which needs no sets.
        def ranked(last: Column) -> Column:
            count, length = last["i"] - first["i"] + 1, last["at"] - first["at"] + 1
            value = 2 * F.least(count, template["words"] - 1) / (length + template["words"] - 1)
            return F.struct(value.alias("value"), last["at"].alias("at"), last["i"].alias("i"))

        def compared(last: Column) -> Column:
            count, length = last["i"] - first["i"] + 1, last["at"] - first["at"] + 1
            own = F.transform(F.slice(marks, first["i"] + 1, count), lambda m: m["key"])
            return _with(F.size(F.array_distinct(own)), lambda shared: F.struct(
                (3 * shared - (length - count) - size).alias("weight"), template["name"].alias("name"),
                (2 * shared / (shared + length - count + size)).alias("dice"),
                first["at"].alias("first"), last["at"].alias("last")))
        near = F.filter(ends, lambda last: (last["at"] - first["at"]).between(shortest - 1, longest - 1))
        return _with(F.array_max(F.transform(near, ranked)), lambda last: F.when(last["value"] >= least - 0.1, compared(last)))

    def from_all(ends: Column) -> Column:
        # Runs lie two places apart or more, which bounds how many ends are near.
        near = lambda k: F.slice(ends, k + 1, (longest / 2).cast("int") + 1)
        return F.transform(edges(-1), lambda first, k: closest(first, near(k)))
    return F.filter(_with(edges(1), from_all), lambda p: p["dice"] >= least)


def _apart(passages: Column) -> Column:
    """The passages without those that overlap one of more weight.

    The weight is twice the shared word pairs, less those that only one side has.  So a
    whole licence outweighs the short notice inside it, and the right version a similar one.
    """
    def add(kept: Column, p: Column) -> Column:
        free = ~F.exists(kept, lambda k: (k["first"] <= p["last"]) & (p["first"] <= k["last"]))
        return F.when(free, F.concat(kept, F.array(p))).otherwise(kept)
    return F.aggregate(F.reverse(F.array_sort(passages)), F.filter(passages, lambda p: F.lit(False)), add)


def licenses(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Licences stated in every document: ``doc_id``, ``licenses``, ``best``, ``dice``.

    Passages of any length, across lines and paragraphs, are compared with the templates
    after normalisation (lower case, letters and digits only).  The Dice coefficient
    counts the distinct word pairs they share, twice, over those of the template and
    those of the passage.  ``licenses`` names the templates that a passage reaches
    ``least`` with, in alphabetical order; where passages overlap, only the one
    with the most in common counts.  ``best`` is the closest of all and ``dice`` its value.

    Equal values go to the later name.  Texts that are null, empty or without a licence
    have an empty array and nulls.  Repeated rows are each reported.  An empty table
    gives an empty result.
    """
    known = [{"name": name, "words": len(words_of(text)), "keys": [_key(pair) for pair in pairs_of(text)]}
             for name, text in templates()]
    table = F.from_json(F.lit(json.dumps(known)), "array<struct<name string, words int, keys array<bigint>>>")
    every = ", ".join(f"{key}L" for key in {key for t in known for key in t["keys"]})

    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = _with(words, lambda w: F.zip_with(
        w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.xxhash64(a, b)))
    placed = F.transform(pairs, lambda key, at: F.struct(key.alias("key"), at.alias("at")))
    marks = F.expr(f"filter(placed, m -> m.key in ({every}))")

    def needed(t: Column) -> Column:
        return least * F.size(t["keys"]) / (2 - least)

    def stated(marks: Column, own: Column) -> Column:
        def of(t: Column) -> Column:
            shared = F.when(F.size(own) >= needed(t), F.array_intersect(own, t["keys"]))
            return _with(shared, lambda s: F.when(F.size(s) >= needed(t), _with(
                F.filter(marks, lambda m: F.array_contains(s, m["key"])), lambda m: _passages(m, t, least))))
        return _apart(F.flatten(F.filter(F.transform(table, of), lambda p: p.isNotNull())))

    own = F.array_distinct(F.transform("marks", lambda m: m["key"]))
    best = F.array_max(F.transform("found", lambda p: F.struct(p["dice"], p["name"])))
    return (texts_of(docs).select("doc_id", placed.alias("placed")).select("doc_id", marks.alias("marks"))
            .select("doc_id", _with(own, lambda own: stated(F.col("marks"), own)).alias("found"))
            .select("doc_id", F.array_sort(F.array_distinct(F.transform("found", lambda m: m["name"])))
                    .alias("licenses"), best["name"].alias("best"), best["dice"].alias("dice")))
