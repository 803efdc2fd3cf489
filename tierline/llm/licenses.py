"""License scans by template matching.

A template is a notice in the markup of license lists: ``<<beginOptional>>`` and
``<<endOptional>>`` enclose wording that may be absent, ``<<var;name=...;words=2-8>>``
stands for that many words of any kind.  Each template is compiled into a token
automaton, which accepts a run of words only if all other wording is there,
word for word.  Case and punctuation do not matter.

Short phrases that name a license without a full notice are counted besides.
Null and empty texts have no words and no matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.words import plain_bytes

#: Phrases that hint at a license, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _gnu(version: str, kind: str = "") -> tuple[str, ...]:
    """Notices of a GNU license as files and pages carry them, and the head of the license itself."""
    name, by = f"GNU {kind}General Public License", "as published by the Free Software Foundation"
    grant = "redistribute it and/or modify it under the terms of"
    rest = ("<<beginOptional>>, or (at your option) any later version<<endOptional>>"
            "<<beginOptional>>. <<var;name=work;words=2-8>> distributed in the hope that it will be useful, but WITHOUT ANY"
            " WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
            f" See the {name} for more details<<endOptional>>")
    return (
        f"{grant} the {name} {by}, <<beginOptional>>either <<endOptional>>version {version}"
        f"<<beginOptional>> of the License<<endOptional>>{rest}",
        f"{grant} the {name} version {version}<<beginOptional>>, {by}<<endOptional>>{rest}",
        f"{grant} version {version} of the {name}<<beginOptional>> {by}<<endOptional>>{rest}",
        f"licensed under the <<beginOptional>>terms of the <<endOptional>>{name}<<beginOptional>> {by}<<endOptional>>,"
        f" <<beginOptional>>either <<endOptional>>version {version}",
        f"{name} Version {version}, <<var;name=date;words=2-3>> Copyright (C) <<var;name=years;words=1-3>>"
        " Free Software Foundation")


#: Notices and license texts as they stand in files and on pages, by label.
TEMPLATES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0"
                  "<<beginOptional>> (the \"License\"); you may not use this file except in compliance"
                  " with the License<<beginOptional>>. You may obtain a copy of the License at"
                  " <<var;name=address;words=5-9>> Unless required by applicable law or agreed to in writing, software"
                  " distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR"
                  " CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language"
                  " governing permissions and limitations under the License<<endOptional>><<endOptional>>",
                  "Apache License Version 2.0, January 2004 <<var;name=address;words=0-6>> TERMS AND CONDITIONS FOR USE,"
                  " REPRODUCTION, AND DISTRIBUTION"),
    "mit": "<<beginOptional>>Released <<endOptional>><<beginOptional>>Licensed <<endOptional>>"
           "under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of"
                " <<var;name=work;words=1-8>> to deal in the Software without restriction, including without"
                " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
                " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject"
                " to the following conditions: The above copyright notice and this permission notice"
                "<<beginOptional>> (including the next paragraph)<<endOptional>> shall be included in all copies or"
                " substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY"
                " KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS"
                " FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;name=holder;words=1-12>> BE"
                " LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
                " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN"
                " THE SOFTWARE",
    "isc": "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any"
           " purpose with or without fee is hereby granted, provided that the above copyright notice and this"
           " permission notice appear in all copies",
    "gpl-2.0": _gnu("2"),
    "gpl-3.0": _gnu("3"),
    "lgpl-2.0": _gnu("2", "Library "),
    "lgpl-2.1": _gnu("2.1", "Lesser "),
    "lgpl-3.0": _gnu("3", "Lesser "),
    "agpl-3.0": _gnu("3", "Affero "),
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
               "<<beginOptional>>. If a copy of the MPL was not distributed with this file, You can obtain one at"
               " <<var;name=address;words=4-8>><<endOptional>>",
    "cc-by-4.0": "Licensed under <<beginOptional>>a <<endOptional>>CC BY 4.0",
    "cc-by-nc-4.0": "Licensed under <<beginOptional>>a <<endOptional>>CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under <<beginOptional>>a <<endOptional>>CC BY-SA 4.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
           " that the following conditions are met: <<beginOptional>>1. <<endOptional>>Redistributions of source code"
           " must retain the above copyright notice, this list of conditions and the following disclaimer."
           " <<beginOptional>>2. <<endOptional>>Redistributions in binary form must reproduce the above copyright"
           " notice, this list of conditions and the following disclaimer in the documentation and/or other materials"
           " provided with the distribution. <<beginOptional>><<beginOptional>>3. <<endOptional>>"
           "<<var;name=holder;words=1-20>> may be used to endorse or promote products derived from this software"
           " without specific prior written permission. <<endOptional>>THIS SOFTWARE IS PROVIDED BY"
           " <<var;name=holder;words=1-12>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES",
    "copyright": "Copyright <<beginOptional>>(c) <<endOptional>><<var;name=holder;words=1-8>> All rights reserved",
}

_MARKUP = re.compile(r"<<beginOptional>>|<<endOptional>>|<<var;[^>]*?words=(\d+)-(\d+)>>|[^<]+|<")
_MATCHES = "array<struct<label: string, start: long, end: long, phrase: boolean>>"


class Automaton:
    """Nondeterministic automaton over words, compiled from one template."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []  # what leads from state i to i + 1; None: any word
        self.skips: list[tuple[int, int]] = []  # states that may be passed over
        self.required: list[bytes] = []
        depth: list[int] = []
        for part in _MARKUP.finditer(template):
            if part[0] == "<<beginOptional>>":
                depth.append(len(self.words))
            elif part[0] == "<<endOptional>>":
                self.skips.append((depth.pop(), len(self.words)))
            elif part[1]:
                least, most = int(part[1]), int(part[2])
                self.words += [None] * most
                self.skips += [(len(self.words) - k, len(self.words)) for k in range(most - least, 0, -1)]
            else:
                found = plain_bytes(part[0]).split()
                self.words += found
                self.required += found if not depth else []
        if depth:
            raise ValueError("an optional region has no end")
        self.first = {self.words[s] for s in self._open({0}) if s < len(self.words)}

    def _open(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            at = todo.pop()
            for a, b in self.skips:
                if a == at and b not in states:
                    states.add(b)
                    todo.append(b)
        return states

    def match(self, words: list[bytes], at: int) -> int | None:
        """Where the longest run that begins at a word ends, None if none is accepted."""
        states, end = self._open({0}), None
        while states:
            if len(self.words) in states:
                end = at
            if at == len(words):
                break
            states = self._open({s + 1 for s in states if s < len(self.words)
                                 and self.words[s] in (None, words[at])})
            at += 1
        return end


class Scanner:
    """All templates and phrases; looks closely only at texts with the words that one needs."""

    def __init__(self, templates: dict[str, str | tuple[str, ...]] = TEMPLATES, phrases: dict[str, str] = PHRASES):
        self.automata = [(label, Automaton(t)) for label, of in templates.items() for t in ([of] if isinstance(of, str) else of)]
        self.rarest = [max(a.required, key=len) for _, a in self.automata]
        self.phrases = {f" {p} ".encode(): label for p, label in phrases.items()}

    def scan(self, text: str | None) -> tuple[int, list[dict]]:
        plain = plain_bytes(text)
        words = plain.split()
        line, found = None, []
        for phrase, label in self.phrases.items():
            if phrase[1:].split(b" ")[0] not in plain:
                continue
            line = line or b" " + b" ".join(words) + b" "
            size, at, seen, upto = phrase.count(b" ") - 1, line.find(phrase), 0, 0
            while at >= 0:
                seen += line.count(b" ", upto, at)
                upto = at
                found.append({"label": label, "start": seen, "end": seen + size, "phrase": True})
                at = line.find(phrase, at + 1)
        for (label, automaton), rarest in zip(self.automata, self.rarest):
            if rarest in plain:
                at = 0
                while at < len(words):
                    end = automaton.match(words, at) if words[at] in automaton.first else None
                    if end:
                        found.append({"label": label, "start": at, "end": end, "phrase": False})
                    at = end or at + 1
        return len(words), found


def find_licenses(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add ``n_words`` and ``licenses`` to ``docs``, which needs ``text``.

    ``licenses`` lists each match with its label, first word, the word after its
    last (from 0), and whether it is a phrase.  Columns of these names are replaced.
    """
    @F.pandas_udf(f"n_words long, licenses {_MATCHES}")
    def look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates, phrases)
        for texts in batches:
            yield pd.DataFrame([scanner.scan(t) for t in texts], columns=["n_words", "licenses"])

    return (docs.drop("n_words", "licenses").withColumn("_found", look.asNondeterministic()("text"))
            .select("*", "_found.*").drop("_found"))
