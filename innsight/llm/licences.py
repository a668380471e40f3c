"""Licence notices in texts, by phrases and by templates.

A template is the wording of a notice with marked regions: ``[[...]]`` may be left
out, ``{{n}}`` stands for up to ``n`` words of the user's own, such as a name.  It is
compiled to an automaton over words.  A text has the notice if somewhere every
mandatory word follows in order, with nothing else between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices by label: the usual wording, with optional and replaceable regions.
TEMPLATES = {
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        [[this file|these files]] except in compliance with the License. You may obtain a copy of the License at
        [[http|https]] www.apache.org/licenses/LICENSE-2.0""",
    "bsd-notice": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [[1|a]] Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. [[2|b]] Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution""",
    "cc-by-4.0-notice": """This {{3}} is licensed under [[a|the]] Creative Commons Attribution 4.0
        [[International]] [[License|Licence]]""",
    "gpl-3.0-notice": """{{8}} is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        [[(at your option)]] any later version""",
    "isc-notice": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies""",
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        [[(including the next paragraph)]] shall be included in all copies or substantial portions of the Software""",
}

#: Notices of one sentence: what follows an opening such as "Licensed under".
OPENINGS = ("licensed under", "released under", "distributed under", "available under")
SENTENCES = {
    "apache-2.0-sentence": "[[the]] Apache License, [[Version]] 2.0",
    "gpl-2.0-sentence": "[[the]] GNU General Public License, version 2",
    "gpl-3.0-sentence": "[[the]] GNU General Public License, version 3",
    "mit-sentence": "[[the|an]] MIT License",
} | {f"cc-{terms}-{version}-sentence": f"[[a|the]] CC {terms} {version}"
     for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd") for version in ("3.0", "4.0")}

BREAKS = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in range(256)).lower()
RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8").translate(BREAKS).split()


class Template:
    """Word automaton of one notice: ``steps[i]`` has the words that lead on from state ``i``.

    A step is ``(word, next state)``; the word None stands for any word, and steps in
    ``skips`` take no word.
    """

    def __init__(self, text: str):
        self.steps: list[list[tuple[bytes | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        runs: list[list[bytes]] = [[]]
        for part in re.split(r"(\[\[.*?\]\]|\{\{\d+\}\})", text, flags=re.S):
            if part.startswith("{{"):
                begin, n = len(self.steps) - 1, int(part[2:-2])
                for _ in range(n):
                    self.add(None)
                for state in range(begin, begin + n):
                    self.skips[state].append(begin + n)
                runs.append([])
            elif part.startswith("[["):
                begin, ends = len(self.steps) - 1, []
                for choice in part[2:-2].split("|"):
                    words = words_of(choice)
                    self.grow()
                    self.skips[begin].append(len(self.steps) - 1)
                    for word in words:
                        self.add(word)
                    ends.append(len(self.steps) - 1)
                self.grow()
                for state in (begin, *ends):
                    self.skips[state].append(len(self.steps) - 1)
                runs.append([])
            else:
                for word in words_of(part):
                    self.add(word)
                    runs[-1].append(word)
        self.longest = max(runs, key=len)
        self.lead = sum(len(r) for r in runs[: runs.index(self.longest)])
        self.free = sum(map(int, re.findall(r"\{\{(\d+)\}\}", text))) + len(words_of(text))

    def grow(self) -> None:
        self.steps.append([])
        self.skips.append([])

    def add(self, word: bytes | None) -> None:
        self.grow()
        self.steps[-2].append((word, len(self.steps) - 1))

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that lie behind steps without a word."""
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def accepts(self, words: list[bytes]) -> bool:
        """Whether some start of ``words`` is the notice."""
        states = self.reach({0})
        for word in words:
            if len(self.steps) - 1 in states:
                return True
            states = self.reach({to for s in states for w, to in self.steps[s] if w is None or w == word})
            if not states:
                return False
        return len(self.steps) - 1 in states

    def found(self, words: list[bytes], joined: bytes) -> bool:
        """Whether the notice stands anywhere; tried only around its longest mandatory passage."""
        wanted = b" " + b" ".join(self.longest) + b" "
        return any(self.accepts(words[start: at + self.free + 1])
                   for at in places(joined, wanted) for start in range(max(0, at - self.free), at + 1))


def places(joined: bytes, wanted: bytes) -> list[int]:
    """Word positions at which ``wanted`` stands in the joined words."""
    found, at, word, seen = [], joined.find(wanted), 0, 0
    while at >= 0:
        word, seen = word + joined.count(b" ", seen, at), at
        found.append(word)
        at = joined.find(wanted, at + 1)
    return found


def all_templates() -> dict[tuple[str, str], Template]:
    """Every notice by its label and the opening it needs, if any."""
    found = {(label, ""): Template(text) for label, text in TEMPLATES.items()}
    return found | {(label, opening): Template(f"{opening} {text}") for label, text in SENTENCES.items() for opening in OPENINGS}


def scan(text: str, templates: dict[tuple[str, str], Template]) -> tuple:
    """Licence facts of one text, in the order of the result's columns.

    The score is 1 if a whole notice was found, a half for a phrase alone, else 0.
    """
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    base = [(at, label) for phrase, label in PHRASES.items() for at in places(joined, f" {phrase} ".encode())]
    named = {label for _, label in base}
    openings = {"", *(o for o in OPENINGS if f" {o} ".encode() in joined)}
    notices = {label for (label, opening), t in templates.items() if opening in openings and t.found(words, joined)}
    starts = [at for at, _ in base]
    return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(named)),
            ",".join(sorted(named | notices)), 1.0 if notices else 0.5 if named else 0.0)


def licence_notices(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices of every whole text; null counts as empty.

    Repeated rows give repeated results; other columns of ``documents`` play no part.
    """

    @F.pandas_udf(RESULT)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        templates = all_templates()
        names = [column.split()[0] for column in RESULT.split(", ")]
        for batch in batches:
            table = pd.DataFrame([scan(t, templates) for t in batch], columns=names)
            yield table.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", scanned(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
