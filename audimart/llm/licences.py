"""Licences named or quoted in documents, recognised sentence by sentence.

Texts are cut into sentences, whose normalised form (lower case, letters and
digits only) is looked up among
known licence sentences. A rule is a licence and the sentence identifiers that
state it, in order; it matches where a text's known sentences follow one
another in that order. Longer rules win over shorter ones they contain.

Known are MIT, Apache-2.0, BSD with two, three and four clauses, ISC, Unlicense,
MPL 1.1 and 2.0, CC BY, BY-SA and BY-NC 4.0, and all versions of the GNU GPL,
LGPL and AGPL 3.0. Texts of other licences give no match, or that of a known
licence whose sentences they repeat. The text of a GNU licence alone, without
a notice that allows later versions, counts as that version only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.llm.rows import free_name

# Known licence sentences by identifier, as they stand in licence texts and notices.
# One that starts with "..." may begin with any words, such as a holder's name.
# A tuple holds wordings that say the same.
SENTENCES: dict[str, str | tuple[str, ...]] = {
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    ),
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-2-licensed": "Licensed under the Apache License, Version 2.0.",
    "apache-2-the-license": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-2-compliance": "you may not use this file except in compliance with the License.",
    "gpl-free": "This program is free software:",
    "gnu-apply-program": "How to Apply These Terms to Your New Programs",
    "gnu-apply-library": "How to Apply These Terms to Your New Libraries",
    "gpl-1-text": "The General Public License applies to the Free Software Foundation's software and to any other program whose authors commit to using it.",
    "gpl-2-text": (
        "This General Public License applies to most of the Free Software Foundation's software and to any other program whose authors commit to using it."
    ),
    "gpl-3-text": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "lgpl-2-text": (
        "This license, the Library General Public License, applies to some specially designated Free Software Foundation software, and to any "
        "other libraries whose authors decide to use it."
    ),
    "lgpl-2.1-text": (
        "This license, the Lesser General Public License, applies to some specially designated software packages--typically libraries--of the "
        "Free Software Foundation and other authors who decide to use it."
    ),
    "lgpl-3-text": (
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public "
        "License, supplemented by the additional permissions listed below."
    ),
    "agpl-3-text": (
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to "
        "ensure cooperation with the community in the case of network server software."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    ),
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution."
    ),
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-advertising-us": "All advertising materials mentioning features or use of this software must display the following acknowledgment:",
    "bsd-endorsement": "... be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies."
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies."
    ),
    "unlicense-released": "This is free and unencumbered software released into the public domain.",
    "mpl-1.1-contents": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");',
    "mpl-2-source": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
}

# Rules: licence identifier and the sentences that state it, in order.
RULES = [
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-2-licensed",)),
    ("Apache-2.0", ("apache-2-the-license", "apache-2-compliance")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-3-or-later")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising-us", "bsd-endorsement")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("Unlicense", ("unlicense-released",)),
    ("MPL-1.1", ("mpl-1.1-contents",)),
    ("MPL-2.0", ("mpl-2-source",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    # Whole GNU texts end with a notice to copy, which says nothing about the text's own use.
    ("GPL-1.0-only", ("gpl-1-text", "gnu-apply-program", "gpl-free", "gpl-terms", "version-1-or-later")),
    ("GPL-2.0-only", ("gpl-2-text", "gnu-apply-program", "gpl-free", "gpl-terms", "version-2-or-later")),
    ("GPL-3.0-only", ("gpl-3-text", "gnu-apply-program", "gpl-free", "gpl-3-or-later")),
    ("LGPL-2.0-only", ("lgpl-2-text", "gnu-apply-library", "library-gpl-terms", "version-2-or-later")),
    ("LGPL-2.1-only", ("lgpl-2.1-text", "gnu-apply-library", "lgpl-terms", "version-2.1-or-later")),
    ("AGPL-3.0-only", ("agpl-3-text", "gnu-apply-program", "gpl-free", "agpl-3-or-later")),
]

# GNU licences: start of their sentence identifiers, licence, name and versions.
_GNU = [
    ("gpl", "GPL", "GNU General Public License", ("1", "2", "3")),
    ("library-gpl", "LGPL", "GNU Library General Public License", ("2",)),
    ("lgpl", "LGPL", "GNU Lesser General Public License", ("2", "2.1", "3")),
    ("agpl", "AGPL", "GNU Affero General Public License", ("3",)),
]


def _add_gnu_notices() -> None:
    """Sentences and rules of the usual notices, which differ in name, version and a comma or semicolon."""
    for key, short, name, versions in _GNU:
        terms, publisher = "you can redistribute it and/or modify it under the terms of the", "as published by the Free Software Foundation"
        SENTENCES[f"{key}-terms"] = f"{terms} {name} {publisher};"
        for version in versions:
            licence = f"{short}-{version if '.' in version else version + '.0'}"
            later = f"either version {version}{'' if version == '1' else ' of the License'}, or (at your option) any later version."
            SENTENCES[f"version-{version}-or-later"] = later
            SENTENCES[f"version-{version}-only"] = f"version {version} of the License."
            SENTENCES[f"{key}-{version}-or-later"] = f"{terms} {name} {publisher}, {later}"
            only = {
                "work": f"This work is licensed under the {name}, version {version}.",
                "only": f"{terms} {name} {publisher}, version {version} of the License.",
                "only-short": f"{terms} {name} {publisher}, version {version}.",
                "only-first": f"{terms} {name} version {version} {publisher}.",
                "only-of": f"{terms.removesuffix(' the')} version {version} of the {name} {publisher}.",
            }
            SENTENCES.update({f"{key}-{version}-{form}": text for form, text in only.items()})
            RULES.extend((f"{licence}-only", (f"{key}-{version}-{form}",)) for form in only)
            RULES.append((f"{licence}-only", (f"{key}-terms", f"version-{version}-only")))
            RULES.append((f"{licence}-or-later", (f"{key}-{version}-or-later",)))
            RULES.append((f"{licence}-or-later", (f"{key}-terms", f"version-{version}-or-later")))
            if f"{key}-{version}-text" in SENTENCES:
                RULES.append((f"{licence}-only", (f"{key}-{version}-text",)))


# How notices in one's own words call a licence.
_NAMES = {
    "MIT": ["MIT", "MIT License", "MIT Licence"],
    "Apache-2.0": ["Apache 2.0", "Apache-2.0", "Apache 2.0 License", "Apache License 2.0", "Apache License v2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "MPL-2.0": ["MPL 2.0", "MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, Version 2.0"],
}


def _add_own_words() -> None:
    """One sentence identifier and rule per licence for notices such as "This project is licensed under the MIT License"."""
    names = dict(_NAMES)
    for _, short, name, versions in _GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            forms = [f"{name}{link}{number}" for link in (" v", " version ") for number in {version, full}]
            names.setdefault(f"{short}-{full}-only", []).extend([*forms, f"{short} v{version}", f"{short}-{full}", f"GNU {short} v{version}"])
    for licence, called in names.items():
        SENTENCES[f"{licence.lower()}-own-words"] = tuple(f"Licensed under {name}" for name in called)
        RULES.append((licence, (f"{licence.lower()}-own-words",)))


_add_gnu_notices()
_add_own_words()

# Normalised notices in one's own words; what they have in common with others is the name in the middle.
_OWN_WORDS = re.compile(
    r"(?:(?:this|the) (?:project|software|library|program|package|code|repository|work) is |it is )?"
    r"(?:licensed|released|distributed|available) under (?:the )?(.+?)(?: see (?:the )?licen[cs]e\b.*)?"
)
_SENTENCE_END = re.compile(r"(?<=[.:;!?])\s+|\n\s*\n")
_BLANKS = bytes(c if chr(c) in "abcdefghijklmnopqrstuvwxyz0123456789" else 32 for c in range(256))


def normalised(sentence: str) -> str:
    return b" ".join(sentence.lower().encode("ascii", "replace").translate(_BLANKS).split()).decode()


class LicenceScanner:
    """Known sentences and rules, ready to match texts."""

    def __init__(self, sentences: dict[str, str | tuple[str, ...]] = SENTENCES, rules: list[tuple[str, tuple[str, ...]]] = RULES):
        self._known, self._endings = {}, {}
        for name, texts in sentences.items():
            for text in (texts,) if isinstance(texts, str) else texts:
                # Where two identifiers share a wording, the first has it.
                (self._endings if text.startswith("...") else self._known).setdefault(normalised(text), name)
        self._rules = sorted(rules, key=lambda rule: -len(rule[1]))
        self._longest = max(map(len, self._known), default=0) + 3

    def _name(self, sentence: str) -> str | None:
        """The identifier of a normalised sentence, which may stand behind a list mark such as "1)", "(a)" or "ii)".

        Notices in one's own words are looked up as "licensed under" and the licence's name.
        """
        name = self._known.get(sentence)
        if not name and 0 < (mark := sentence.find(" ", 0, 3)):
            name = self._known.get(sentence[mark + 1 :])
        if not name and " under " in sentence:
            notice = _OWN_WORDS.fullmatch(sentence)
            name = self._known.get(f"licensed under {notice[1]}") if notice else None
        return name

    def sentences(self, text: str) -> list[str]:
        """Identifiers of the known sentences of a text, in order.

        A sentence may be wrapped over lines; one on a line of its own counts
        too where the line before does not end a sentence.
        """
        found = []
        for sentence in _SENTENCE_END.split(text):
            lines = [line for line in map(normalised, sentence.split("\n")) if line]
            at, left = 0, sum(map(len, lines)) + len(lines) - 1
            while at < len(lines):
                # Longer rests are not joined, so time stays linear in texts without sentence ends.
                name, end = self._name(" ".join(lines[at:])) if left <= self._longest else None, len(lines)
                if not name:
                    name, end = self._name(lines[at]), at + 1
                if name:
                    found.append(name)
                left -= len(lines[at]) + 1
                at = end
            if lines and not name:
                whole = " ".join(lines)
                found.extend(name for ending, name in self._endings.items() if whole.endswith(ending))
        return found

    def scan(self, text: str | None) -> list[tuple[str, list[str]]]:
        """Licences stated in a text, with the sentences that state each, in order."""
        names, found, at = self.sentences(text or ""), [], 0
        while at < len(names):
            for licence, wanted in self._rules:
                if tuple(names[at : at + len(wanted)]) == wanted:
                    found.append((licence, list(wanted)))
                    at += len(wanted)
                    break
            else:
                at += 1
        return found


def licence_matches(docs: DataFrame, text_col: str = "text", column: str = "licences", scanner: LicenceScanner | None = None) -> DataFrame:
    """``docs`` without the text, with the licences each whole text states.

    ``column`` is an array of structs ``licence, sentences``, in order of
    appearance and empty for null, empty and other texts. A column of that name
    is replaced; other columns pass unchanged.
    """
    scanner = scanner or LicenceScanner()
    source = free_name(docs, "source_text")
    kept = [c for c in docs.columns if c.lower() not in (text_col.lower(), column.lower())]
    kind = pa.list_(pa.struct([("licence", pa.string()), ("sentences", pa.list_(pa.string()))]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"licence": a, "sentences": b} for a, b in scanner.scan(t)] for t in batch.column(source).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(found, kind)], [*kept, column])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), f"`{column}` array<struct<licence: string, sentences: array<string>>>"])
    return docs.select(*kept, F.col(text_col).alias(source)).mapInArrow(scanned, schema)
