"""Licences of documents, recognised sentence by sentence.

Each sentence with a legal term is normalised (lower case, words only) and looked
up among the known sentences of licence texts and notices, which gives it an
identifier. The identifiers of a document, in text order, are then matched
against ordered licence rules: a rule claims the sentences it matches, so the
whole text of a licence wins over a part of it. Sentences with a legal term that
no pattern knows are reported too, since they may hold a licence of their own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sentence without any of these is looked at only for known wordings, not reported as unknown.
LEGAL_TERMS = (
    "license", "licence", "licensing", "copyright", "all rights reserved", "warranty", "warranties", "redistribut",
    "public domain", "permission", "liable", "creative commons", "under cc", "under the terms of", "under mit", "gpl",
)
#: Every known wording and every legal term holds one of these. They are single words, as signs of comments may stand between two.
SEARCHED = (
    "licens", "licenc", "under", "copyright", "(c)", "©", "reserved", "warrant", "redistribut", "domain", "permission", "liable",
    "commons", "gpl", "advertising",
)

_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)?(?: version| v)?(?: ?v?(?P<{0}v>\d+(?:\.\d+)*))"
    r"(?: of the license)?(?P<{0}later>\+| or (?:at your option )?(?:any )?(?:later|newer)(?: version)?)?(?: only)?"
)
#: Licence names in normalised sentences, each with its short name. Versioned ones may be followed by a version.
VERSIONED_NAMES = {
    r"gnu affero general public license|(?:gnu )?agpl": "AGPL",
    r"gnu (?:lesser|library) general public license|(?:gnu )?lgpl": "LGPL",
    r"gnu general public license|(?:gnu )?gpl": "GPL",
    r"gnu free documentation license|gfdl": "GFDL",
    r"apache(?: software)?(?: license)?": "Apache",
    r"mozilla public license|mpl": "MPL",
    r"eclipse public license|epl": "EPL",
    r"boost software license|bsl": "BSL",
    r"creative commons zero|cc0": "CC0",
    r"(?:creative commons|cc) (?:attribution|by)(?P<{0}terms>(?: (?:nc|sa|nd|non ?commercial|share ?alike|no ?deriv(?:ative)?s))*)": "CC-BY",
}
PLAIN_NAMES = {
    r"(?:mit|expat)(?: license)?": "MIT",
    r"(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)(?: license)?": "BSD-2-Clause",
    r"(?:bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd)(?: license)?": "BSD-3-Clause",
    r"bsd(?: license)?": "BSD",
    r"isc(?: license)?": "ISC",
    r"zlib(?: license)?": "Zlib",
    r"unlicense": "Unlicense",
}
GNU = ("GPL", "LGPL", "AGPL", "GFDL")

_ANY_NAME = "(?:the |an? )?(?:" + "|".join(
    [f"(?:{re.sub(r'[?]P<[^>]*>', '?:', name)})(?:{re.sub(r'[?]P<[^>]*>', '?:', _VERSION)})?" for name in VERSIONED_NAMES]
    + list(PLAIN_NAMES)) + ")(?: international| unported| generic)?(?: license)?"
_NAMES = rf"{_ANY_NAME}(?: (?:and|or|and or) {_ANY_NAME})*"
#: Words after which a sentence does not say that something is under a licence.
_DENIED = r"(?:(?:not|no|never|none|nothing|neither|nor|unlike|if|whether)\b|that\s+(?:is|are|may|can)\b)"
#: What is licensed, as far as it stands on the same line, so that no line of a list takes in the next.
_LICENSED = rf"(?:(?:(?!{_DENIED})\S++\x20)*?(?:is|are|may be|can be) )?"
_SUBJECT = r"(?:(?:this|the|all|our|its) (?:\S+ ){1,4}?(?:is|are|may be|can be) )?"

#: Identifier and normalised wording of each known sentence. NAMES stands for one or more licence names, GAP for any words,
#: such as a list of contributors of any length.
SENTENCES = {
    "Named": (
        _LICENSED + r"(?:free software you can redistribute it and or modify it |(?:dual |double |also )?(?:licensed|released|"
        r"distributed|published|available|made available|used|provided|redistributed) )under (?:(?:the )?terms (?:and conditions )?of )?"
        r"(?:either )?NAMES(?: the license you may not use this (?:file|work|software) except in compliance with the license)?"
        r"|spdx license identifier NAMES|license NAMES"),
    "ApacheCopy": r"you may obtain a copy of the license at .{1,200}",
    "ApacheWarranty": (
        r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an "
        r"as is basis without warranties or conditions of any kind either express or implied"),
    "ApacheTerms": r"see the license for the specific language governing permissions and limitations under the license",
    "GnuWarranty": (
        r"this (?:program|library|software|file) is distributed in the hope that it will be useful but without any warranty "
        r"without even the implied warranty of merchantability or fitness for a particular purpose"),
    "GnuDetails": r"see the gnu (?:\w+ )?general public license for more details",
    "GnuCopy": r"you should have received a copy of the gnu (?:\w+ )?general public license along with this .{1,200}",
    "MitGrant": (
        r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        r"files the software to deal in the software without restriction including without limitation the rights to use copy modify "
        r"merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        r"furnished to do so(?: subject to the following conditions)?"),
    "MitNotice": (
        r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or "
        r"substantial portions of the software"),
    "MitWarranty": (
        r"the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
        r"of merchantability fitness for a particular purpose and non ?infringement"),
    "MitLiability": r"in no event shall GAP be liable for any claim damages or other liability .{1,300}",
    "BsdGrant": (
        r"redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        r"conditions are met"),
    "BsdSource": (
        r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    "BsdBinary": (
        r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        r"disclaimer in the documentation and or other materials provided with the distribution"),
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display .{1,300}",
    "BsdEndorsement": r"neither the names? of GAP without specific prior written permission",
    "BsdWarranty": r"this software is provided by GAP as is and any express or implied warranties GAP are disclaimed",
    "BsdLiability": r"in no event shall GAP be liable for any direct indirect incidental .{1,800}",
    "IscGrant": (
        r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
        r"(?P<notice> provided that the above copyright notice and this permission notice appear in all copies)?"),
    "IscWarranty": r"the software is provided as is and the author disclaims all warranties .{1,300}",
    "IscLiability": r"in no event shall the author be liable for any special direct .{1,500}",
    "PublicDomain": (
        _SUBJECT + r"(?:free and unencumbered software )?(?:released|dedicated|placed|in|donated)(?: (?:in)?to)? the public domain"),
    "AllRights": r"(?:copyright GAP )?all rights reserved",
    "Copyright": r"copyright(?: copyright)? (?:\d{4}|by)\b.{0,200}?",
}

#: Sequences of sentences and the licence each means, in order; "?" marks a sentence that may lack. Named sentences tell it themselves.
RULES = (
    ("Copyright? AllRights? BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement BsdWarranty BsdLiability", "BSD-4-Clause"),
    ("Copyright? AllRights? BsdGrant BsdSource BsdBinary BsdEndorsement BsdWarranty BsdLiability", "BSD-3-Clause"),
    ("Copyright? AllRights? BsdGrant BsdSource BsdBinary BsdWarranty BsdLiability", "BSD-2-Clause"),
    ("Copyright? AllRights? MitGrant MitNotice MitWarranty MitLiability", "MIT"),
    ("Copyright? AllRights? MitGrant MitWarranty MitLiability", "MIT-0"),
    ("Copyright? AllRights? IscGrant IscWarranty IscLiability", "ISC"),
    ("Copyright? AllRights? Named ApacheCopy? ApacheWarranty? ApacheTerms? GnuWarranty? GnuDetails? GnuCopy?", None),
    ("Copyright? AllRights? BsdGrant", "BSD"),
    ("Copyright? AllRights? MitGrant", "MIT"),
    ("Copyright? AllRights? IscGrant", "ISC"),
    ("PublicDomain", "public-domain"),
    ("Copyright? AllRights", "all-rights-reserved"),
)

def _filled(pattern: str) -> str:
    """The pattern with its gaps. A gap ends where the sentence begins anew, so each part of a text is looked through once."""
    start = pattern.split(" GAP")[0].removeprefix("(?:")
    return pattern.replace("GAP", f"(?:(?!{start}).)+?")


# Words of a pattern may stand on different lines; a sentence begins and ends with a line or at a full stop.
_spread = lambda pattern: pattern.replace("NAMES", f"({_NAMES})").replace(" ?", r"\s*").replace(" ", r"\s+")
# Wordings with gaps come last, so that a gap never takes in another known sentence. Licence names may be followed by more on their line.
_WORDINGS = [*SENTENCES.items(), ("Named", rf"(?:{SENTENCES['Named']})(?!\x20(?:in)?compatible\b)(?P<more>\x20[^\n]+)")]
_KNOWN = [(name, re.compile(rf"^(?:{_spread(_filled(p))})$", re.M | re.S)) for name, p in sorted(_WORDINGS, key=lambda s: ".{" in s[1] or "GAP" in s[1])]
_MORE = re.compile(rf"(?<!\bnot )\b(?:under|or) ({_NAMES})(?!\S| (?:in)?compatible\b)")
_DENIED_BEFORE = re.compile(rf"\b{_DENIED}[^\n]*\n\Z")
_UNDER = re.compile(rf"\bunder {_ANY_NAME}(?!\S)")
_NAME = [(re.compile(rf"\b(?:{name.format('')})(?:{_VERSION.format('')})?(?!\w)"), short) for name, short in VERSIONED_NAMES.items()] + [
    (re.compile(rf"\b(?:{name})\b"), short) for name, short in PLAIN_NAMES.items()]
_RULES = [(re.compile("".join(f"(?:{s.rstrip('?')} ){'?' if s.endswith('?') else ''}" for s in rule.split())), licence)
          for rule, licence in RULES]
_BREAK = re.compile(r"[.!?](?=\s|$)|:(?=[^\S\n]*\n)|\n[^\S\n]*(?=\n)")
_WORD = re.compile(r"\w+(?:\.\d+)*\+?")


class Sentence(NamedTuple):
    """A sentence with a legal term: its place in the text, its identifier (null if unknown) and the licences it names."""

    start: int
    end: int
    id: str | None
    names: tuple[str, ...] = ()


def normalised(sentence: str) -> str:
    """The words of each line in lower case, one space apart; signs of comments and quotes go, line breaks stay."""
    plain = sentence.lower().replace("licence", "license").replace("(c)", " copyright ").replace("©", " copyright ")
    return "\n".join(" ".join(_WORD.findall(line)) for line in plain.split("\n"))


def license_names(sentence: str) -> tuple[str, ...]:
    """Short names, with versions, of the licences that a normalised sentence names, in order."""
    found, rest = [], re.sub(r"\s+", " ", sentence)
    for pattern, short in _NAME:
        for m in pattern.finditer(rest):
            parts = m.groupdict()
            version, name = parts.get("v"), short
            for sign, word in (("-NC", r"\bn(?:c\b|on)"), ("-SA", r"\bs(?:a\b|hare)"), ("-ND", r"\bn(?:d\b|o ?d)")):
                name += sign if re.search(word, parts.get("terms") or "") else ""
            if version:
                name += f"-{version}" if "." in version else f"-{version}.0"
                name += ("-or-later" if parts["later"] else "-only") if short in GNU else ""
            found.append((m.start(), name))
        rest = pattern.sub(lambda m: "#" * len(m.group()), rest)
    return tuple(name for _, name in sorted(found))


def _named(sentence: re.Match) -> tuple[str, ...]:
    """The licences that a sentence puts something under, but no name that only stands in its subject."""
    parts = sentence.groupdict()
    names = [part for part in sentence.groups() if part and part != parts.get("more")]
    return tuple(name for part in [*names, *(m[1] for m in _MORE.finditer(parts.get("more") or ""))] for name in license_names(part))


def legal_sentences(text: str | None) -> list[Sentence]:
    """Every sentence of a text that is known, holds a legal term or names a licence that something is under, in order."""
    found: list[Sentence] = []
    if not text or not _may_be_legal(text):
        return found
    start = 0
    for end in [*(m.end() for m in _BREAK.finditer(text)), len(text)]:
        raw, offset, start = text[start:end], start, end
        if _may_be_legal(raw):
            found += _recognised(raw, offset)
    return found


def _may_be_legal(text: str) -> bool:
    plain = text.lower()
    return any(word in plain for word in SEARCHED)


def _is_legal(plain: str) -> bool:
    """Whether a normalised text holds a legal term, also one that runs over two lines, or puts something under a licence."""
    line = plain.replace("\n", " ")
    return any(term in line for term in LEGAL_TERMS) or _UNDER.search(line) is not None


def _recognised(raw: str, offset: int) -> list[Sentence]:
    """All known sentences of a part of a text, which may be a list without full stops, and the legal text left between them."""
    plain = normalised(raw)
    breaks = [m.start() for m in re.finditer("\n", plain)]
    lines = [0, *(m.end() for m in re.finditer("\n", raw)), len(raw) + 1]

    def place(start: int, end: int) -> tuple[int, int]:
        return _trimmed(raw, lines[bisect_left(breaks, start)], lines[bisect_left(breaks, end) + 1] - 1, offset)

    found, rest = [], [(0, len(plain))]
    for name, pattern in _KNOWN:
        left = []
        for start, end in rest:
            for m in pattern.finditer(plain, start, end):
                if name == "Named" and _DENIED_BEFORE.search(plain, max(start, plain.rfind("\n", 0, max(0, m.start() - 1))), m.start()):
                    continue
                found.append(Sentence(*place(*m.span()), name, _named(m) if name == "Named" else ()))
                left.append((start, m.start()))
                start = m.end()
            left.append((start, end))
        rest = [(a, b) for a, b in left if not plain[a:b].isspace() and a < b]
    for start, end in rest:
        part = plain[start:end]
        if _is_legal(part):
            found.append(Sentence(*place(start + len(part) - len(part.lstrip()), start + len(part.rstrip())), None))
    return sorted(found, key=lambda s: s.start)


def _trimmed(raw: str, start: int, end: int, offset: int) -> tuple[int, int]:
    part = raw[start:end]
    return offset + start + len(part) - len(part.lstrip()), offset + start + len(part.rstrip())


def licenses(sentences: list[Sentence]) -> list[str]:
    """The licences that a text's sentences mean, each once, in text order."""
    known = [s for s in sentences if s.id]
    sequence = "".join(f"{s.id} " for s in known)
    found = []
    for rule, licence in _RULES:
        ends = [m.start() for m in re.finditer(" ", sequence)]
        for m in rule.finditer(sequence):
            first, last = bisect_left(ends, m.start()), bisect_left(ends, m.end())
            names = [licence] if licence else [n for s in known[first:last] for n in s.names]
            found += [(first, i, name) for i, name in enumerate(names)]
        sequence = rule.sub(lambda m: re.sub(r"\w+", "-", m.group()), sequence)
    return list(dict.fromkeys(name for *_, name in sorted(found)))


_SCHEMA = "licenses array<string>, sentences array<struct<start: bigint, end: bigint, id: string>>"
_SENTENCE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("id", pa.string())])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licenses`` and ``sentences`` of every whole text.

    ``licenses`` holds short names in text order, each once. ``sentences`` holds
    every sentence with a legal term: its place in code points (end exclusive) and
    its identifier, null if no pattern knows it. Both are empty for null and
    empty texts. Repeated rows are kept; columns other than ``doc_id`` and
    ``text`` are ignored.
    """

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = [legal_sentences(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([
                batch.column("doc_id"),
                pa.array([licenses(s) for s in found], pa.list_(pa.string())),
                pa.array([[{"start": s.start, "end": s.end, "id": s.id} for s in row] for row in found], pa.list_(_SENTENCE)),
            ], names=["doc_id", "licenses", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, {_SCHEMA}")


def license_digests(found: DataFrame) -> DataFrame:
    """Per document: licences joined by commas, counts of known and unknown legal sentences, and the known ones as id:start:end."""
    known = F.filter("sentences", lambda s: s["id"].isNotNull())
    return found.select(
        "doc_id", F.concat_ws(",", "licenses").alias("licenses"),
        F.size(known).cast("bigint").alias("n_known"),
        (F.size("sentences") - F.size(known)).cast("bigint").alias("n_unknown"),
        F.concat_ws(",", F.transform(known, lambda s: F.concat_ws(":", s["id"], s["start"], s["end"]))).alias("spans"))
