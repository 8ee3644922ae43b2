"""Rules that recognise licenses by their names, for texts given as lower-case words.

Names are written here as regular expressions over words joined by single spaces. Versions are written as in
``2 1`` for 2.1, since marks don't count as parts of words.
"""

from __future__ import annotations

from dataclasses import dataclass

#: How sure a label is: of a name with its version, a name alone, and a phrase that only hints at terms.
VERSIONED, NAMED, HINT = 3, 2, 1
CONFIDENCE = {VERSIONED: 1.0, NAMED: 0.8, HINT: 0.4}

VERSION = r"(?: licen[sc]e)?(?: v| version| v version)? ?"


@dataclass(frozen=True)
class Rule:
    """``pattern`` applies to the words from ``back`` words before ``keyword`` on; only where that word stands."""

    label: str
    keyword: str
    pattern: str
    priority: int
    back: int = 0
    base: bool = False


#: Phrases that are always reported, each with the word that it is looked up by.
BASE = [
    Rule("mit", "mit", "under the mit license", VERSIONED, back=2, base=True),
    Rule("apache-2", "apache", "apache license version 2", VERSIONED, base=True),
    Rule("cc-by-nc", "cc", "cc by nc", VERSIONED, base=True),
]

#: Families with numbered versions: label, first words, the rest of the name, versions.
FAMILIES = [
    ("gpl", "gnu", "gnu (?:general public licen[sc]e|gpl)", "1 2 3"),
    ("gpl", "gpl", "gpl", "1 2 3"),
    ("gpl", "general", "general public licen[sc]e", "1 2 3"),
    ("lgpl", "gnu", "gnu (?:(?:lesser|library) general public licen[sc]e|lgpl)", "2 2.1 3"),
    ("lgpl", "lgpl", "lgpl", "2 2.1 3"),
    ("lgpl", "lesser", "lesser general public licen[sc]e", "2 2.1 3"),
    ("agpl", "gnu", "gnu (?:affero general public licen[sc]e|agpl)", "1 3"),
    ("agpl", "agpl", "agpl", "1 3"),
    ("agpl", "affero", "affero general public licen[sc]e", "1 3"),
    ("gfdl", "gnu", "gnu free documentation licen[sc]e", "1.1 1.2 1.3"),
    ("gfdl", "gfdl", "gfdl", "1.1 1.2 1.3"),
    ("apache", "apache", "apache(?: software| public)?(?: licen[sc]e)?", "1 1.1 2"),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "1 1.1 2"),
    ("mpl", "mpl", "mpl", "1 1.1 2"),
    ("epl", "eclipse", "eclipse public licen[sc]e", "1 2"),
    ("epl", "epl", "epl", "1 2"),
    ("eupl", "european", "european union public licen[sc]e", "1 1.1 1.2"),
    ("eupl", "eupl", "eupl", "1 1.1 1.2"),
    ("cddl", "common", "common development and distribution licen[sc]e", "1 1.1"),
    ("cddl", "cddl", "cddl", "1 1.1"),
    ("cpl", "common", "common public licen[sc]e", "1"),
    ("osl", "open", "open software licen[sc]e", "1 1.1 2 2.1 3"),
    ("afl", "academic", "academic free licen[sc]e", "1.1 1.2 2 2.1 3"),
    ("artistic", "artistic", "artistic licen[sc]e", "1 2"),
    ("boost", "boost", "boost software licen[sc]e", "1"),
    ("ofl", "sil", "sil open font licen[sc]e", "1 1.1"),
    ("ofl", "ofl", "ofl", "1 1.1"),
    ("php", "php", "php licen[sc]e", "3 3.01"),
    ("python", "python", "python(?: software foundation)? licen[sc]e", "2"),
    ("psf", "psf", "psf licen[sc]e", "2"),
    ("zpl", "zope", "zope public licen[sc]e", "1.1 2 2.1"),
    ("lppl", "latex", "latex project public licen[sc]e", "1 1.1 1.2 1.3"),
    ("apsl", "apple", "apple public source licen[sc]e", "1 1.1 1.2 2"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", "1"),
    ("odbl", "open", "open (?:data commons open )?database licen[sc]e", "1"),
    ("odbl", "odbl", "odbl", "1"),
    ("cecill", "cecill", "cecill", "1 1.1 2 2.1"),
    ("w3c", "w3c", "w3c software(?: notice and)? licen[sc]e", "1 2"),
    ("ecl", "educational", "educational community licen[sc]e", "1 2"),
    ("rpl", "reciprocal", "reciprocal public licen[sc]e", "1.1 1.5"),
    ("bsl", "business", "business source licen[sc]e", "1 1.1"),
    ("sspl", "server", "server side public licen[sc]e", "1"),
    ("elastic", "elastic", "elastic licen[sc]e", "1 2"),
    ("upl", "universal", "universal permissive licen[sc]e", "1"),
    ("qpl", "q", "q public licen[sc]e", "1"),
]

#: Licenses without versions, and phrases that hint at terms.
SINGLE = [
    ("mit", "mit", "mit(?: x11)? licen[sc]e", NAMED), ("mit", "expat", "expat licen[sc]e", NAMED),
    ("isc", "isc", "isc licen[sc]e", NAMED), ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", NAMED),
    ("unlicense", "unlicense", "unlicense", NAMED), ("wtfpl", "wtfpl", "wtfpl", NAMED),
    ("bsd-0", "0bsd", "0bsd", VERSIONED), ("bsd-0", "zero", "zero clause bsd", VERSIONED),
    ("bsd-2", "bsd", "bsd 2 clause", VERSIONED), ("bsd-3", "bsd", "bsd 3 clause", VERSIONED),
    ("bsd-4", "bsd", "bsd 4 clause", VERSIONED), ("bsd-2", "2", "2 clause bsd", VERSIONED),
    ("bsd-3", "3", "3 clause bsd", VERSIONED), ("bsd-4", "4", "4 clause bsd", VERSIONED),
    ("bsd-2", "simplified", "simplified bsd", VERSIONED), ("bsd-2", "freebsd", "freebsd licen[sc]e", VERSIONED),
    ("bsd-3", "new", "new bsd", VERSIONED), ("bsd-3", "modified", "modified bsd", VERSIONED),
    ("bsd-3", "revised", "revised bsd", VERSIONED), ("bsd-4", "original", "original bsd", VERSIONED),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", NAMED), ("openssl", "openssl", "openssl licen[sc]e", NAMED),
    ("ncsa", "ncsa", "ncsa open source licen[sc]e", NAMED), ("postgresql", "postgresql", "postgresql licen[sc]e", NAMED),
    ("ruby", "ruby", "ruby licen[sc]e", NAMED), ("vim", "vim", "vim licen[sc]e", NAMED),
    ("curl", "curl", "curl licen[sc]e", NAMED), ("cc0", "cc0", "cc0", NAMED), ("cc0", "cc", "cc (?:0|zero)", NAMED),
    ("cc0", "creative", "creative commons (?:0|zero)", NAMED), ("cc", "creative", "creative commons licen[sc]e", HINT),
    ("public-domain", "public", "public domain", HINT), ("proprietary", "all", "all rights reserved", HINT),
    ("proprietary", "proprietary", "proprietary and confidential", HINT),
]

#: The conditions that Creative Commons licenses combine, as abbreviated and as written out.
CONDITIONS = {
    "by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:ative)?s?",
    "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}


def _numbered(label: str, keyword: str, name: str, versions: str) -> list[Rule]:
    """The name alone, and with each version; ``.0`` may follow a whole number."""
    rules = [Rule(label, keyword, name, NAMED)]
    for version in versions.split():
        words = version.replace(".", " ") if "." in version else f"{version}(?: 0)?"
        rules.append(Rule(f"{label}-{version}", keyword, f"{name}{VERSION}{words}", VERSIONED))
    return rules


def all_rules() -> list[Rule]:
    """Every rule, base phrases first."""
    rules = [*BASE, *(Rule(*single) for single in SINGLE)]
    for family in FAMILIES:
        rules += _numbered(*family)
    for short, long in CONDITIONS.items():
        label = "cc-" + short.replace(" ", "-")
        rules += _numbered(label, "cc", f"cc {short}", "1 2 2.5 3 4")
        rules += _numbered(label, "creative", f"creative commons {long}", "1 2 2.5 3 4")
    return rules
