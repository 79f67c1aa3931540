"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, with single spaces in place of punctuation, and
with versions written like ``2`` or ``2.1``. Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

UNKNOWN_SENTENCE = "unknown"

# Prefilter keywords: every match of SENTENCES or LICENSE_TERMS_PATTERN contains one, so other sentences are skipped.
# The prefilter runs before normalisation, when word separators are arbitrary, so a keyword must not span words.
LEGAL_WORDS = (
    "copy",
    "distribut",
    "domain",
    "endorse",
    "identifier",
    "liable",
    "licen",
    "permission",
    "provided",
    "reserved",
    "subject",
    "under",
)

# Phrases indicating that an unrecognised sentence states its own licence terms.
LICENSE_TERMS_PATTERN = r"licensed under|under the .{0,60}license|permission is|redistributions? .{0,80}(must|may|prohibited)"


class SentencePattern(NamedTuple):
    identifier: str
    pattern: str


class LicenseRule(NamedTuple):
    license: str
    category: str
    sentences: str


_GRANT_PATTERN = r"(under|subject to|license is|license|identifier)( the terms( and conditions)? of)?( the| an?)?"
_VERSION_END = r"(?![.0-9])"
_LICENSE_LOOKAHEAD = r"(?= license| or | ?$)"

# Licences identifiable by name in a single sentence: identifier, category and name pattern.
_NAMED_LICENSES = (
    ("Apache-2.0", "permissive", rf"apache( software)?( license)? 2{_VERSION_END}"),
    ("MIT", "permissive", rf"mit{_LICENSE_LOOKAHEAD}"),
    ("BSD-3-Clause", "permissive", r"(bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("BSD-2-Clause", "permissive", r"(bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("ISC", "permissive", rf"isc{_LICENSE_LOOKAHEAD}"),
    ("BSL-1.0", "permissive", r"(boost software license|bsl) 1"),
    ("Zlib", "permissive", rf"zlib{_LICENSE_LOOKAHEAD}"),
    ("MPL-2.0", "copyleft", rf"(mozilla public license|mpl) 2{_VERSION_END}"),
    ("EPL-2.0", "copyleft", rf"(eclipse public license|epl) 2{_VERSION_END}"),
    ("EPL-1.0", "copyleft", rf"(eclipse public license|epl) 1{_VERSION_END}"),
    ("CC0-1.0", "public-domain", r"(cc0|creative commons (cc0|zero))"),
    ("Unlicense", "public-domain", r"unlicense"),
)

# GNU licences: abbreviation, name pattern and versions.
_GNU_LICENSES = (
    ("AGPL", "affero general public", ("3.0",)),
    ("LGPL", "(lesser|library) general public", ("2.0", "2.1", "3.0")),
    ("GPL", "general public", ("1.0", "2.0", "3.0")),
    ("GFDL", "free documentation", ("1.1", "1.2", "1.3")),
)

# Creative Commons licences: the category for each suffix after "BY", the pattern for each element, and the versions.
_CC_CATEGORIES = {
    "-NC-ND": "non-commercial",
    "-NC-SA": "non-commercial",
    "-NC": "non-commercial",
    "-ND": "no-derivatives",
    "-SA": "copyleft",
    "": "permissive",
}
_CC_ELEMENTS = {
    "NC": "(nc|non ?commercial)",
    "ND": "(nd|no ?deriv(ative)?s( works)?)",
    "SA": "(sa|share ?alike)",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.") + _VERSION_END


def _iter_named_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield the identifier, category and pattern of each licence identifiable by name, most specific first."""
    yield from _NAMED_LICENSES
    for short_name, long_name, versions in _GNU_LICENSES:
        name = f"(gnu )?({long_name} license|{short_name.lower()})"
        for version in versions:
            versioned = f"{name}( as published by the free software foundation)?( either)? {_version_pattern(version)}"
            yield f"{short_name}-{version}-or-later", "copyleft", f"{versioned}.{{0,40}} or( at your option)?( any)? later"
            yield f"{short_name}-{version}-only", "copyleft", versioned
        yield short_name, "copyleft", name
    for elements, category in _CC_CATEGORIES.items():
        name = " ".join(
            [
                "(cc|creative commons) (by|attribution)",
                *map(_CC_ELEMENTS.get, elements.split("-")[1:]),
            ]
        )
        for version in _CC_VERSIONS:
            yield f"CC-BY{elements}-{version}", category, f"{name}( license)? {_version_pattern(version)}"
        yield f"CC-BY{elements}", category, name


# A sentence gets the identifier of the first matching pattern. Clause patterns quote the licence texts.
SENTENCES = (
    SentencePattern(
        "denial",
        r"(not|never|no longer)( be| been)? (licensed|released|distributed|available) under",
    ),
    SentencePattern(
        "mit-grant",
        r"permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    SentencePattern(
        "mit-notice",
        r"the above copyright notice and this permission notice shall be included in all copies",
    ),
    SentencePattern(
        "isc-grant",
        r"permission to use copy modify and( or)? distribute this software for any purpose with or",
    ),
    SentencePattern(
        "bsd-grant",
        r"redistribution and use in source and binary forms with or without modification are",
    ),
    SentencePattern(
        "bsd-source",
        r"redistributions of source code must retain the above copyright notice",
    ),
    SentencePattern(
        "bsd-binary",
        r"redistributions in binary form must reproduce the above copyright notice",
    ),
    SentencePattern(
        "bsd-endorsement",
        r"be used to endorse or promote products derived from this software without",
    ),
    SentencePattern(
        "unlicense-grant",
        r"this is free and unencumbered software released into the public domain",
    ),
    SentencePattern("as-is", r"(software is provided|distributed on an).{0,80} as is"),
    SentencePattern("no-liability", r"in no event shall .{0,120} be liable"),
    SentencePattern(
        "no-warranty",
        r"distributed in the hope that it will be useful but without any warranty",
    ),
    SentencePattern(
        "where-to-find",
        r"(you should have received|you may obtain) a copy of the|see the .{0,60}license for",
    ),
    *(
        SentencePattern(f"names-{name}", f"{_GRANT_PATTERN} {pattern}")
        for name, _, pattern in _iter_named_licenses()
    ),
    SentencePattern(
        "public-domain", r"(dedicated|placed|released) (in|into|to) the public domain"
    ),
    SentencePattern("rights-reserved", r"all rights reserved"),
    SentencePattern("copyright", r"copyright( c)? [0-9]{4}"),
)

# Rules are applied in order. Each consumes the sentences it matches, which must be consecutive.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorsement as-is",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary as-is"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice"),
    LicenseRule("MIT-0", "permissive", "mit-grant as-is"),
    LicenseRule("ISC", "permissive", "isc-grant as-is"),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant"),
    *(
        LicenseRule(name, category, f"names-{name}")
        for name, category, _ in _iter_named_licenses()
    ),
    LicenseRule("LicenseRef-public-domain", "public-domain", "public-domain"),
    *(
        LicenseRule("LicenseRef-unknown", "unknown", unmatched_id)
        for unmatched_id in (UNKNOWN_SENTENCE, "bsd-grant", "mit-grant", "isc-grant")
    ),
)

# "All rights reserved" often precedes an open licence, so this rule applies only if no other rule matches.
FALLBACK_RULE = LicenseRule(
    "LicenseRef-all-rights-reserved", "proprietary", "rights-reserved"
)
