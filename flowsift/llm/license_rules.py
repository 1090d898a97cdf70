"""Sentence patterns and matching rules for identifying licenses from their notices.

Patterns are Java regular expressions matched against a normalized sentence: lowercased, with the
American spelling of "license", and with each run of non-alphanumeric characters replaced by a
single space.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A rule that identifies a license by a sequence of consecutive sentence identifiers."""

    license: str
    category: str
    sentences: str


class Rulebook(NamedTuple):
    """Patterns keyed by sentence identifier, and rules in the order they consume sentences.

    `cues` is a keyword prefilter: patterns are only tested on sentences containing a keyword, so
    every sentence that a pattern should match must contain one.
    """

    sentences: dict[str, str]
    rules: tuple[Rule, ...]
    cues: tuple[str, ...]


# In priority order: a document gets the first category matching any of its licenses. "proprietary"
# is last because many notices state "all rights reserved" and then grant a license.
CATEGORIES = (
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
    "proprietary",
)

# Matches the grant phrase that precedes a license name, such as "licensed under the".
_GRANT = (
    "(?<!not )(?<!never )(?<!no longer )(?<!n t )"
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    "|license (?:identifier|is)|^license|subject to|governed by|licenses this file to you under)"
    " (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_VERSION = (
    "(?:license|[al]?gpl|apache|mpl)(?: as published by the free software foundation)?"
    "(?: either)? ?(?:version |v ?)?"
)
_CC_BY = "(?:cc by|creative commons attribution|creativecommons org licenses by)"
_CC_NC = " (?:nc|non ?commercial)"
_CC_SA = " (?:sa|share ?alike)"
_CC_ND = " (?:nd|no ?deriv(?:s|atives?))"

SENTENCE_PATTERNS = {
    "MIT_NAMED": f"{_GRANT}mit",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "the above copyright notice and this permission notice shall be included",
    "ISC_NAMED": f"{_GRANT}isc",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any",
    "BSD_NAMED": f"{_GRANT}(?:[23] clause )?bsd",
    "BSD_2_CLAUSES": "(?:(?<=bsd )2 clause|(?<=2 clause )bsd)",
    "BSD_3_CLAUSES": "(?:(?<=bsd )3 clause|(?<=3 clause )bsd)",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "APACHE_NAMED": f"{_GRANT}apache",
    "MPL_NAMED": f"{_GRANT}(?:mozilla public license|mpl)",
    "GPL_NAMED": f"{_GRANT}(?:gnu )?(?:general public license|gpl(?:v[23])?)",
    "LGPL_NAMED": f"{_GRANT}(?:gnu )?(?:(?:lesser|library) general public license|lgpl(?:v[23])?)",
    "AGPL_NAMED": f"{_GRANT}(?:gnu )?(?:affero general public license|agpl(?:v3)?)",
    "VERSION_2": f"{_VERSION}2(?! 1\\b)",
    "VERSION_2_1": f"{_VERSION}2 1",
    "VERSION_3": f"{_VERSION}3",
    "OR_LATER": "(?<=[0-9] |license )or (?:at your option )?(?:any )?later",
    "CC_BY": f"{_GRANT}{_CC_BY}|creativecommons org licenses by",
    "CC_NC": f"(?<={_CC_BY}){_CC_NC}",
    "CC_SA": f"(?<={_CC_BY}|{_CC_NC}){_CC_SA}",
    "CC_ND": f"(?<={_CC_BY}|{_CC_NC}){_CC_ND}",
    "CC_VERSION_3": f"(?<={_CC_BY}|{_CC_NC}|{_CC_SA}|{_CC_ND}) 3 0",
    "CC_VERSION_4": f"(?<={_CC_BY}|{_CC_NC}|{_CC_SA}|{_CC_ND}) 4 0",
    "CC_ZERO": f"{_GRANT}(?:cc0|creative commons (?:cc0|zero))",
    "UNLICENSE": f"{_GRANT}unlicense|this is free and unencumbered software",
    "PUBLIC_DOMAIN": "(?<!not )(?:released|placed|dedicated|is) (?:into|in|to) the public domain",
    "RIGHTS_RESERVED": "all rights reserved",
}


def _gnu_rules(family: str, category: str, versions: dict[str, str]) -> list[Rule]:
    rules = []
    for version, sentence_id in versions.items():
        sequence = f"{family}_NAMED {sentence_id}"
        rules.append(
            Rule(f"{family}-{version}-or-later", category, f"{sequence} OR_LATER")
        )
        rules.append(Rule(f"{family}-{version}-only", category, sequence))
    return [*rules, Rule(family, category, f"{family}_NAMED")]


def _creative_commons_rules(name: str, category: str, sentences: str) -> list[Rule]:
    versioned = [
        Rule(f"{name}-{v}.0", category, f"{sentences} CC_VERSION_{v}") for v in (4, 3)
    ]
    return [*versioned, Rule(name, category, sentences)]


# Names are SPDX identifiers where a notice is specific enough. Each rule must come before any rule
# that matches only part of its sentence sequence.
RULES = (
    *_creative_commons_rules("CC-BY-NC-SA", "non-commercial", "CC_BY CC_NC CC_SA"),
    *_creative_commons_rules("CC-BY-NC-ND", "non-commercial", "CC_BY CC_NC CC_ND"),
    *_creative_commons_rules("CC-BY-NC", "non-commercial", "CC_BY CC_NC"),
    *_creative_commons_rules("CC-BY-ND", "no-derivatives", "CC_BY CC_ND"),
    *_creative_commons_rules("CC-BY-SA", "copyleft", "CC_BY CC_SA"),
    *_gnu_rules("AGPL", "copyleft", {"3.0": "VERSION_3"}),
    *_gnu_rules("GPL", "copyleft", {"3.0": "VERSION_3", "2.0": "VERSION_2"}),
    *_gnu_rules("LGPL", "weak-copyleft", {"3.0": "VERSION_3", "2.1": "VERSION_2_1"}),
    Rule("MPL-2.0", "weak-copyleft", "MPL_NAMED VERSION_2"),
    Rule("MPL", "weak-copyleft", "MPL_NAMED"),
    Rule("Apache-2.0", "permissive", "APACHE_NAMED VERSION_2"),
    Rule("Apache", "permissive", "APACHE_NAMED"),
    Rule(
        "BSD-4-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING"
    ),
    Rule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    Rule("BSD-3-Clause", "permissive", "BSD_NAMED BSD_3_CLAUSES"),
    Rule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    Rule("BSD-2-Clause", "permissive", "BSD_NAMED BSD_2_CLAUSES"),
    Rule("BSD", "permissive", "BSD_NAMED"),
    Rule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    Rule("MIT", "permissive", "MIT_NAMED"),
    Rule("MIT-0", "permissive", "MIT_GRANT"),
    Rule("ISC", "permissive", "ISC_GRANT"),
    Rule("ISC", "permissive", "ISC_NAMED"),
    *_creative_commons_rules("CC-BY", "permissive", "CC_BY"),
    Rule("CC0-1.0", "public-domain", "CC_ZERO"),
    Rule("Unlicense", "public-domain", "UNLICENSE PUBLIC_DOMAIN"),
    Rule("Unlicense", "public-domain", "UNLICENSE"),
    Rule("Public-Domain", "public-domain", "PUBLIC_DOMAIN"),
    Rule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
)

LICENSE_KEYWORDS = (
    "advertising",
    "domain",
    "endorse",
    "governed",
    "licen",
    "permission",
    "redistribution",
    "reserved",
    "subject",
    "under",
    "unencumbered",
)

COMMON_LICENSES = Rulebook(SENTENCE_PATTERNS, RULES, LICENSE_KEYWORDS)
