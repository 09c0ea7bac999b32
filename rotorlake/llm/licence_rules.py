"""Licence definitions, sentence patterns and sequence rules used by the licence scanner.

Sentence patterns match normalised text: lower-cased, with "licence" spelled "license", and with
everything except letters, digits, "+" and dots in version numbers collapsed to single spaces.
Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "unrecognised",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class Licence(NamedTuple):
    """A licence, its category and a regex (`called`) that matches its names and aliases."""

    name: str
    category: str
    called: str


class Rule(NamedTuple):
    """Consecutive sentence IDs that identify a licence. A trailing `?` marks an ID as optional."""

    licence: str
    sequence: str


def _version_pattern(version: str) -> str:
    digits = version.replace(".0", "(?:.0)?").replace(".", r"\.")
    return rf"(?: license)? ?(?:version |v ?)?{digits}(?![.0-9])"


def _build_gnu_licences(
    name: str, title: str, category: str, *versions: str
) -> list[Licence]:
    name_pattern = f"(?:gnu )?(?:{title} public license|{name.lower()})"
    prefix = (
        f"{name_pattern}(?: as published by the free software foundation)?(?: either)?"
    )
    or_later_pattern = (
        r"(?:\+|(?: of the license)? or (?:at your option )?(?:any )?later)"
    )
    return [
        Licence(
            f"{name}-{version}-{variant}",
            category,
            prefix + _version_pattern(version) + suffix,
        )
        for version in versions
        for variant, suffix in (("or-later", or_later_pattern), ("only", ""))
    ] + [Licence(name, category, name_pattern)]


def _build_cc_licences(terms: str, title: str, category: str) -> list[Licence]:
    name_pattern = (
        f"(?:cc {terms.lower().replace('-', ' ')}|creative commons attribution{title})"
    )
    return [
        Licence(
            f"CC-{terms}-{version}", category, name_pattern + _version_pattern(version)
        )
        for version in ("2.0", "3.0", "4.0")
    ] + [Licence(f"CC-{terms}", category, name_pattern)]


# The first match wins, so longer names must come before their prefixes.
LICENCES = (
    *_build_gnu_licences("AGPL", "affero general", "copyleft", "3.0"),
    *_build_gnu_licences(
        "LGPL", "(?:lesser|library) general", "weak_copyleft", "2.0", "2.1", "3.0"
    ),
    *_build_gnu_licences("GPL", "general", "copyleft", "2.0", "3.0"),
    *_build_cc_licences("BY-NC-ND", r" non ?commercial no ?deriv\w*", "non_commercial"),
    *_build_cc_licences("BY-NC-SA", " non ?commercial share ?alike", "non_commercial"),
    *_build_cc_licences("BY-NC", " non ?commercial", "non_commercial"),
    *_build_cc_licences("BY-ND", r" no ?deriv\w*", "no_derivatives"),
    *_build_cc_licences("BY-SA", " share ?alike", "copyleft"),
    *_build_cc_licences("BY", "", "permissive"),
    Licence(
        "MPL-2.0", "weak_copyleft", "(?:mozilla public|mpl)" + _version_pattern("2.0")
    ),
    Licence(
        "EPL-2.0", "weak_copyleft", "(?:eclipse public|epl)" + _version_pattern("2.0")
    ),
    Licence(
        "Apache-2.0", "permissive", "apache(?: software)?" + _version_pattern("2.0")
    ),
    Licence("BSD-4-Clause", "permissive", "bsd 4 clause|(?:4 clause|original) bsd"),
    Licence("BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    Licence("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    Licence("MIT", "permissive", "mit|expat"),
    Licence("ISC", "permissive", "isc"),
    Licence("CC0-1.0", "public_domain", "cc0|creative commons (?:cc0|zero)"),
    Licence("Unlicense", "public_domain", "unlicense"),
)

CATEGORY_BY_LICENCE = {licence.name: licence.category for licence in LICENCES} | {
    "Public-Domain": "public_domain",
    "All-Rights-Reserved": "proprietary",
    "Unrecognised": "unrecognised",
}

# Prefilter: every recognised sentence contains at least one of these substrings.
KEYWORDS = """
    advertising copyright domain endorse governed licen permission redistribut rights software
    subject under
""".split()

# A licence name only counts when it follows a grant phrase such as "licensed under".
_VERBS = "licensed|released|distributed|published|available|provided|modify it"
_ARTICLES = "(?: the terms(?: and conditions)? of)?(?: the| an?)?"
GRANT_PATTERN = f"(?:(?:{_VERBS}) under|subject to|governed by|^license|license identifier){_ARTICLES}"

# (sentence ID, regex) pairs for standard licence wording. The first match wins.
SENTENCE_PATTERNS = (
    ("denial", f"(?:not|never|no longer) (?:{_VERBS}) under"),
    (
        "mit_grant",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit_notice",
        "above copyright notice and this permission notice .{0,40}shall be included",
    ),
    (
        "isc_grant",
        "permission to use copy modify and (?:or )?distribute this software for any",
    ),
    ("bsd_grant", "redistribution and use in source and binary forms with or without"),
    ("bsd_source", "redistributions of source code must retain"),
    ("bsd_binary", "redistributions in binary form must reproduce"),
    ("bsd_advertising", "all advertising materials mentioning features or use"),
    ("bsd_endorsement", "be used to endorse or promote products derived"),
    (
        "unlicense_release",
        "free and unencumbered software released into the public domain",
    ),
    (
        "dedication",
        "(?:released|dedicated|placed|work is) (?:in|to|into) the public domain",
    ),
    ("as_is", "software is provided .{0,80}as is"),
    ("reservation", "all rights reserved"),
    ("copyright", "^copyright (?:c|[0-9]{4})"),
    ("other_grant", "licensed under|license identifier"),
)

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    Rule(
        "BSD-4-Clause",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    Rule("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement as_is?"),
    Rule("BSD-2-Clause", "bsd_grant bsd_source bsd_binary as_is?"),
    Rule("MIT", "mit_grant mit_notice as_is?"),
    Rule("ISC", "isc_grant as_is?"),
    Rule("Unlicense", "unlicense_release"),
    *(Rule(licence.name, f"under_{licence.name}") for licence in LICENCES),
    Rule("Public-Domain", "dedication"),
    Rule("All-Rights-Reserved", "reservation"),
    *(
        Rule("Unrecognised", grant)
        for grant in ("bsd_grant", "mit_grant", "other_grant")
    ),
)
