"""Sentence patterns and matching rules for detecting licences from their notices.

Patterns are regular expressions matched against a normalised sentence: lowercased, using the spelling
"license", with each run of characters other than letters, digits and plus signs replaced by one space.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that detects a licence when its sentence patterns match one after another, in order."""

    license: str
    terms: str
    sentences: tuple[str, ...]


# Categories that grant rights, from most to least restrictive, followed by "proprietary", which grants none.
LICENSE_CATEGORIES = (
    "restricted",
    "copyleft",
    "permissive",
    "public domain",
    "proprietary",
)

# Prefilter: a sentence is only checked if it contains one of these substrings.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "endorse",
    "domain",
)
LEGAL_KEYWORDS += (
    "software",
    "commons",
    "gpl",
    "apache",
    "bsd",
    "mpl-",
    "epl-",
    "cc0",
    "cc by",
    "cc-by",
    "under mit",
)

# Phrases that precede the licence name in a declaration, such as "licensed under the".
_GRANT = (
    r"(?<!not |never |no longer |not be )"
    r"(?:(?:licensed|released|distributed|available|published|provided|covered|governed|subject|modify it"
    r"|licenses this file)(?: to you)? (?:under|by|to) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
    r"|spdx license identifier |^license )"
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?"
_OR_LATER = r"(?:\+| (?:of the license )?or (?:at your option )?(?:any )?later)"

# Ambiguous names match only in an SPDX tag, before the word "license", or at the end of a clause.
_AMBIGUOUS = r"(?:(?<=identifier ){0}|{0}(?= (?:style )?license|$| or | and ))"

# Licences identifiable by name in a single sentence, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "Apache-2.0": ("permissive", rf"apache(?: software)?{_VERSION}2(?: 0)?"),
    "MIT": ("permissive", _AMBIGUOUS.format("(?:mit|expat)")),
    "BSD-3-Clause": (
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    ),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD": ("permissive", r"bsd(?: style)? license"),
    "ISC": ("permissive", _AMBIGUOUS.format("isc")),
    "BSL-1.0": ("permissive", r"(?:boost software license|bsl 1 0)"),
    "Zlib": ("permissive", _AMBIGUOUS.format("zlib")),
    "MPL-2.0": ("copyleft", rf"(?:mozilla public|mpl){_VERSION}2(?: 0)?"),
    "EPL-2.0": ("copyleft", rf"(?:eclipse public|epl){_VERSION}2(?: 0)?"),
    "EPL-1.0": ("copyleft", rf"(?:eclipse public|epl){_VERSION}1(?: 0)?"),
    "CC0-1.0": (
        "public domain",
        r"(?:(?:creative commons )?cc0|creative commons zero)",
    ),
    "Unlicense": ("public domain", r"unlicense"),
}

# GNU licence families, mapped to (full name pattern, versions).
_GNU_LICENSES = {
    "AGPL": ("affero general public", ("3.0",)),
    "LGPL": ("(?:lesser|library) general public", ("3.0", "2.1", "2.0")),
    "GPL": ("general public", ("3.0", "2.0")),
}

# The Creative Commons conditions, their combinations and their versions.
_CC_CONDITIONS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": r"nd|no ?deriv\w*",
}
_CC_LICENSES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("4.0", "3.0")


def _build_gnu_patterns() -> dict[str, tuple[str, str]]:
    patterns = {}
    for family, (full_name, versions) in _GNU_LICENSES.items():
        name_pattern = (
            rf"(?:gnu )?(?:{full_name} license(?: {family.lower()})?+|{family.lower()})"
        )
        for version in versions:
            major, minor = version.split(".")
            version_pattern = (
                rf"{major}(?: 0)?+(?! 1\b)" if minor == "0" else f"{major} {minor}"
            )
            patterns[f"{family}-{version}-or-later"] = (
                f"{name_pattern}{_VERSION}{version_pattern}{_OR_LATER}"
            )
            patterns[f"{family}-{version}-only"] = (
                f"{name_pattern}{_VERSION}{version_pattern}(?!{_OR_LATER})"
            )
        patterns[family] = (
            rf"{name_pattern}(?!{_VERSION}[{''.join(version[0] for version in versions)}]\b)"
        )
    return {
        license_id: ("copyleft", pattern) for license_id, pattern in patterns.items()
    }


def _build_cc_patterns() -> dict[str, tuple[str, str]]:
    patterns = {}
    version_patterns = {version: version.replace(".", " ") for version in _CC_VERSIONS}
    for combination, category in _CC_LICENSES.items():
        conditions = " ".join(
            f"(?:{_CC_CONDITIONS[condition]})" for condition in combination.split("-")
        )
        name_pattern = rf"(?:creative commons(?: cc)?|cc) {conditions}\b(?! (?:{'|'.join(_CC_CONDITIONS.values())})\b)"
        for version, version_pattern in version_patterns.items():
            patterns[f"CC-{combination}-{version}"] = (
                category,
                f"{name_pattern}{_VERSION}{version_pattern}",
            )
        patterns[f"CC-{combination}"] = (
            category,
            f"{name_pattern}(?!{_VERSION}(?:{'|'.join(version_patterns.values())}))",
        )
    return patterns


_NAMED_LICENSES |= _build_gnu_patterns() | _build_cc_patterns()

# Patterns by sentence id: distinctive passages from full licence texts, then declarations that name a licence.
SENTENCE_PATTERNS = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice (?:\w+ ){0,4}shall be included in all copies",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software without",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "unlicense-release": r"this is free and unencumbered software released into the public domain",
    "as-is": r"(?:the|this) software is provided (?:by (?:\w+ ){1,12})?as is",
    "apache-title": r"apache license version 2 0 january 2004",
    "gpl-2-title": r"gnu general public license version 2 june 1991",
    "gpl-3-title": r"gnu general public license version 3 29 june 2007",
    "verbatim-copies": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "public-domain": r"(?<!not |never )(?:dedicated to|(?:placed|released) in(?:to)?|work is in) the public domain",
    "rights-reserved": r"all rights reserved",
    **{
        f"under-{license_id}": _GRANT + name_pattern
        for license_id, (_, name_pattern) in _NAMED_LICENSES.items()
    },
}

_BSD = ("bsd-grant", "bsd-source", "bsd-binary")

# In order of precedence: each rule consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", (*_BSD, "bsd-advertising", "bsd-endorsement")
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-grant", "as-is")),
    LicenseRule("Zlib", "permissive", ("zlib-grant", "zlib-origin")),
    LicenseRule("Unlicense", "public domain", ("unlicense-release", "public-domain")),
    LicenseRule("GPL-3.0-only", "copyleft", ("gpl-3-title", "verbatim-copies")),
    LicenseRule("GPL-2.0-only", "copyleft", ("gpl-2-title", "verbatim-copies")),
    LicenseRule("Apache-2.0", "permissive", ("apache-title",)),
    *(
        LicenseRule(license_id, category, (f"under-{license_id}",))
        for license_id, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public domain", ("public-domain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)
