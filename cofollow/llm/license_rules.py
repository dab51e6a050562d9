"""Sentence patterns for licence detection, and the rules that combine them.

Patterns apply to normalised sentences: lower case, American spelling, single spaces, no punctuation except the dot in
a version number, and versions written as bare numbers without ``.0``.
"""

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
# Sentences that grant no rights and can be skipped by a rule's ``...`` wildcard.
SKIPPABLE_SENTENCES = (
    "as-is",
    "bsd-endorsement",
    "copyright",
    "denial",
    "mention",
    "or-later",
    "unknown",
)


class LicenseRule(NamedTuple):
    """A licence's SPDX identifier and category, and the ordered sentence identifiers that match it.

    ``?`` marks an optional sentence, ``...`` matches any number of ``SKIPPABLE_SENTENCES``, and ``$`` matches the end
    of the text.
    """

    license: str
    category: str
    sentences: str


_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|available|published|provided|offered|covered)(?: to you)? under"
    r"|governed by|spdx license identifier|^license) (?:the terms of )?(?:the |an? )?"
)
_GNU_GRANT_PATTERN = (
    rf"(?:{_GRANT_PATTERN}|modify (?:it|this document) under the terms of the )"
)
_GNU_PUBLISHER_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)

# Licences that a single sentence can grant by name: (SPDX identifier, category, name pattern).
_NAMED_LICENSES = (
    ("MIT", "permissive", r"(?:mit|expat)(?: license|$)"),
    ("Apache-2.0", "permissive", r"apache(?: software)?(?: license)? 2"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    ("ISC", "permissive", r"isc"),
    ("Zlib", "permissive", r"zlib"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl) 1"),
    ("Artistic-2.0", "permissive", r"artistic(?: license)? 2"),
    ("PSF-2.0", "permissive", r"(?:python software foundation|psf)(?: license)? 2"),
    ("MPL-1.1", "weak-copyleft", r"(?:mozilla public license|mpl) 1\.1"),
    ("MPL-2.0", "weak-copyleft", r"(?:mozilla public license|mpl) 2"),
    ("EPL-1.0", "weak-copyleft", r"(?:eclipse public license|epl) 1"),
    ("EPL-2.0", "weak-copyleft", r"(?:eclipse public license|epl) 2"),
    ("CC0-1.0", "public-domain", r"(?:creative commons (?:zero|cc0)|cc0)"),
    ("Unlicense", "public-domain", r"unlicense"),
)

# GNU licence families: (SPDX prefix, category, name pattern, versions).
_GNU_LICENSES = (
    (
        "GPL",
        "copyleft",
        r"(?:gnu )?(?:general public license(?: gpl)?|gpl)",
        ("1.0", "2.0", "3.0"),
    ),
    (
        "LGPL",
        "weak-copyleft",
        r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    ("AGPL", "copyleft", r"(?:gnu )?(?:affero general public license|agpl)", ("3.0",)),
    (
        "GFDL",
        "copyleft",
        r"(?:gnu )?(?:free documentation license|gfdl)",
        ("1.1", "1.2", "1.3"),
    ),
)

# Creative Commons terms, the licences that combine them, and their versions.
_CC_TERM_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Patterns for the sentences found in full licence texts and notices.
_CLAUSE_PATTERNS = {
    "denial": r"(?:not|never|no longer|isn t) (?:\w+ )?(?:licensed|released|distributed|available|covered) under",
    "mention": r"(?:other \w+ (?:that|which) \w+|previously|formerly) (?:licensed|released|distributed) under",
    "copyright": r"copyright (?:c )?\d{4}",
    "all-rights": r"all rights reserved",
    "public-domain": r"(?:dedicated to|released into|placed in|work is in) the public domain",
    "or-later": r"or (?:at your option )?(?:any )?later",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"this permission notice (?:including the next paragraph )?shall be included in all copies",
    "isc-permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "isc-notice": r"this permission notice appear in all copies",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "apache-title": r"apache license 2 january 2004",
    "apache-terms": r"terms and conditions for use reproduction and distribution",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "mpl-contents": r"the contents of this file are subject to the mozilla public license 1\.1",
    "mpl-subject": r"this source code form is subject to the terms of the mozilla public license 2",
    "mpl-copy": r"if a copy of the mpl was not distributed with this file",
    "psf-parties": r"this license agreement is between the python software foundation",
    "psf-grant": r"psf hereby grants licensee a nonexclusive royalty free world wide license",
    "gnu-hope": r"is distributed in the hope that it will be useful but without any warranty",
    "gnu-verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "unlicense-release": r"this is free and unencumbered software released into the public domain",
    "unlicense-freedom": r"anyone is free to copy modify publish use compile sell or distribute this software",
    "as-is": r"software is provided (?:by (?:\w+ ){1,12})?as is",
}

_TEXT_RULES = (
    LicenseRule("MIT", "permissive", "mit-permission mit-notice as-is?"),
    LicenseRule("ISC", "permissive", "isc-permission isc-notice as-is"),
    LicenseRule("0BSD", "permissive", "isc-permission as-is"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement as-is",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary bsd-endorsement as-is",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd-permission bsd-source bsd-binary as-is"
    ),
    LicenseRule("Zlib", "permissive", "zlib-permission zlib-origin"),
    LicenseRule(
        "Apache-2.0", "permissive", "Apache-2.0 apache-compliance apache-copy?"
    ),
    LicenseRule("Apache-2.0", "permissive", "apache-title apache-terms"),
    LicenseRule(
        "PSF-2.0", "permissive", "psf-parties psf-grant copyright? all-rights?"
    ),
    LicenseRule(
        "MPL-1.1",
        "weak-copyleft",
        "mpl-contents apache-compliance apache-copy? ... all-rights?",
    ),
    LicenseRule("MPL-2.0", "weak-copyleft", "mpl-subject mpl-copy?"),
    LicenseRule("Unlicense", "public-domain", "unlicense-release unlicense-freedom?"),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "public-domain"),
    # "All rights reserved" often precedes an open licence, so it only counts as proprietary if no licence follows.
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "all-rights ... $"),
)


def _build_patterns_and_rules() -> tuple[dict[str, str], list[LicenseRule]]:
    """Build the sentence patterns, keyed by identifier, and the rules. In both, earlier entries take precedence."""
    patterns = dict(_CLAUSE_PATTERNS)
    rules = list(_TEXT_RULES)

    def register_named_license(license_id: str, category: str, pattern: str) -> None:
        patterns[license_id] = pattern
        rules.append(LicenseRule(license_id, category, license_id))

    for license_id, category, name_pattern in _NAMED_LICENSES:
        register_named_license(license_id, category, _GRANT_PATTERN + name_pattern)
    for family, category, name_pattern, versions in _GNU_LICENSES:
        for version in versions:
            license_id = f"{family}-{version}"
            patterns[license_id] = (
                f"{_GNU_GRANT_PATTERN}{name_pattern}{_GNU_PUBLISHER_PATTERN} {_build_version_pattern(version)}"
            )
            patterns[f"{license_id}-title"] = (
                rf"^{name_pattern} {_build_version_pattern(version)} (?:\d+ )?[a-z]+ \d{{4}}"
            )
            rules.append(
                LicenseRule(
                    f"{license_id}-or-later",
                    category,
                    f"{license_id} or-later gnu-hope?",
                )
            )
            rules.append(
                LicenseRule(f"{license_id}-only", category, f"{license_id} gnu-hope?")
            )
            # A full licence text may end with a sample notice, which must not count as a separate grant.
            for suffix in (f"... {license_id} or-later gnu-hope?", ""):
                rules.append(
                    LicenseRule(
                        f"{license_id}-only",
                        category,
                        f"{license_id}-title copyright? gnu-verbatim {suffix}",
                    )
                )
        register_named_license(family, category, _GNU_GRANT_PATTERN + name_pattern)
    for terms, category in _CC_CATEGORIES.items():
        name_pattern = f"{_GRANT_PATTERN}(?:cc|creative commons) {' '.join(_CC_TERM_PATTERNS[term] for term in terms.split('-'))}"
        for version in _CC_VERSIONS:
            register_named_license(
                f"CC-{terms}-{version}",
                category,
                f"{name_pattern}(?: license)? {_build_version_pattern(version)}",
            )
        register_named_license(f"CC-{terms}", category, name_pattern)
    return patterns, rules


def _build_version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.")


SENTENCES, RULES = _build_patterns_and_rules()
