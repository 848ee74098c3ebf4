"""Licence detection patterns: spelling variants, licence names, standard clauses and matching rules.

Patterns are Java regular expressions applied to normalised sentences, which are lowercased and have
punctuation replaced by single spaces. The phrases come from the published licence texts, and the
identifiers follow SPDX.
"""

# Prefilter: a sentence must contain one of these keywords to be part of a licence statement.
KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|©|rights reserved|public domain|permission|redistribut|warrant|"
    r"creative commons|gpl|cc[ -]?(?:by|0)|derived from this|this software|source versions|"
    r"source distribution|under the terms|(?:released|distributed|published|available) under"
)

# (pattern, replacement) pairs that normalise spelling variants, applied in order.
SPELLING_REPLACEMENTS = (
    (r"licenc", "licens"),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
    (r"(?<=gpl|apache|mpl)v?(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"\b(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"\b(?:gnu )?general public license|\bgnu gpl", "gpl"),
    (r"\b(?:gnu )?free documentation license", "gfdl"),
    (r" as published by the free software foundation(?: inc)?(?: either)?", ""),
    (
        r"(?: of the license)? or (?:at your option )?any later version| ?\+",
        " or later",
    ),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"\b(\d(?:\.\d)?) of the ([al]?gpl|mpl|epl|apache license)\b", "$2 $1"),
    (r"creative commons", "cc"),
    (r"\bcc attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative)?s", "nd"),
    (r"\b(?:cc zero|cc 0)\b", "cc0"),
)

PUBLIC_DOMAIN = "LicenseRef-Public-Domain"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _build_gnu_patterns() -> dict[str, str]:
    patterns = {}
    for family, versions in {
        "GPL": "1.0 2.0 3.0",
        "LGPL": "2.0 2.1 3.0",
        "AGPL": "3.0",
        "GFDL": "1.2 1.3",
    }.items():
        for version in versions.split():
            base_pattern = f"{family.lower()} (?:license )?{version.removesuffix('.0')}"
            patterns[f"{family}-{version}-or-later"] = f"{base_pattern} or later"
            patterns[f"{family}-{version}-only"] = base_pattern
        patterns[f"LicenseRef-{family}"] = family.lower()
    return patterns


def _build_creative_commons_patterns() -> dict[str, str]:
    patterns = {"CC0-1.0": "cc0"}
    for variant in ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY"):
        base_pattern = f"cc {variant.lower().replace('-', ' ')}"
        patterns |= {
            f"CC-{variant}-{major}.0": f"{base_pattern} {major}" for major in (2, 3, 4)
        }
        patterns[f"LicenseRef-CC-{variant}"] = base_pattern
    return patterns


# Ambiguous words, such as "MIT" or the German "mit", count as a licence name only if this lookahead matches.
_LICENSE_LOOKAHEAD = r"(?= licenses?\b| or | and |$)"

# Name pattern for each licence identifier. The first match wins, so more specific patterns come first.
NAME_PATTERNS = {
    **_build_gnu_patterns(),
    **_build_creative_commons_patterns(),
    "Apache-2.0": "apache (?:software )?(?:license )?2",
    "LicenseRef-Apache": "apache (?:software )?license",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "LicenseRef-BSD": f"bsd(?: style)?{_LICENSE_LOOKAHEAD}",
    "0BSD": "0bsd",
    "MIT-0": "mit 0",
    "MIT": f"mit{_LICENSE_LOOKAHEAD}",
    "ISC": f"isc{_LICENSE_LOOKAHEAD}",
    "MPL-1.1": "mpl 1.1",
    "MPL-2.0": "mpl 2",
    "EPL-1.0": "epl 1",
    "EPL-2.0": "epl 2",
    "BSL-1.0": "boost software license(?: 1)?",
    "Unlicense": "unlicense",
    "Zlib": f"zlib{_LICENSE_LOOKAHEAD}",
}

# A grant is one of these phrases, immediately followed by a list of licence names.
GRANT_PATTERN = (
    r"\b(?:(?:re)?licensed|released|(?:re)?distributed|published|available|provided|offered|shared|used|covered)"
    r"(?: to you| only| freely)? under(?! the terms)|\b(?:under|subject to) the terms(?: and conditions)? of|"
    r"\b(?:covered by|governed by|subject to)|\blicenses this file to you under|^license"
)
# Tokens allowed in that list: between, before and after licence names, respectively.
CONJUNCTIONS = "or|and|at your option"
ARTICLES = "the|a|an|either|both|under|gnu"
NAME_SUFFIXES = "international|public|licenses?|only"

# A negation's scope extends to the next contrast word or to the end of the sentence.
NEGATIONS = "not(?! only| limited)|no(?! warrant)|cannot|never|neither|nor|none|nothing"
CONTRASTS = "but|except|unless|however|instead|other than"

# Optional date and URL after the name in the title of a full licence text.
TITLE_SUFFIX_PATTERN = r"(?: \d{1,2})?(?: [a-z]{3,9} \d{4})?(?: https?(?: \w+){1,6})?"
DEDICATION_PATTERN = r"\b(?:is|are|released|placed|dedicated) (?:hereby |not |no longer )?(?:in|into|to) the public domain"

# Licence-specific clauses. The first match wins.
CLAUSE_PATTERNS = {
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice .{0,80}shall be included in all copies",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions? of source code must retain the above copyright notice",
    "bsd-binary": "redistributions? in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "isc-permission": "distribute this software for any purpose with or without fee is hereby granted provided",
    "free-permission": "distribute this software for any purpose with or without fee is hereby granted$",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "zlib-notice": "this notice may not be removed or altered from any source distribution",
    "unlicense-release": "free and unencumbered software released into the public domain",
    "gnu-opening": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "apache-opening": "license shall mean the terms and conditions for use reproduction and distribution",
    "mpl-opening": "licensable means having the right to grant to the maximum extent possible",
}

# Generic notices that can appear with any licence or without one. These are matched last.
NOTICE_PATTERNS = {
    "as-is": r"(?:is provided|is distributed on an) .{0,120}\bas is\b|without any warranty",
    "reserved": "all rights reserved",
    "copyright": r"^(?:copyright|©|c \d{4}) ?",
}

# GNU licence texts reference each other and include an example grant.
_GNU_BODY_PATTERN = r"unknown|copyright|as-is|denial|grant:\S*(?:GPL|GFDL)\S*"

# Map sequences of sentence labels to licences. Rules are applied in order and consume the sentences
# they match. ``unknown`` labels a sentence that contains a keyword but matches no known pattern.
RULES = (
    (
        rf"title:(\S+)(?: copyright| unknown)*+ gnu-opening(?: (?:{_GNU_BODY_PATTERN}))*+",
        "$1",
    ),
    (r"title:(\S+)(?: unknown)*+ (?:apache|mpl)-opening", "$1"),
    (
        "bsd-permission bsd-source bsd-binary bsd-advertising(?: unknown)*+ bsd-endorsement",
        "BSD-4-Clause",
    ),
    ("bsd-permission bsd-source bsd-binary bsd-endorsement", "BSD-3-Clause"),
    ("bsd-permission bsd-source bsd-binary", "BSD-2-Clause"),
    ("mit-permission mit-notice", "MIT"),
    ("mit-permission as-is", "MIT-0"),
    ("isc-permission", "ISC"),
    ("free-permission as-is", "0BSD"),
    ("zlib-permission zlib-origin(?: unknown)*+ zlib-altered zlib-notice", "Zlib"),
    ("unlicense-release", "Unlicense"),
    (r"(?:grant|tag):(\S+)", "$1"),
    ("public-domain", PUBLIC_DOMAIN),
    # "All rights reserved" often opens a licence header, so it applies only if no other licence matched.
    ("^(?=[^<]*+$).*?reserved.*", ALL_RIGHTS_RESERVED),
)

# Identifier pattern for each licence category. The least restrictive categories require a full match.
CATEGORIES = {
    "proprietary": ALL_RIGHTS_RESERVED,
    "non-commercial": "-NC",
    "no-derivatives": "-ND",
    "copyleft": "GPL|GFDL|MPL|EPL|EUPL|CDDL|-SA",
    "permissive": (
        r"^(?:LicenseRef-)?(?:MIT(?:-0)?|0BSD|BSD(?:-\d-Clause)?|(?:Apache|CC-BY)(?:-\d\.\d)?|BSL-1\.0|ISC|Zlib)$"
    ),
    "public-domain": rf"^(?:CC0-1\.0|Unlicense|{PUBLIC_DOMAIN})$",
}
# Most to least restrictive. A licence of unknown category prevents a text from being classified as permissive.
RESTRICTIVENESS_ORDER = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "unknown",
    "permissive",
    "public-domain",
)
