"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Sentence patterns quote the public licence texts and notices in normalised form: lowercase, with single
spaces and no punctuation except the dot in a version number.
"""

from __future__ import annotations

# Prefilter: every licensing-related sentence contains one of these keywords.
LEGAL_KEYWORDS_PATTERN = (
    r"licen[sc]|copyright|©|rights\W+reserved|permission|warrant|liab(?:le|ility)\W+for|redistribut"
    r"|public\W+domain|creative\W+commons|cc\Wby|cc0\b|gpl|endorse\W+or|advertising\W+materials"
)

_GRANT_WORDS = (
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it|modify this document|to you) under"
    r"|subject to|governed by|covered by|spdx license identifier|^license)"
)
_GRANT = rf"{_GRANT_WORDS}(?: the terms of)?(?: either(?: of)?| both)?(?: the| an?)?"
_NEGATION_WORDS = r"(?:not|never|no longer|n t)(?: be| been)?"
# An additional licence in the same grant, as in "MIT OR Apache-2.0".
_ADDITIONAL_LICENSE = (
    r"\b(?:and|or)(?=(?: under)?(?: the| an?)? "
    r"(?:[al]?gpl|gfdl|apache|mpl|epl|eupl|cddl|cc by|cc0|bsd|\d clause|mit|isc|zlib|bsl|artistic|unlicense)\b)"
    rf"(?<={_GRANT_WORDS} .{{1,150}})(?<!{_NEGATION_WORDS} {_GRANT_WORDS} .{{1,150}})(?: under)?"
)

# Replacements that normalise equivalent spellings, applied in order.
NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"\b([al]?gpl) ?v(\d)", "$1 $2"),
    (r"\b(?:version |ver |v ?)(?=\d)", ""),
    (r"(?<=\b\d)\.0\b", ""),
    (r"(?:gnu )?(?:affero general public license|\bagpl\b)", "agpl"),
    (r"(?:gnu )?(?:(?:lesser|library) general public license|\blgpl\b)", "lgpl"),
    (r"(?:gnu )?(?:general public license|\bgpl\b)", "gpl"),
    (r"(?:gnu )?(?:free documentation license|\bg?fdl\b)", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"european union public license", "eupl"),
    (r"boost software license", "bsl"),
    (r"creative commons zero", "cc0"),
    (r"creative commons attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative)?s", "nd"),
    (_ADDITIONAL_LICENSE, "; licensed under"),
)

# The version may appear several words after the name, but must be within the same grant.
_GNU_LICENSE = r"([al]?gpl|gfdl)\b[^\d;]{0,70}(\d(?:\.[1-3])?)"

# (sentence ID, pattern) pairs, matched in order. Group references such as $1 add the variant or version to the ID.
SENTENCE_PATTERNS = (
    ("GNU_LATER:$1:$2", rf"{_GRANT} {_GNU_LICENSE}[^\d;]{{0,50}} later"),
    ("GNU:$1:$2", rf"{_GRANT} {_GNU_LICENSE}"),
    ("GNU_ANY:$1", rf"{_GRANT} ([al]?gpl|gfdl)"),
    ("APACHE:$1", rf"{_GRANT} apache(?: software)?(?: license)? (2|1\.1)"),
    ("VERSIONED:$1:$2", rf"{_GRANT} (mpl|epl|eupl|cddl) (\d(?:\.[12])?)"),
    ("COMMONS:$1:$2:$3", rf"{_GRANT} cc by(?: (nc))?(?: (sa|nd))? (\d(?:\.5)?)"),
    ("COMMONS_ZERO", rf"{_GRANT} cc0"),
    ("BSD_NAMED:$1$2", rf"{_GRANT} (?:bsd ([234]) clause|([234]) clause bsd)"),
    ("NAMED:$1", rf"{_GRANT} (mit|isc|zlib|unlicense)"),
    ("ARTISTIC:$1", rf"{_GRANT} artistic(?: license)? ([12])"),
    ("BOOST", rf"{_GRANT} bsl 1(?!\.)"),
    (
        "BOOST_GRANT",
        r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "BOOST_NOTICE",
        r"the copyright notices in the software and this entire statement",
    ),
    (
        "ZLIB_AS_IS",
        r"this software is provided as is without any express or implied warranty",
    ),
    (
        "ZLIB_GRANT",
        r"permission is granted to anyone to use this software for any purpose including commercial",
    ),
    (
        "MIT_GRANT",
        r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "MIT_NOTICE",
        r"the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    ),
    ("MIT_AS_IS", r"the software is provided as is without warranty of any kind"),
    (
        "ISC_GRANT",
        r"permission to use copy modify and(?: or)? distribute this software for any purpose",
    ),
    (
        "ISC_NOTICE",
        r"provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "ISC_AS_IS",
        r"the software is provided as is and the authors? disclaims? all warranties",
    ),
    (
        "BSD_GRANT",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD_SOURCE",
        r"redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD_BINARY",
        r"redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BSD_ENDORSE",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "BSD_AS_IS",
        r"this software is provided by .{1,100} as is and any express(?:ed)? or implied warranties",
    ),
    (
        "NO_LIABILITY",
        r"in no event (?:shall|will) .{1,100} be (?:held )?liable for any",
    ),
    ("APACHE_TITLE", r"apache license 2 january 2004"),
    (
        "APACHE_TERMS",
        r"license shall mean the terms and conditions for use reproduction and distribution",
    ),
    (
        "APACHE_COMPLY",
        r"you may not use this file except in compliance with the license",
    ),
    ("APACHE_OBTAIN", r"you may obtain a copy of the license at"),
    ("APACHE_AS_IS", r"distributed under the license is distributed on an as is basis"),
    ("APACHE_SEE", r"see the license for the specific language governing permissions"),
    (
        "GNU_TITLE:$1:$2",
        r"([al]?gpl|gfdl) (\d(?:\.[1-3])?) (?:\d\d? )?(?:february|march|june|november) \d{4}",
    ),
    (
        "GNU_VERBATIM",
        r"everyone is permitted to copy and distribute verbatim copies of this license document",
    ),
    (
        "GNU_AS_IS",
        r"is distributed in the hope that it will be useful but without any warranty",
    ),
    ("GNU_SEE", r"see the [al]?gpl for more details"),
    ("GNU_COPY", r"you should have received a copy of the [al]?gpl"),
    (
        "UNLICENSE",
        r"this is free and unencumbered software released into the public domain",
    ),
    (
        "PUBLIC_DOMAIN",
        r"(?:dedicated to|released into|placed in(?:to)?|work is in) the public domain",
    ),
    ("RESERVED", r"all rights reserved"),
    ("COPYRIGHT", r"copyright(?: c)? (?:19|20)\d\d"),
)

# A negated grant. It is matched first so that no other pattern mistakes it for a grant.
DENIAL = ("DENIAL", rf"{_NEGATION_WORDS} {_GRANT}")

# (SPDX identifier, sentence sequence) pairs. A rule consumes the sentences it matches, so longer
# sequences come first. Variants are uppercased, and single-digit versions get a ".0" suffix.
LICENSE_PATTERNS = (
    (
        "BSD-4-Clause",
        r"<BSD_GRANT><BSD_SOURCE><BSD_BINARY><BSD_ADVERTISING><BSD_ENDORSE>",
    ),
    ("BSD-3-Clause", r"<BSD_GRANT><BSD_SOURCE><BSD_BINARY><BSD_ENDORSE>"),
    ("BSD-2-Clause", r"<BSD_GRANT><BSD_SOURCE><BSD_BINARY><BSD_AS_IS>"),
    ("MIT", r"<MIT_GRANT><MIT_NOTICE>"),
    ("MIT-0", r"<MIT_GRANT><MIT_AS_IS>"),
    ("ISC", r"<ISC_GRANT><ISC_NOTICE>"),
    ("0BSD", r"<ISC_GRANT><ISC_AS_IS>"),
    ("Zlib", r"<ZLIB_AS_IS><NO_LIABILITY><ZLIB_GRANT>|<NAMED:ZLIB>"),
    ("BSL-1.0", r"<BOOST_GRANT><BOOST_NOTICE>|<BOOST>"),
    ("Apache-2.0", r"<APACHE_TITLE>(?:<UNKNOWN>)?<APACHE_TERMS>"),
    ("$1-$2-only", r"<GNU_TITLE:(\w+):([\d.]+)>(?:<COPYRIGHT>)?<GNU_VERBATIM>"),
    ("$1-$2-or-later", r"<GNU_LATER:(\w+):([\d.]+)>"),
    ("$1-$2-only", r"<GNU:(\w+):([\d.]+)>"),
    # The terms of these licences allow any version to be chosen when the grant does not specify one.
    ("GPL-1.0-or-later", r"<GNU_ANY:GPL>"),
    ("LGPL-2.0-or-later", r"<GNU_ANY:LGPL>"),
    ("AGPL-3.0-or-later", r"<GNU_ANY:AGPL>"),
    ("GFDL-1.1-or-later", r"<GNU_ANY:GFDL>"),
    ("Apache-$1", r"<APACHE:([\d.]+)>"),
    ("Artistic-$1", r"<ARTISTIC:([\d.]+)>"),
    ("$1-$2", r"<VERSIONED:(\w+):([\d.]+)>"),
    ("CC-BY-$1-$2-$3", r"<COMMONS:(\w+):(\w+):([\d.]+)>"),
    ("CC-BY-$1-$2", r"<COMMONS::?(\w+)::?([\d.]+)>"),
    ("CC-BY-$1", r"<COMMONS:::([\d.]+)>"),
    ("CC0-1.0", r"<COMMONS_ZERO>"),
    ("BSD-$1-Clause", r"<BSD_NAMED:(\d)\.0>"),
    ("Unlicense", r"<(?:NAMED:)?UNLICENSE>"),
    ("$1", r"<NAMED:(\w+)>"),
    ("LicenseRef-Public-Domain", r"<PUBLIC_DOMAIN>"),
    # Open licences often begin with this phrase too, so it applies only if no earlier rule matched.
    ("LicenseRef-All-Rights-Reserved", r"^(?=[^\[]*$).*<RESERVED>"),
)

# (category, licence name pattern) pairs, ordered from most to least restrictive.
CATEGORY_PATTERNS = (
    ("proprietary", r"All-Rights-Reserved"),
    ("non_commercial", r"-NC-"),
    ("no_derivatives", r"-ND-"),
    ("copyleft", r"^(?:A?GPL|GFDL|EUPL)|-SA-"),
    ("weak_copyleft", r"^(?:LGPL|MPL|EPL|CDDL|Artistic)"),
    ("permissive", r"^(?:MIT|ISC|Apache|Zlib|BSL|CC-BY)|BSD"),
    ("public_domain", r"^CC0|Unlicense|Public-Domain"),
)
