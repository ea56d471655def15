"""The licence signatures that ``licenses`` looks for, as regular expressions over normalised text.

Normalised text is lower case, with every run of other characters than letters
and digits replaced by one blank, so "GPL-3.0-or-later" reads "gpl 3 0 or later".
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A signature: ``pattern`` is tried only on texts that contain ``keyword``; of equal spans the higher ``priority`` counts."""

    label: str
    keyword: str
    pattern: str
    priority: int
    weight: float


#: label, keyword, the licence's name in prose, its short identifier.
LICENSES = [
    ("apache-1.1", "apache", r"apache(?: software)? license (?:version |v)?1 1", "apache 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? license,? ?(?:version |v)?2(?: 0)?", "apache 2 0"),
    ("mit", "mit|expat", r"(?:expat|mit) license", "mit"),
    ("mit-0", "no attribution", r"mit no attribution(?: license)?", "mit 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: license)?", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?", "bsd 4 clause"),
    ("0bsd", "bsd", r"zero clause bsd(?: license)?", "0bsd"),
    ("isc", "isc", r"isc license", "isc"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", "zlib"),
    ("gpl-1.0", "gpl|general public", r"(?:gnu )?(?:general public license|gpl) ?(?:version |v)?1(?: 0)?", "gpl 1 0"),
    ("gpl-2.0", "gpl|general public", r"(?:gnu )?(?:general public license|gpl) ?(?:version |v)?2(?: 0)?", "gpl 2 0"),
    ("gpl-3.0", "gpl|general public", r"(?:gnu )?(?:general public license|gpl) ?(?:version |v)?3(?: 0)?", "gpl 3 0"),
    ("lgpl-2.0", "lgpl|general public", r"(?:gnu )?(?:library general public license|lgpl) ?(?:version |v)?2(?: 0)?", "lgpl 2 0"),
    ("lgpl-2.1", "lgpl|general public", r"(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v)?2 1", "lgpl 2 1"),
    ("lgpl-3.0", "lgpl|general public", r"(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v)?3(?: 0)?", "lgpl 3 0"),
    ("agpl-3.0", "agpl|affero", r"(?:gnu )?(?:affero general public license|agpl) ?(?:version |v)?3(?: 0)?", "agpl 3 0"),
    ("mpl-1.1", "mozilla", r"mozilla public license ?(?:version |v)?1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license ?(?:version |v)?2(?: 0)?", "mpl 2 0"),
    ("epl-1.0", "eclipse", r"eclipse public license ?(?:version |v)?1(?: 0)?", "epl 1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license ?(?:version |v)?2(?: 0)?", "epl 2 0"),
    ("cddl-1.0", "development and distribution", r"common development and distribution license(?: (?:version |v)?1(?: 0)?)?", "cddl 1 0"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: (?:version |v)?1 2)?", "eupl 1 2"),
    ("artistic-2.0", "artistic", r"artistic license(?: (?:version |v)?2(?: 0)?)?", "artistic 2 0"),
    ("bsl-1.0", "boost", r"boost software license(?: (?:version |v)?1(?: 0)?)?", "bsl 1 0"),
    ("busl-1.1", "business source", r"business source license(?: (?:version |v)?1 1)?", "busl 1 1"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", "unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: (?:version |v)?2)?", "wtfpl"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("python-2.0", "python software", r"python software foundation license(?: (?:version |v)?2)?", "python 2 0"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", "postgresql"),
    ("openssl", "openssl", r"openssl license", "openssl"),
    ("php-3.01", "php", r"php license(?: (?:version |v)?3 01)?", "php 3 01"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: (?:version |v)?1 1)?", "ofl 1 1"),
    ("odbl-1.0", "database license", r"open (?:data commons )?(?:open )?database license(?: (?:version |v)?1 0)?", "odbl 1 0"),
    ("ms-pl", "microsoft public", r"microsoft public license", "ms pl"),
]

#: Creative Commons terms: the words after "attribution" and the letters after "cc by".
CREATIVE_COMMONS = [("", ""), (" share ?alike", " sa"), (" no ?deriv(?:ative)?s", " nd"), (" non ?commercial", " nc"),
                    (" non ?commercial share ?alike", " nc sa"), (" non ?commercial no ?deriv(?:ative)?s", " nc nd")]
CREATIVE_COMMONS_VERSIONS = ["2 0", "2 5", "3 0", "4 0"]

#: Ways to state a licence: text before its name or identifier, priority and how surely it grants the licence.
IN_PROSE = [
    (r"(?:licensed|released|distributed|available|provided|published) under (?:the )?(?:terms of (?:the )?)?", 3, 0.9),
    (r"(?:subject to|governed by|covered by|see|read) (?:the )?(?:terms of (?:the )?)?", 2, 0.7),
    (r"", 1, 0.5),
]
BY_IDENTIFIER = [(r"spdx license identifier ", 4, 1.0), (r"license ", 2, 0.8)]

_FOUNDATION = r"(?: as)? published by the free software foundation (?:either )?version "
_USE = r"permission to use copy modify (?:and |and or )?distribute this software "

#: label, keyword, what the licence or its usual notice says without naming an identifier, how surely that grants it.
#: Of wordings that start alike the longest in the text counts, so the shorter one has the licence that says no more.
TEXTS = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge(?: to any person obtaining a copy of this software)?", 0.9),
    ("bsl-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software", 0.9),
    ("ofl-1.1", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of the font software", 0.9),
    ("0bsd", "hereby granted", _USE + r"for any purpose with or without fee is hereby granted", 0.9),
    ("isc", "hereby granted", _USE + r"for any purpose with or without fee is hereby granted provided that the above copyright notice", 0.9),
    ("hpnd", "hereby granted", _USE + r"and its documentation for any purpose (?:and )?without fee is hereby granted", 0.9),
    ("postgresql", "hereby granted", _USE + r"and its documentation for any purpose without fee and without a written agreement is hereby granted", 0.9),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms(?: with or without modification are permitted)?", 0.9),
    ("bsd-3-clause", "endorse or promote", r"contributors may be used to endorse or promote products derived from this software", 0.7),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display", 0.7),
    ("zlib", "held liable", r"without any express or implied warranty in no event will the authors be held liable", 0.7),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 0.9),
    ("cc0-1.0", "neighboring rights", r"waived all copyright and related or neighboring rights", 0.9),
    ("apache-2.0", "hereby grants", r"subject to the terms and conditions of this license each contributor hereby grants to you a perpetual", 0.9),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0", 0.9),
    ("wtfpl", "verbatim or modified", r"permitted to copy and distribute verbatim or modified copies of this license document", 0.9),
    ("gpl-1.0", "free software foundation", r"(?:gnu )?general public license" + _FOUNDATION + "1", 0.9),
    ("gpl-2.0", "free software foundation", r"(?:gnu )?general public license" + _FOUNDATION + "2", 0.9),
    ("gpl-3.0", "free software foundation", r"(?:gnu )?general public license" + _FOUNDATION + "3", 0.9),
    ("lgpl-2.0", "free software foundation", r"(?:gnu )?(?:library|lesser) general public license" + _FOUNDATION + "2", 0.9),
    ("lgpl-2.1", "free software foundation", r"(?:gnu )?lesser general public license" + _FOUNDATION + "2 1", 0.9),
    ("lgpl-3.0", "free software foundation", r"(?:gnu )?lesser general public license" + _FOUNDATION + "3", 0.9),
    ("agpl-3.0", "free software foundation", r"(?:gnu )?affero general public license" + _FOUNDATION + "3", 0.9),
]


def _creative_commons():
    for words, letters in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS:
            name = f"cc by{letters} {version}"
            yield (name.replace(" ", "-")[:-2] + "." + version[-1], "creative commons|cc by|cc attribution",
                   rf"(?:creative commons|cc) (?:attribution|by)(?:{words}|{letters}) {version}", name)


def rules() -> list[Rule]:
    """One rule per licence and way to state it, a few hundred in all; licences with several keywords have a rule for each.

    TEXTS add the grants and notices that stand in files which name no licence or put other words before its version.
    """
    out = [Rule(label, keyword, pattern, 3, weight) for label, keyword, pattern, weight in TEXTS]
    for label, keywords, name, identifier in [*LICENSES, *_creative_commons()]:
        for keyword in keywords.split("|"):
            out += [Rule(label, keyword, before + name, priority, weight) for before, priority, weight in IN_PROSE]
        out += [Rule(label, identifier.split(" ")[0], before + identifier, priority, weight) for before, priority, weight in BY_IDENTIFIER]
    return out
