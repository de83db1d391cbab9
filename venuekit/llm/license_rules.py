"""Signature rules for licenses: what each is called, and how texts refer to it.

``LICENSES`` has a line a license: label, keywords of which every way to write
its name has one, and patterns for its name, its short identifier and its address.
``FORMS`` lists the ways to refer to a license, strongest first. Every license
in every form is one rule. Patterns apply to lower-cased text. In a name, ``{v}``
stands for the word "license" and what leads to the version number after it.
"""

import re
from typing import NamedTuple

LICENSES = r"""
mit            | mit,expat   | (?:mit|expat)(?:\s+/\s*x11)?                            | mit                     | opensource\.org/licenses/mit
x11            | x11         | x11                                                     | x11                     | x\.org/licenses
apache-1.1     | apache      | apache(?:\s+software)?{v}1\.1                           | apache-1\.1             | apache\.org/licenses/license-1\.1
apache-2.0     | apache      | apache(?:\s+software)?{v}2(?:\.0)?                      | apache-2\.0             | apache\.org/licenses/license-2\.0
apache-2.0     | apache      | apache,?\s*(?:version\s*|v)?2(?:\.0)?                   | apache-2                | opensource\.org/licenses/apache-2\.0
gpl-1.0        | general     | gnu\s+general\s+public{v}1(?:\.0)?                        | gpl-1\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/(?:old-licenses/)?gpl-1\.0
gpl-2.0        | gpl         | (?:gnu\s+)?gpl\s*,?\s*(?:version\s+|v|-)?2(?:\.0)?      | gpl-2\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0
gpl-3.0        | gpl         | (?:gnu\s+)?gpl\s*,?\s*(?:version\s+|v|-)?3(?:\.0)?      | gpl-3\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/gpl-3\.0
gpl-2.0        | general     | gnu\s+general\s+public{v}2(?:\.0)?                        | gnu-gpl-2\.0          | gnu\.org/licenses/gpl2
gpl-3.0        | general     | gnu\s+general\s+public{v}3(?:\.0)?                        | gnu-gpl-3\.0          | gnu\.org/licenses/gpl3
gpl            | general     | (?:gnu\s+)?general\s+public                             | gpl                     | gnu\.org/licenses/gpl\.
lgpl-2.0       | library     | gnu\s+library\s+general\s+public                        | lgpl-2\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/old-licenses/lgpl-2\.0
lgpl-2.1       | lgpl        | (?:gnu\s+)?lgpl\s*,?\s*(?:version\s+|v|-)?2\.1          | lgpl-2\.1(?:-only|-or-later|\+)? | gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1
lgpl-3.0       | lgpl        | (?:gnu\s+)?lgpl\s*,?\s*(?:version\s+|v|-)?3(?:\.0)?     | lgpl-3\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/lgpl-3\.0
lgpl-2.1       | lesser      | (?:gnu\s+)?lesser\s+general\s+public{v}2\.1             | gnu-lgpl-2\.1           | gnu\.org/licenses/lgpl2\.1
lgpl-3.0       | lesser      | (?:gnu\s+)?lesser\s+general\s+public{v}3(?:\.0)?        | gnu-lgpl-3\.0           | gnu\.org/licenses/lgpl3
lgpl           | lesser      | (?:gnu\s+)?lesser\s+general\s+public                    | lgpl                    | gnu\.org/licenses/lgpl\.
agpl-3.0       | affero      | (?:gnu\s+)?affero\s+general\s+public                    | agpl-3\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/agpl
gfdl           | documentation | gnu\s+free\s+documentation                            | gfdl-1\.[123](?:-only|-or-later)? | gnu\.org/licenses/fdl
bsd-2-clause   | bsd         | (?:2-clause\s+bsd|bsd\s+2-clause|simplified\s+bsd|freebsd) | bsd-2-clause         | opensource\.org/licenses/bsd-2-clause
bsd-3-clause   | bsd         | (?:3-clause\s+bsd|bsd\s+3-clause|new\s+bsd|modified\s+bsd) | bsd-3-clause         | opensource\.org/licenses/bsd-3-clause
bsd-4-clause   | bsd         | (?:4-clause\s+bsd|bsd\s+4-clause|original\s+bsd)        | bsd-4-clause            | spdx\.org/licenses/bsd-4-clause
0bsd           | bsd         | (?:zero-clause\s+bsd|bsd\s+zero\s+clause)               | 0bsd                    | opensource\.org/licenses/0bsd
bsd            | bsd         | bsd(?:-style)?                                          | bsd                     | opensource\.org/licenses/bsd-license
isc            | isc         | isc                                                     | isc                     | opensource\.org/licenses/isc
zlib           | zlib        | zlib(?:/libpng)?                                        | zlib                    | zlib\.net/zlib_license
libpng         | libpng      | libpng                                                  | libpng(?:-2\.0)?        | libpng\.org/pub/png/src/libpng-license
mpl-1.0        | mozilla     | mozilla\s+public{v}1\.0                                 | mpl-1\.0                | mozilla\.org/mpl/1\.0
mpl-1.1        | mozilla     | mozilla\s+public{v}1\.1                                 | mpl-1\.1                | mozilla\.org/mpl/1\.1
mpl-2.0        | mozilla     | mozilla\s+public{v}2(?:\.0)?                            | mpl-2\.0                | mozilla\.org/(?:en-us/)?mpl/2\.0
mpl            | mozilla     | mozilla\s+public                                        | mpl                     | mozilla\.org/mpl
epl-1.0        | eclipse     | eclipse\s+public{v}1(?:\.0)?                            | epl-1\.0                | eclipse\.org/legal/epl-v10
epl-2.0        | eclipse     | eclipse\s+public{v}2(?:\.0)?                            | epl-2\.0                | eclipse\.org/legal/epl-2\.0
epl            | eclipse     | eclipse\s+public                                        | epl                     | eclipse\.org/legal/epl
edl-1.0        | eclipse     | eclipse\s+distribution                                  | edl-1\.0                | eclipse\.org/org/documents/edl-v10
cddl-1.0       | distribution | common\s+development\s+and\s+distribution{v}1\.0        | cddl-1\.0               | opensource\.org/licenses/cddl-1\.0
cddl-1.1       | distribution | common\s+development\s+and\s+distribution{v}1\.1        | cddl-1\.1               | opensource\.org/licenses/cddl-1\.1
cddl           | distribution | common\s+development\s+and\s+distribution               | cddl                    | opensource\.org/licenses/cddl
cpl-1.0        | common      | common\s+public\s+licen[cs]e                            | cpl-1\.0                | opensource\.org/licenses/cpl1\.0
eupl-1.1       | european    | european\s+union\s+public{v}1\.1                        | eupl-1\.1               | eupl\.eu/1\.1
eupl-1.2       | european    | european\s+union\s+public{v}1\.2                        | eupl-1\.2               | eupl\.eu/1\.2
eupl           | european    | european\s+union\s+public                               | eupl                    | eupl\.eu
artistic-1.0   | artistic    | artistic{v}1(?:\.0)?                                    | artistic-1\.0           | opensource\.org/licenses/artistic-1\.0
artistic-2.0   | artistic    | artistic{v}2(?:\.0)?                                    | artistic-2\.0           | opensource\.org/licenses/artistic-2\.0
artistic       | artistic    | artistic                                                | artistic                | opensource\.org/licenses/artistic
bsl-1.0        | boost       | boost\s+software                                        | bsl-1\.0                | boost\.org/license_1_0
unlicense      | unlicense   | unlicense                                               | unlicense               | unlicense\.org
wtfpl          | wtfpl       | wtfpl                                                   | wtfpl                   | wtfpl\.net
psf-2.0        | python      | python\s+software\s+foundation                          | (?:psf|python)-2\.0     | docs\.python\.org/[0-9./]*license
php-3.0        | php         | php{v}3\.0                                              | php-3\.0                | php\.net/license/3_0\.
php-3.01       | php         | php{v}3\.01                                             | php-3\.01               | php\.net/license/3_01
php            | php         | php                                                     | php                     | php\.net/license
ruby           | ruby        | ruby                                                    | ruby                    | ruby-lang\.org/en/about/license
ofl-1.1        | font        | (?:sil\s+)?open\s+font                                  | ofl-1\.1                | scripts\.sil\.org/ofl
odbl-1.0       | database    | open\s+(?:data\s+commons\s+open\s+)?database            | odbl-1\.0               | opendatacommons\.org/licenses/odbl
odc-by-1.0     | attribution | open\s+data\s+commons\s+attribution                     | odc-by-1\.0             | opendatacommons\.org/licenses/by
cc0-1.0        | cc0         | cc0(?:\s+1\.0)?(?:\s+universal)?                        | cc0-1\.0                | creativecommons\.org/publicdomain/zero
cc-by          | creative,cc | (?:creative\s+commons\s+attribution|cc[\s-]by(?![\s-][ns]))(?:\s+[1-4]\.0)? | cc-by-[1-4]\.0   | creativecommons\.org/licenses/by/
cc-by-sa       | sharealike  | creative\s+commons\s+attribution[\s-]+sharealike        | cc-by-sa-[1-4]\.0       | creativecommons\.org/licenses/by-sa
cc-by-sa       | by-sa       | cc[\s-]by-sa(?:\s+[1-4]\.0)?                            | cc-by-sa                | creativecommons\.org/licenses/sa
cc-by-nc       | noncommercial | creative\s+commons\s+attribution[\s-]+noncommercial   | cc-by-nc-[1-4]\.0       | creativecommons\.org/licenses/by-nc/
cc-by-nc       | by-nc       | cc[\s-]by-nc(?:-(?:sa|nd))?(?:\s+[1-4]\.0)?             | cc-by-nc                | creativecommons\.org/licenses/nc
cc-by-nd       | noderiv     | creative\s+commons\s+attribution[\s-]+noderiv(?:ative)?s? | cc-by-nd-[1-4]\.0     | creativecommons\.org/licenses/by-nd
cc-by-nd       | by-nd       | cc[\s-]by-nd(?:\s+[1-4]\.0)?                            | cc-by-nd                | creativecommons\.org/licenses/nd
ms-pl          | microsoft   | microsoft\s+public                                      | ms-pl                   | opensource\.org/licenses/ms-pl
ms-rl          | microsoft   | microsoft\s+reciprocal                                  | ms-rl                   | opensource\.org/licenses/ms-rl
openssl        | openssl     | openssl                                                 | openssl                 | openssl\.org/source/license
postgresql     | postgresql  | postgresql                                              | postgresql              | postgresql\.org/about/licence
apache         | apache      | apache                                                  | apache                  | apache\.org/licenses(?:/|\b)
"""

#: What ``{v}`` stands for.
VERSION = r"\s+licen[cs]e,?\s+(?:[-(]\s*)?(?:version\s+|v\.?\s*)?"

GRANTED = r"(?:licen[cs]ed|released|distributed|redistributed|available|provided|published|covered)\s+under\s"

#: Name, confidence and pattern, strongest first.
FORMS = (
    ("identifier", 1.0, r"spdx-license-identifier:\s*{id}(?![\w.-])"),
    ("grant", 0.9, r"\b" + GRANTED + r"\s*(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?{name}\b(?:\s+licen[cs]e)?"),
    ("address", 0.8, r"https?://(?:www\.)?{address}"),
    ("field", 0.7, r"\blicen[cs]e\s*[:=]\s*[\x22']?{id}(?![\w.-])"),
    ("name", 0.6, r"\b{name}{end}"),
)

#: Matches every text that a rule of any form matches.
PREFILTER = rf"licen[cs]e|https?://|{GRANTED}"


class Rule(NamedTuple):
    label: str
    keywords: list[str]
    pattern: str
    priority: int
    confidence: float


def literal(pattern: str) -> str:
    """The longest text that all matches of an identifier's or address's pattern contain."""
    parts = re.split(r"\(\?:[^)]*\)\??|\[[^]]*\]\*?|[^\\]\?", pattern)
    return max((part.replace("\\", "") for part in parts), key=len)


def signature_rules() -> list[Rule]:
    """Every license in every form, by priority and then by the table's order."""
    lines = [[part.strip() for part in line.split(" | ")] for line in LICENSES.strip().splitlines()]
    rules = []
    for priority, (form, confidence, pattern) in enumerate(FORMS):
        for label, keywords, name, short, address in lines:
            # a version is complete, and has the word "license" before it
            end = r"(?!\.?\d)" if "{v}" in name else r"\s+licen[cs]e\b"
            own = {"address": [literal(address)], "identifier": [literal(short)], "field": [literal(short)]}
            whole = f"(?:{name.replace('{v}', VERSION)})" + ("" if form == "name" else r"(?!\.?\d)")
            rules.append(Rule(label, own.get(form) or keywords.split(","), pattern.format(
                name=whole, end=end, id=f"(?:{short})", address=address), priority, confidence))
    return rules
