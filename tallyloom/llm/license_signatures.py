"""License detection signatures, ordered from highest to lowest confidence.

Each rule is a label, a keyword and a regex pattern. Patterns match whole words in normalized text, which is
lowercased with ASCII punctuation and whitespace collapsed to single spaces, so ``GPL-2.0+`` becomes
``gpl 2 0``. The keyword is a word that every match contains, or a ``|``-separated list of words of which every
match contains at least one. Labels follow the SPDX license list.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule. When two detections overlap, the higher ``confidence`` takes priority."""

    label: str
    keyword: str
    pattern: str
    confidence: float


LICENSE = "licen[sc]e"
# Optional text between a license name and its version number.
VERSION = f"(?:{LICENSE} )?(?:version |ver |v ?)?"
SPDX = "spdx license identifier"
BY_FSF = "(?:as published by the free software foundation (?:inc )?(?:either )?)?"
GNU_TAIL = f"public {LICENSE} (?:[al]?gpl )?{BY_FSF}{VERSION}"
CC = "creative commons (?:attribution|by)"
NC = "(?:non ?commercial|nc)"
SA = "(?:share ?alike|sa)"
ND = "(?:no ?deriv(?:s|atives|ative works)|nd)"
CC_URL = "creativecommons org licenses"
OSI_URL = "opensource org licenses?"
GNU_URL = "gnu org (?:licenses|copyleft) (?:old licenses )?"

# Identifiers used in SPDX tags. GNU identifiers may have a suffix stating whether later versions apply.
GNU_IDS = ("agpl-3.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0")
SPDX_IDS = [
    *"0bsd apache-2.0 bsd-2-clause bsd-3-clause bsl-1.0 cc0-1.0 epl-2.0".split(),
    *"isc mit mit-0 mpl-2.0 unlicense zlib".split(),
    *(name + suffix for name in GNU_IDS for suffix in ("", "-only", "-or-later")),
]
SPDX_WORDS = {name: name.replace("-", " ").replace(".", " ") for name in SPDX_IDS}
SPDX_EXCEPTION = r"(?: with (?:\S+ ){1,3}(?:exception|note)(?: \d \d)?)?"
SPDX_OPERAND = (
    rf"(?:{'|'.join(SPDX_WORDS.values())}|licenseref(?: \S+){{1,3}}){SPDX_EXCEPTION}"
)

# Match the first license in an SPDX expression and each later operand. For later operands, only the
# ``own`` capture group counts as the detection.
SPDX_TAG_RULES = [
    *((name, "spdx", f"{SPDX} {words}") for name, words in SPDX_WORDS.items()),
    *(
        (name, "spdx", f"{SPDX} (?:{SPDX_OPERAND} (?:or|and) )+(?P<own>{words})")
        for name, words in SPDX_WORDS.items()
    ),
]

# Distinctive phrases from the license text itself.
LICENSE_TEXT_RULES = [
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "afl-3.0",
        "academic",
        f"this academic free {LICENSE} the {LICENSE} applies to any original work",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "apache-1.1",
        "apache",
        "the names apache and apache software foundation must not be used to endorse",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution 1 definitions",
    ),
    (
        "artistic-1.0",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    (
        "artistic-2.0",
        "artistic",
        "maintains some artistic control over the development of that package",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "blueoak-1.0.0",
        "permission",
        "gives everyone as much permission to work with this software as possible",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of (?:\S+ ){1,20}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "accompanying",
        "or organization obtaining a copy of the software and accompanying documentation",
    ),
    (
        "busl-1.1",
        "redistribute",
        "redistribute and make non production use of the licensed work",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "commons-clause",
        "sell",
        f"the {LICENSE} does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "hpnd",
        "supporting",
        "both that copyright notice and this permission notice appear in supporting",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "osl-3.0",
        "original",
        f"this open software {LICENSE} the {LICENSE} applies to any original work",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|document|publication|work) may be reproduced",
    ),
    (
        "unicode",
        "unicode",
        "obtaining a copy of the unicode data files and any associated documentation",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "upl-1.0",
        "condition",
        "subject to the condition set forth below permission is hereby granted",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# URLs where licenses are published.
LICENSE_URL_RULES = [
    ("agpl-3.0", "gnu", f"{GNU_URL}agpl(?: 3 0)?"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", f"{OSI_URL} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{OSI_URL} bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", rf"{CC_URL} by \d \d"),
    ("cc-by-nc", "creativecommons", rf"{CC_URL} by nc \d \d"),
    ("cc-by-nc-nd", "creativecommons", rf"{CC_URL} by (?:nc nd|nd nc) \d \d"),
    ("cc-by-nc-sa", "creativecommons", rf"{CC_URL} by nc sa \d \d"),
    ("cc-by-nd", "creativecommons", rf"{CC_URL} by nd \d \d"),
    ("cc-by-sa", "creativecommons", rf"{CC_URL} by sa \d \d"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cecill", "cecill", "www cecill info"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu", f"{GNU_URL}fdl"),
    ("gpl-2.0", "gnu", f"{GNU_URL}gpl 2 0"),
    ("gpl-3.0", "gnu", f"{GNU_URL}gpl 3 0"),
    ("isc", "opensource", f"{OSI_URL} isc"),
    ("lgpl-2.1", "gnu", f"{GNU_URL}lgpl 2 1"),
    ("lgpl-3.0", "gnu", f"{GNU_URL}lgpl 3 0"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "opensource", f"{OSI_URL} mit"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

# License names with a version or variant.
VERSIONED_NAME_RULES = [
    ("afl-2.1", "academic|afl", f"(?:academic free|afl) {VERSION}2 1"),
    ("afl-3.0", "academic|afl", f"(?:academic free|afl) {VERSION}3 0"),
    ("agpl-1.0", "affero", f"affero general {GNU_TAIL}1"),
    ("agpl-3.0", "affero", f"affero general {GNU_TAIL}3"),
    ("agpl-3.0", "agpl|agpl3|agplv3", f"agpl(?: {VERSION}|v?)3"),
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache v?2(?: 0)? {LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{LICENSE}|licencia|lizenz|under(?: the)?) apache v?2 0",
    ),
    ("apsl-2.0", "apple|apsl", f"(?:apple public source|apsl) {VERSION}2 0"),
    ("artistic-1.0", "artistic", f"artistic {VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic {VERSION}2 0"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:modified|new|revised) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE}",
    ),
    ("busl-1.1", "business|busl", f"(?:business source|busl) {VERSION}1 1"),
    ("cc-by-2.0", "cc|creative", f"(?:cc by|{CC}) {VERSION}2 0"),
    ("cc-by-2.5", "cc|creative", f"(?:cc by|{CC}) {VERSION}2 5"),
    ("cc-by-3.0", "cc|creative", f"(?:cc by|{CC}) {VERSION}3 0"),
    ("cc-by-4.0", "cc|creative", f"(?:cc by|{CC}) {VERSION}4 0"),
    ("cc-by-nc-2.0", "cc|creative", f"(?:cc by|{CC}) {NC} {VERSION}2 0"),
    ("cc-by-nc-3.0", "cc|creative", f"(?:cc by|{CC}) {NC} {VERSION}3 0"),
    ("cc-by-nc-4.0", "cc|creative", f"(?:cc by|{CC}) {NC} {VERSION}4 0"),
    ("cc-by-nc-nd-3.0", "cc|creative", f"(?:cc by|{CC}) {NC} {ND} {VERSION}3 0"),
    ("cc-by-nc-nd-4.0", "cc|creative", f"(?:cc by|{CC}) {NC} {ND} {VERSION}4 0"),
    ("cc-by-nc-sa-3.0", "cc|creative", f"(?:cc by|{CC}) {NC} {SA} {VERSION}3 0"),
    ("cc-by-nc-sa-4.0", "cc|creative", f"(?:cc by|{CC}) {NC} {SA} {VERSION}4 0"),
    ("cc-by-nd-3.0", "cc|creative", f"(?:cc by|{CC}) {ND} {VERSION}3 0"),
    ("cc-by-nd-4.0", "cc|creative", f"(?:cc by|{CC}) {ND} {VERSION}4 0"),
    ("cc-by-sa-2.0", "cc|creative", f"(?:cc by|{CC}) {SA} {VERSION}2 0"),
    ("cc-by-sa-2.5", "cc|creative", f"(?:cc by|{CC}) {SA} {VERSION}2 5"),
    ("cc-by-sa-3.0", "cc|creative", f"(?:cc by|{CC}) {SA} {VERSION}3 0"),
    ("cc-by-sa-4.0", "cc|creative", f"(?:cc by|{CC}) {SA} {VERSION}4 0"),
    (
        "cc0-1.0",
        "cc0",
        f"cc0 {VERSION}1 0(?: universal)?(?: public domain dedication)?",
    ),
    (
        "cddl-1.0",
        "cddl|distribution",
        f"(?:common development and distribution|cddl) {VERSION}1 0",
    ),
    (
        "cddl-1.1",
        "cddl|distribution",
        f"(?:common development and distribution|cddl) {VERSION}1 1",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:community data {LICENSE} agreement|cdla) sharing"),
    ("cecill-2.1", "cecill", f"cecill {VERSION}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland (?:– )?namensnennung (?:– )?{VERSION}2 0",
    ),
    ("ecl-2.0", "ecl|educational", f"(?:educational community|ecl) {VERSION}2 0"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse|epl", f"(?:eclipse public|epl) {VERSION}1 0"),
    ("epl-2.0", "eclipse|epl", f"(?:eclipse public|epl) {VERSION}2 0"),
    ("etalab-2.0", "etalab|ouverte", f"(?:licence ouverte|etalab) {VERSION}2 0"),
    ("eupl-1.1", "eupl|european", f"(?:european union public|eupl) {VERSION}1 1"),
    ("eupl-1.2", "eupl|european", f"(?:european union public|eupl) {VERSION}1 2"),
    ("gfdl-1.1", "documentation|gfdl", f"(?:free documentation|gfdl) {VERSION}1 1"),
    ("gfdl-1.2", "documentation|gfdl", f"(?:free documentation|gfdl) {VERSION}1 2"),
    ("gfdl-1.3", "documentation|gfdl", f"(?:free documentation|gfdl) {VERSION}1 3"),
    ("gpl-1.0", "gnu", f"gnu general {GNU_TAIL}1"),
    ("gpl-2.0", "license|licence", f"general {GNU_TAIL}2"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {LICENSE}"),
    ("gpl-2.0", "gpl|gpl2|gplv2", f"gpl(?: {VERSION}|v?)2"),
    ("gpl-3.0", "license|licence", f"general {GNU_TAIL}3"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {LICENSE}"),
    ("gpl-3.0", "gpl|gpl3|gplv3", f"gpl(?: {VERSION}|v?)3"),
    ("lgpl-2.0", "library", f"library general {GNU_TAIL}2"),
    ("lgpl-2.0", "lesser", f"lesser general {GNU_TAIL}2"),
    ("lgpl-2.1", "lesser", f"lesser general {GNU_TAIL}2 1"),
    ("lgpl-2.1", "lgpl|lgpl2|lgplv2", f"lgpl(?: {VERSION}|v?)2 1"),
    ("lgpl-3.0", "lesser", f"lesser general {GNU_TAIL}3"),
    ("lgpl-3.0", "lgpl|lgpl3|lgplv3", f"lgpl(?: {VERSION}|v?)3"),
    ("lppl-1.3c", "latex|lppl", f"(?:latex project public|lppl) {VERSION}1 3c"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mpl-1.0", "mozilla|mpl", f"(?:mozilla public|mpl) {VERSION}1 0"),
    ("mpl-1.1", "mozilla|mpl", f"(?:mozilla public|mpl) {VERSION}1 1"),
    ("mpl-2.0", "mozilla|mpl", f"(?:mozilla public|mpl) {VERSION}2(?: 0)?"),
    ("mulanpsl-2.0", "mulan|mulanpsl", f"mulan ?psl {VERSION}2"),
    ("odbl-1.0", "database|odbl", f"(?:open database|odbl) {VERSION}1 0"),
    ("ofl-1.1", "font|ofl", f"(?:open font|ofl) {VERSION}1 1"),
    ("ogl-uk-3.0", "government|ogl", f"(?:open government|ogl(?: uk)?) {VERSION}3 0"),
    ("oldap-2.8", "openldap", f"openldap public {VERSION}2 8"),
    ("osl-3.0", "osl|software", f"(?:open software|osl) {VERSION}3 0"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE} {VERSION}3 01|version 3 01 of the php {LICENSE}",
    ),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("sspl-1.0", "server|sspl", f"(?:server side public|sspl) {VERSION}1"),
    ("upl-1.0", "permissive|upl", f"(?:universal permissive|upl) {VERSION}1 0"),
    ("zpl-2.1", "zope|zpl", f"(?:zope public|zpl) {VERSION}2 1"),
]

# License names without a version.
NAME_RULES = [
    ("0bsd", "bsd|0bsd", f"0bsd|(?:bsd zero clause|zero clause bsd)(?: {LICENSE})?"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("agpl", "affero", f"affero (?:general public {LICENSE}|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("apache", "apache", "apache license"),
    (
        "apache",
        "apache",
        f"apache (?:licence|lizenz|software {LICENSE})|licenc(?:e|ia) apache",
    ),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {LICENSE}"),
    ("beerware", "beer|beerware", f"beer ?ware {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style )?(?:{LICENSE}d?|lizenz)|licenc(?:e|ia) bsd"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    (
        "cc-by",
        "cc|creative",
        f"cc by {LICENSE}|(?:{LICENSE}|under(?: a| the)?) cc by(?! nc | nd | sa )|{CC}",
    ),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by",
        "atribución|reconocimiento",
        "creative commons (?:atribución|reconocimiento)",
    ),
    ("cc-by", "paternité", "creative commons paternité"),
    ("cc-by-nc", "cc|creative", f"(?:cc by|{CC}) {NC}"),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    (
        "cc-by-nc",
        "atribución|reconocimiento",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "creative commons (?:attribution|paternité) pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by-nc-nd", "cc|creative", f"(?:cc by|{CC}) {NC} {ND}"),
    ("cc-by-nc-sa", "cc|creative", f"(?:cc by|{CC}) {NC} {SA}"),
    ("cc-by-nd", "cc|creative", f"(?:cc by|{CC}) {ND}"),
    ("cc-by-sa", "cc|creative", f"(?:cc by|{CC}) {SA}"),
    (
        "cc-by-sa",
        "weitergabe",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc0-1.0", "cc0|creative", "cc0|creative commons zero"),
    (
        "cddl",
        "cddl|distribution",
        f"common development and distribution {LICENSE}|cddl {LICENSE}",
    ),
    ("cecill", "cecill", f"cecill {LICENSE}|licence cecill"),
    ("commons-clause", "commons", "commons clause"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("cpl-1.0", "license|licence", f"common public {LICENSE}"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE}"),
    ("eupl", "eupl|european", f"european union public {LICENSE}|eupl"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("gfdl", "documentation|gfdl", f"free documentation {LICENSE}|gfdl"),
    ("gpl", "license", "general public license"),
    ("gpl", "licence", "general public licence|licence publique générale"),
    ("gpl", "licencia", "licencia pública general"),
    ("gpl", "gpl", f"(?:gnu|under(?: the)?) gpl|gpl {LICENSE}d?"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("lal", "license|licence", f"free art {LICENSE}|licence art libre"),
    ("lgpl", "lesser|library", f"(?:lesser|library) (?:general public {LICENSE}|gpl)"),
    ("lgpl", "lgpl", "lgpl"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("mit", "license", "mit license"),
    ("mit", "licence|licensed|licencia", "mit (?:licence|licensed)|licenc(?:e|ia) mit"),
    (
        "mit",
        "license|licensed",
        "(?:mit style|expat) license|license mit|licensed under (?:the )?mit",
    ),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("odbl-1.0", "database|odbl", f"open database {LICENSE}|odbl"),
    ("odc-by-1.0", "commons|odc", "open data commons attribution|odc by"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("openrail", "openrail|rail", f"open ?rail (?:m|{LICENSE})"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("opubl-1.0", "publication", f"open publication {LICENSE}"),
    ("osl", "license|licence", f"open software {LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf-2.0", "psf|python", f"(?:python software foundation|psf) {LICENSE}"),
    ("qpl-1.0", "license|licence", f"q public {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("sspl-1.0", "server", f"server side public {LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document |software and document )?(?:notice and )?{LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
]

# Rights statements that do not name a specific license.
HINT_RULES = [
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "creative-commons",
        "creative",
        f"creative commons (?:{LICENSE}|lizenz)|licenc(?:e|ia) creative commons",
    ),
    ("no-redistribution", "redistribute", "do not (?:copy or )?redistribute"),
    ("no-redistribution", "redistributed", r"may not be (?:\S+ ){0,5}redistributed"),
    (
        "no-text-mining",
        "mining",
        "rights? (?:for|to) text and data mining (?:is |are )?reserved",
    ),
    (
        "non-commercial",
        "commercial|noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:strictly )?prohibited",
    ),
    ("perl", "perl", "under the same terms as perl itself"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "public-domain",
        "domain",
        "(?:dedicated to|is in|placed in(?:to)?|released (?:in)?to) the public domain",
    ),
]

SIGNATURES = tuple(
    Signature(*rule, confidence)
    for rules, confidence in (
        (SPDX_TAG_RULES, 1.0),
        (LICENSE_TEXT_RULES, 0.95),
        (LICENSE_URL_RULES, 0.9),
        (VERSIONED_NAME_RULES, 0.85),
        (NAME_RULES, 0.7),
        (HINT_RULES, 0.5),
    )
    for rule in rules
)
