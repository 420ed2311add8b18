"""License detection rules that match names, identifiers, URLs and distinctive phrases.

Patterns run on normalised text: lower-case words separated by single spaces, with ASCII punctuation
treated as whitespace, so "Apache-2.0" becomes "apache 2 0". A pattern matches whole words only.
"""

from __future__ import annotations

from typing import NamedTuple

# Rule priorities, from an incidental mention (lowest) to a machine-readable tag (highest).
HINT = 30
NAME = 60
VERSION = 80
WORDING = 90
DENIAL = 95
TAG = 100
TOP_PRIORITY = TAG


class LicenseRule(NamedTuple):
    """A regex rule for detecting a license.

    Every match of ``pattern`` must contain one of the space-separated ``keywords`` as a whole word.
    A rule without a label only suppresses other matches, and a ``pinned`` rule is never suppressed.
    """

    label: str | None
    priority: int
    keywords: str
    pattern: str
    pinned: bool = False


_LIC = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_SPDX = "spdx license identifier"
_GPL = f"general public {_LIC}"
_FSF = "as published by the free software foundation"
_OR_LATER = "or (?:at your option )?(?:any )?later(?: version)?"
_CC = "creative commons attribution"
_CC_URL = "creativecommons org licenses"
_CC_VERSION = r"(?: [1-4] [05])?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

BASE_RULES = (
    LicenseRule("mit", VERSION, "mit", "under the mit license", pinned=True),
    LicenseRule("apache-2", VERSION, "apache", "apache license version 2", pinned=True),
    LicenseRule("cc-by-nc", VERSION, "nc", "cc by nc", pinned=True),
)

_DENIALS = (
    (
        None,
        DENIAL,
        "licensed released",
        r"(?:not|no longer) (?:licensed|released) under (?:the |an? )?(?:gnu )?\S+",
    ),
    (
        None,
        DENIAL,
        "compatible incompatible",
        r"(?:in)?compatible with (?:the )?(?:gnu )?(?:[al]?gpl|mit|bsd|apache)",
    ),
    (None, DENIAL, "domain", "(?:not|never) (?:in|part of) the public domain"),
    (None, DENIAL, "domain", "public domain (?:name|suffix|registry)s?"),
)

_PERMISSIVE = (
    ("mit", TAG, "spdx", f"{_SPDX} mit"),
    (
        "mit",
        WORDING,
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        WORDING,
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("mit", VERSION, "opensource", f"opensource org {_LIC}s? mit"),
    (
        "mit",
        NAME,
        "license licence licensed licenced",
        f"(?:mit|expat)(?: style)? {_LIC}d?",
    ),
    ("mit", NAME, "license licence licensed licenced", f"{_LIC}(?:d under)? mit"),
    ("mit-0", TAG, "spdx", f"{_SPDX} mit 0"),
    ("mit-0", VERSION, "attribution", "mit no attribution"),
    ("x11", NAME, "x11", f"(?:mit )?x11 {_LIC}"),
    (
        "x11",
        WORDING,
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("apache-2", TAG, "spdx", f"{_SPDX} apache 2 0"),
    (
        "apache-2",
        VERSION,
        "apache",
        f"apache (?:software )?{_LIC} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", VERSION, "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LIC}d?"),
    (
        "apache-2",
        VERSION,
        "apache",
        f"(?:under|{_LIC}) apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", VERSION, "apache", "apache org licenses license 2 0"),
    (
        "apache-2",
        WORDING,
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("apache-1.1", TAG, "spdx", f"{_SPDX} apache 1 1"),
    (
        "apache-1.1",
        VERSION,
        "apache",
        f"apache (?:software )?{_LIC} {_VERSION_PREFIX}1 1",
    ),
    (
        "apache-1",
        VERSION,
        "apache",
        f"apache (?:software )?{_LIC} {_VERSION_PREFIX}1 0",
    ),
    ("apache", NAME, "apache", f"apache (?:software |style )?{_LIC}d?"),
    ("bsd-0-clause", TAG, "spdx", f"{_SPDX} 0bsd"),
    ("bsd-0-clause", VERSION, "bsd", "bsd (?:zero|0) clause|(?:zero|0) clause bsd"),
    ("bsd-1-clause", VERSION, "bsd", "bsd (?:one|1) clause|(?:one|1) clause bsd"),
    ("bsd-2-clause", TAG, "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-2-clause", VERSION, "bsd", "bsd (?:two|2) clause|(?:two|2) clause bsd"),
    ("bsd-2-clause", VERSION, "bsd freebsd", f"(?:simplified bsd|freebsd) {_LIC}"),
    ("bsd-2-clause-patent", VERSION, "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", TAG, "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-3-clause", VERSION, "bsd", "bsd (?:three|3) clause|(?:three|3) clause bsd"),
    ("bsd-3-clause", VERSION, "bsd", f"(?:new|modified|revised) bsd {_LIC}"),
    (
        "bsd-3-clause",
        WORDING,
        "endorse",
        r"neither the name of (?:\S+ ){1,20}may be used to endorse or promote",
    ),
    ("bsd-3-clause-clear", VERSION, "bsd", f"bsd 3 clause clear|clear bsd {_LIC}"),
    ("bsd-4-clause", TAG, "spdx", f"{_SPDX} bsd 4 clause"),
    (
        "bsd-4-clause",
        VERSION,
        "bsd",
        f"bsd (?:four|4) clause|(?:four|4) clause bsd|original bsd {_LIC}",
    ),
    (
        "bsd-4-clause",
        WORDING,
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd",
        WORDING,
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    ("bsd", NAME, "bsd", f"bsd (?:style |like )?{_LIC}d?"),
    ("isc", TAG, "spdx", f"{_SPDX} isc"),
    ("isc", NAME, "isc", f"isc {_LIC}d?"),
    (
        "isc",
        WORDING,
        "fee",
        "and (?:or )?distribute this software for any purpose with or without fee",
    ),
    ("zlib", TAG, "spdx", f"{_SPDX} zlib"),
    ("zlib", NAME, "zlib", f"zlib (?:libpng )?{_LIC}"),
    (
        "zlib",
        WORDING,
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("libpng", NAME, "libpng png", f"(?:libpng|png reference library) {_LIC}"),
    ("boost-1", TAG, "spdx", f"{_SPDX} bsl 1 0"),
    ("boost-1", VERSION, "boost", f"boost software {_LIC}(?: {_VERSION_PREFIX}1 0)?"),
    ("boost-1", VERSION, "boost", "boost org license 1 0 txt"),
    ("python-2", TAG, "spdx", f"{_SPDX} (?:python|psf) 2 0"),
    ("python-2", NAME, "python psf", f"(?:python software foundation|psf) {_LIC}"),
    ("postgresql", NAME, "postgresql", f"postgresql {_LIC}"),
    ("openssl", NAME, "openssl ssleay", f"(?:openssl|ssleay) {_LIC}"),
    (
        "openssl",
        WORDING,
        "openssl",
        "includes software developed by the openssl project",
    ),
    (
        "php-3",
        VERSION,
        "php",
        f"php {_LIC} {_VERSION_PREFIX}3(?: 01?)?|version 3 01? of the php {_LIC}",
    ),
    ("ruby", NAME, "ruby", f"ruby {_LIC}|same terms as ruby(?: itself)?"),
    ("ncsa", NAME, "ncsa", f"ncsa (?:open source )?{_LIC}"),
    ("curl", NAME, "curl", f"curl {_LIC}"),
    ("icu", NAME, "icu", f"icu {_LIC}"),
    ("unicode", NAME, "unicode", f"unicode (?:inc )?{_LIC}(?: agreement)?"),
    ("w3c", NAME, "w3c", f"w3c software (?:and document )?(?:notice and )?{_LIC}"),
    ("hpnd", NAME, "historical", "historical permission notice and disclaimer"),
    ("freetype", NAME, "freetype", f"freetype (?:project )?{_LIC}"),
    ("ijg", WORDING, "jpeg", "based in part on the work of the independent jpeg group"),
    ("imagemagick", NAME, "imagemagick", f"imagemagick {_LIC}"),
    ("openldap", NAME, "openldap", f"openldap public {_LIC}"),
    ("vim", NAME, "vim", f"vim {_LIC}|same terms as vim(?: itself)?"),
    ("zope", NAME, "zope", f"zope public {_LIC}"),
    ("upl-1", TAG, "spdx", f"{_SPDX} upl 1 0"),
    ("upl-1", NAME, "permissive", f"universal permissive {_LIC}"),
    (
        "afl-3",
        VERSION,
        "academic afl",
        f"academic free {_LIC} {_VERSION_PREFIX}3(?: 0)?|afl 3 0",
    ),
    (
        "afl-2.1",
        VERSION,
        "academic afl",
        f"academic free {_LIC} {_VERSION_PREFIX}2 1|afl 2 1",
    ),
    ("afl", NAME, "academic", f"academic free {_LIC}"),
    (
        "ecl-2",
        VERSION,
        "educational ecl",
        f"educational community {_LIC} {_VERSION_PREFIX}2(?: 0)?|ecl 2 0",
    ),
    ("blue-oak-1", NAME, "oak", f"blue oak model {_LIC}"),
    (
        "mulan-psl-2",
        VERSION,
        "mulan mulanpsl",
        f"(?:mulan ?psl|mulan permissive software {_LIC}) {_VERSION_PREFIX}2",
    ),
    ("ms-pl", NAME, "microsoft pl", f"microsoft public {_LIC}|ms pl {_LIC}"),
    ("artistic-2", TAG, "spdx", f"{_SPDX} artistic 2 0"),
    ("artistic-2", VERSION, "artistic", f"artistic {_LIC} {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic-1", VERSION, "artistic", f"artistic {_LIC} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "artistic",
        NAME,
        "artistic",
        f"under the (?:terms of the )?(?:perl )?artistic {_LIC}",
    ),
    ("perl", WORDING, "perl", "under the same terms as (?:the )?perl(?: 5)?"),
    ("beerware", NAME, "beer beerware", f"beer ?ware {_LIC}"),
    ("beerware", WORDING, "beer", "you can buy me a beer in return"),
    ("wtfpl", NAME, "wtfpl", "wtfpl"),
    (
        "wtfpl",
        WORDING,
        "license licence",
        rf"do what the \S+ you want to public {_LIC}",
    ),
)

_GNU = (
    ("gpl-3-or-later", TAG, "spdx", f"{_SPDX} gpl 3 0 or later"),
    (
        "gpl-3-or-later",
        WORDING,
        "gnu",
        f"gnu {_GPL} {_FSF} either version 3 (?:of the {_LIC} )?{_OR_LATER}",
    ),
    (
        "gpl-3-or-later",
        VERSION,
        "general",
        f"(?:gnu )?{_GPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3-or-later",
        VERSION,
        "gpl gplv3",
        f"(?:gnu )?(?:gpl {_VERSION_PREFIX}3(?: 0)?|gplv3) {_OR_LATER}",
    ),
    ("gpl-3", TAG, "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    (
        "gpl-3",
        VERSION,
        "general",
        f"(?:gnu )?{_GPL} (?:gpl |{_FSF} )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-3", VERSION, "gnu", f"version 3 of the gnu {_GPL}"),
    (
        "gpl-3",
        VERSION,
        "gpl gpl3 gplv3",
        f"(?:gnu )?(?:gpl {_VERSION_PREFIX}3(?: 0)?|gplv?3)",
    ),
    ("gpl-2-or-later", TAG, "spdx", f"{_SPDX} gpl 2 0 or later"),
    (
        "gpl-2-or-later",
        WORDING,
        "gnu",
        f"gnu {_GPL} {_FSF} either version 2 (?:of the {_LIC} )?{_OR_LATER}",
    ),
    (
        "gpl-2-or-later",
        VERSION,
        "general",
        f"(?:gnu )?{_GPL} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2-or-later",
        VERSION,
        "gpl gplv2",
        f"(?:gnu )?(?:gpl {_VERSION_PREFIX}2(?: 0)?|gplv2) {_OR_LATER}",
    ),
    ("gpl-2", TAG, "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    (
        "gpl-2",
        VERSION,
        "general",
        f"(?:gnu )?{_GPL} (?:gpl |{_FSF} )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-2", VERSION, "gnu", f"version 2 of the gnu {_GPL}"),
    (
        "gpl-2",
        VERSION,
        "gpl gpl2 gplv2",
        f"(?:gnu )?(?:gpl {_VERSION_PREFIX}2(?: 0)?|gplv?2)",
    ),
    (
        "gpl-1",
        VERSION,
        "general gplv1",
        f"(?:gnu )?{_GPL} {_VERSION_PREFIX}1(?: 0)?|gplv1",
    ),
    ("gpl", NAME, "general", f"(?:gnu )?{_GPL}"),
    ("gpl", NAME, "gpl", f"gnu gpl|gpl {_LIC}d?|under the gpl"),
    ("gpl", NAME, "gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-3-or-later", TAG, "spdx", f"{_SPDX} lgpl 3 0 or later"),
    (
        "lgpl-3-or-later",
        WORDING,
        "lesser",
        f"lesser {_GPL} {_FSF} either version 3 (?:of the {_LIC} )?{_OR_LATER}",
    ),
    ("lgpl-3", TAG, "spdx", f"{_SPDX} lgpl 3 0(?: only)?"),
    (
        "lgpl-3",
        VERSION,
        "lesser",
        f"(?:gnu )?lesser {_GPL} (?:lgpl |{_FSF} )?{_VERSION_PREFIX}3(?: 0)?(?: {_OR_LATER})?",
    ),
    ("lgpl-3", VERSION, "lgpl lgpl3 lgplv3", f"lgpl {_VERSION_PREFIX}3(?: 0)?|lgplv?3"),
    ("lgpl-2.1-or-later", TAG, "spdx", f"{_SPDX} lgpl 2 1 or later"),
    (
        "lgpl-2.1-or-later",
        WORDING,
        "lesser",
        f"lesser {_GPL} {_FSF} either version 2 1 (?:of the {_LIC} )?{_OR_LATER}",
    ),
    ("lgpl-2.1", TAG, "spdx", f"{_SPDX} lgpl 2 1(?: only)?"),
    (
        "lgpl-2.1",
        VERSION,
        "lesser",
        f"(?:gnu )?lesser {_GPL} (?:lgpl |{_FSF} )?{_VERSION_PREFIX}2 1(?: {_OR_LATER})?",
    ),
    ("lgpl-2.1", VERSION, "lgpl lgpl2 lgplv2", f"lgpl {_VERSION_PREFIX}2 1|lgplv?2 1"),
    ("lgpl-2", TAG, "spdx", f"{_SPDX} lgpl 2 0"),
    (
        "lgpl-2",
        VERSION,
        "library",
        f"(?:gnu )?library {_GPL}(?: {_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?)?",
    ),
    ("lgpl", NAME, "lesser", f"(?:gnu )?lesser {_GPL}"),
    ("lgpl", NAME, "lgpl", "lgpl"),
    ("agpl-3-or-later", TAG, "spdx", f"{_SPDX} agpl 3 0 or later"),
    (
        "agpl-3-or-later",
        WORDING,
        "affero",
        f"affero {_GPL} {_FSF} either version 3 (?:of the {_LIC} )?{_OR_LATER}",
    ),
    ("agpl-3", TAG, "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    (
        "agpl-3",
        VERSION,
        "affero",
        f"(?:gnu )?affero (?:{_GPL}|gpl) (?:agpl |{_FSF} )?{_VERSION_PREFIX}3(?: 0)?(?: {_OR_LATER})?",
    ),
    ("agpl-3", VERSION, "agpl agpl3 agplv3", f"agpl {_VERSION_PREFIX}3(?: 0)?|agplv?3"),
    ("agpl-1", VERSION, "affero", f"affero {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("agpl", NAME, "affero agpl", f"(?:gnu )?affero (?:{_GPL}|gpl)|agpl"),
    (
        "gfdl-1.3",
        VERSION,
        "documentation gfdl",
        f"(?:gnu free documentation {_LIC}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        VERSION,
        "documentation gfdl",
        f"(?:gnu free documentation {_LIC}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        VERSION,
        "documentation gfdl",
        f"(?:gnu free documentation {_LIC}|gfdl) {_VERSION_PREFIX}1 1",
    ),
    ("gfdl", NAME, "gnu gfdl", f"gnu (?:free documentation {_LIC}|fdl)|gfdl"),
    ("gfdl", WORDING, "invariant", "with no invariant sections no front cover texts"),
    ("classpath-exception", VERSION, "classpath", "classpath exception"),
    ("gcc-exception", VERSION, "gcc", "gcc runtime library exception"),
    ("llvm-exception", VERSION, "llvm", "with llvm exceptions?"),
    ("linux-syscall-note", VERSION, "syscall", "with linux syscall note"),
)

_RECIPROCAL = (
    ("mpl-2", TAG, "spdx", f"{_SPDX} mpl 2 0"),
    ("mpl-2", VERSION, "mozilla", f"mozilla public {_LIC} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2", VERSION, "mpl mplv2", f"mpl {_VERSION_PREFIX}2 0|mplv2"),
    (
        "mpl-2",
        WORDING,
        "mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "mpl-1.1",
        VERSION,
        "mozilla mpl",
        f"(?:mozilla public {_LIC}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-1",
        VERSION,
        "mozilla mpl",
        f"(?:mozilla public {_LIC}|mpl) {_VERSION_PREFIX}1 0",
    ),
    ("mpl", NAME, "mozilla", f"mozilla public {_LIC}"),
    ("npl", NAME, "netscape", f"netscape public {_LIC}"),
    ("epl-2", TAG, "spdx", f"{_SPDX} epl 2 0"),
    (
        "epl-2",
        VERSION,
        "eclipse",
        f"eclipse public {_LIC} {_VERSION_PREFIX}2(?: 0)?|eclipse org legal epl 2 0",
    ),
    ("epl-1", TAG, "spdx", f"{_SPDX} epl 1 0"),
    (
        "epl-1",
        VERSION,
        "eclipse",
        f"eclipse public {_LIC} {_VERSION_PREFIX}1(?: 0)?|eclipse org legal epl v10",
    ),
    ("epl", NAME, "eclipse", f"eclipse public {_LIC}"),
    ("edl-1", NAME, "eclipse", f"eclipse distribution {_LIC}"),
    ("cpl-1", NAME, "common", f"common public {_LIC}"),
    ("cpal-1", NAME, "attribution", f"common public attribution {_LIC}"),
    ("ipl-1", NAME, "ibm", f"ibm public {_LIC}"),
    (
        "cddl-1.1",
        VERSION,
        "distribution cddl",
        f"(?:common development and distribution {_LIC}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1",
        VERSION,
        "distribution cddl",
        f"(?:common development and distribution {_LIC}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl",
        NAME,
        "distribution cddl",
        f"common development and distribution {_LIC}|cddl {_LIC}",
    ),
    (
        "eupl-1.2",
        VERSION,
        "european eupl",
        f"(?:european union public {_LIC}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        VERSION,
        "european eupl",
        f"(?:european union public {_LIC}|eupl) {_VERSION_PREFIX}1 1",
    ),
    ("eupl", NAME, "european eupl", f"european union public {_LIC}|under the eupl"),
    (
        "osl-3",
        VERSION,
        "software osl",
        f"open software {_LIC} {_VERSION_PREFIX}3(?: 0)?|osl 3 0",
    ),
    ("osl", NAME, "software", f"open software {_LIC}"),
    ("cecill-b", VERSION, "cecill", "cecill b"),
    ("cecill-c", VERSION, "cecill", "cecill c"),
    (
        "cecill",
        NAME,
        "cecill",
        f"cecill {_LIC}|licence cecill|cecill {_VERSION_PREFIX}2",
    ),
    ("ms-rl", NAME, "reciprocal", f"microsoft reciprocal {_LIC}"),
    ("apsl", NAME, "apple", f"apple public source {_LIC}"),
    ("qpl-1", NAME, "q", f"q public {_LIC}"),
    ("rpl", NAME, "reciprocal", f"reciprocal public {_LIC}"),
    ("spl-1", NAME, "sun", f"sun public {_LIC}"),
    ("sleepycat", NAME, "sleepycat", f"sleepycat (?:public )?{_LIC}"),
    ("erlang-1.1", NAME, "erlang", f"erlang public {_LIC}"),
    (
        "lppl",
        NAME,
        "latex lppl",
        f"latex project public {_LIC}|lppl {_VERSION_PREFIX}1 3c?",
    ),
    ("nasa-1.3", NAME, "nasa", "nasa open source agreement"),
    ("cern-ohl", NAME, "cern", f"cern (?:open hardware {_LIC}|ohl)"),
    ("solderpad", NAME, "solderpad", f"solderpad hardware {_LIC}"),
)

_CREATIVE_COMMONS = (
    ("cc-by-nc-nd", VERSION, "cc", f"cc by nc nd{_CC_VERSION}"),
    (
        "cc-by-nc-nd",
        VERSION,
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_ND}{_CC_VERSION}",
    ),
    ("cc-by-nc-nd", WORDING, "creativecommons", f"{_CC_URL} by nc nd{_CC_VERSION}"),
    (
        "cc-by-nc-nd",
        VERSION,
        "namensnennung",
        "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    ("cc-by-nc-sa", VERSION, "cc", f"cc by nc sa{_CC_VERSION}"),
    (
        "cc-by-nc-sa",
        VERSION,
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_SA}{_CC_VERSION}",
    ),
    ("cc-by-nc-sa", WORDING, "creativecommons", f"{_CC_URL} by nc sa{_CC_VERSION}"),
    (
        "cc-by-nc-sa",
        VERSION,
        "compartirigual",
        "(?:atribución|reconocimiento) no ?comercial compartirigual",
    ),
    (
        "cc-by-nc",
        VERSION,
        "attribution",
        f"(?:creative commons )?attribution {_NC}{_CC_VERSION}",
    ),
    ("cc-by-nc", WORDING, "creativecommons", f"{_CC_URL} by nc{_CC_VERSION}"),
    ("cc-by-nc", VERSION, "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-nc",
        VERSION,
        "commerciale",
        "attribution pas d(?: |’)utilisation commerciale",
    ),
    (
        "cc-by-nc",
        VERSION,
        "comercial nocomercial",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nd", VERSION, "cc", f"cc by nd{_CC_VERSION}"),
    (
        "cc-by-nd",
        VERSION,
        "attribution",
        f"(?:creative commons )?attribution {_ND}{_CC_VERSION}",
    ),
    ("cc-by-nd", WORDING, "creativecommons", f"{_CC_URL} by nd{_CC_VERSION}"),
    ("cc-by-sa", VERSION, "cc", f"cc by sa{_CC_VERSION}"),
    (
        "cc-by-sa",
        VERSION,
        "attribution",
        f"(?:creative commons )?attribution {_SA}{_CC_VERSION}",
    ),
    ("cc-by-sa", WORDING, "creativecommons", f"{_CC_URL} by sa{_CC_VERSION}"),
    (
        "cc-by-sa",
        VERSION,
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", VERSION, "partage", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        VERSION,
        "compartirigual",
        "(?:atribución|reconocimiento) compartirigual",
    ),
    ("cc-by", VERSION, "cc", f"cc by (?:[1-4] [05]|{_LIC}d?)"),
    ("cc-by", NAME, "cc", "under (?:a |the )?cc by"),
    ("cc-by", NAME, "commons", f"{_CC}{_CC_VERSION}"),
    ("cc-by", WORDING, "creativecommons", f"{_CC_URL} by{_CC_VERSION}"),
    ("cc0-1", TAG, "spdx", f"{_SPDX} cc0 1 0"),
    ("cc0-1", VERSION, "cc0 zero", "cc0(?: 1 0)?|(?:cc|creative commons) zero"),
    ("cc0-1", WORDING, "creativecommons", "creativecommons org publicdomain zero 1 0"),
    (
        "cc0-1",
        WORDING,
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("cc", HINT, "commons", f"creative commons {_LIC}d?"),
)

_DATA_FONTS_AND_MODELS = (
    ("odbl-1", NAME, "database odbl", f"open database {_LIC}|odbl"),
    ("odc-by-1", NAME, "commons odc", f"open data commons attribution {_LIC}|odc by"),
    (
        "pddl-1",
        VERSION,
        "dedication pddl",
        f"public domain dedication and {_LIC}|odc pddl",
    ),
    (
        "cdla-permissive",
        VERSION,
        "permissive",
        f"(?:community data {_LIC} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        VERSION,
        "sharing",
        f"(?:community data {_LIC} agreement|cdla) sharing",
    ),
    ("ogl-canada", VERSION, "canada", f"open government {_LIC} canada"),
    ("ogl", NAME, "government", f"open government {_LIC}"),
    ("etalab", NAME, "ouverte etalab", "licence ouverte|etalab 2 0"),
    ("dl-de", NAME, "datenlizenz", "datenlizenz deutschland"),
    ("free-art", NAME, "art", f"free art {_LIC}|licence art libre"),
    ("open-publication", NAME, "publication", f"open publication {_LIC}"),
    ("open-game", NAME, "game gaming", f"open (?:game|gaming) {_LIC}"),
    ("ofl-1.1", TAG, "spdx", f"{_SPDX} ofl 1 1"),
    ("ofl-1.1", VERSION, "font ofl", f"(?:open font {_LIC}|ofl) {_VERSION_PREFIX}1 1"),
    ("ofl", NAME, "font", f"(?:sil )?open font {_LIC}"),
    ("ubuntu-font", NAME, "ubuntu", f"ubuntu font {_LIC}"),
    ("gutenberg", NAME, "gutenberg", f"project gutenberg (?:tm )?{_LIC}"),
    (
        "open-rail",
        NAME,
        "rail openrail",
        f"open ?rail (?:m|{_LIC})|bigscience (?:bloom )?rail",
    ),
    ("llama-community", NAME, "llama", rf"llama \d(?: \d)? community {_LIC}"),
)

_PUBLIC_DOMAIN = (
    ("unlicense", TAG, "spdx", f"{_SPDX} unlicense"),
    ("unlicense", NAME, "unlicense", "the unlicense|unlicense org"),
    (
        "unlicense",
        WORDING,
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "public-domain",
        NAME,
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    ("public-domain", VERSION, "domain publicdomain", "public ?domain mark(?: 1 0)?"),
    ("public-domain", NAME, "copyright", "no known copyright restrictions"),
    ("public-domain", WORDING, "disclaims", "the authors? disclaims copyright to this"),
    ("public-domain", HINT, "domain", "(?:is|are) in the public domain"),
    (
        "us-government-work",
        NAME,
        "government",
        "work of the (?:united states|u s) (?:federal )?government",
    ),
)

_RESTRICTED = (
    (
        "busl-1.1",
        VERSION,
        "business busl",
        f"business source {_LIC}(?: {_VERSION_PREFIX}1 1)?|busl 1 1",
    ),
    (
        "sspl-1",
        VERSION,
        "server sspl",
        f"server side public {_LIC}|sspl {_VERSION_PREFIX}1",
    ),
    ("elastic-2", VERSION, "elastic", f"elastic {_LIC} {_VERSION_PREFIX}2(?: 0)?"),
    ("elastic", NAME, "elastic", f"elastic {_LIC}"),
    ("fsl-1.1", NAME, "functional", f"functional source {_LIC}"),
    (
        "commons-clause",
        NAME,
        "clause",
        f"commons clause {_LIC} condition|with (?:the )?commons clause",
    ),
    ("polyform-noncommercial", VERSION, "polyform", f"polyform {_NC}"),
    (
        "polyform",
        NAME,
        "polyform",
        "polyform (?:small business|shield|strict|perimeter|free trial)",
    ),
    ("prosperity", NAME, "prosperity", f"prosperity public {_LIC}"),
    ("hippocratic", NAME, "hippocratic", f"hippocratic {_LIC}"),
    ("json", WORDING, "evil", "the software shall be used for good not evil"),
    ("eula", NAME, "agreement", f"end user {_LIC} agreement"),
    (
        "proprietary",
        NAME,
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        WORDING,
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){1,12}prohibited",
    ),
    ("proprietary", WORDING, "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        NAME,
        "written",
        "without (?:the )?(?:express|prior) written (?:permission|consent) of",
    ),
    (
        "proprietary",
        WORDING,
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "non-commercial",
        NAME,
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        NAME,
        "commercial",
        "not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    (
        "research-only",
        NAME,
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "no-training",
        WORDING,
        "train training",
        "(?:may|must) not be used (?:to train|for training) (?:ai|machine)",
    ),
    (
        "no-training",
        WORDING,
        "mining",
        "rights (?:are )?reserved including (?:those )?for text and data mining",
    ),
    ("all-rights-reserved", HINT, "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", HINT, "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", HINT, "droits", "tous droits (?:réservés|reserves)"),
    (
        "all-rights-reserved",
        HINT,
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", HINT, "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", HINT, "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", HINT, "voorbehouden", "alle rechten voorbehouden"),
    ("copyright", HINT, "copyright ©", r"(?:copyright (?:c |© )?|© )(?:19|20)\d\d"),
)

_RULE_FAMILIES = (
    _DENIALS,
    _PERMISSIVE,
    _GNU,
    _RECIPROCAL,
    _CREATIVE_COMMONS,
    _DATA_FONTS_AND_MODELS,
    _PUBLIC_DOMAIN,
    _RESTRICTED,
)
RULES = (
    *BASE_RULES,
    *(LicenseRule(*rule) for family in _RULE_FAMILIES for rule in family),
)
