"""The signature rules for licenses: titles, short names and sentences of their texts.

All are written as plain words: lower case, with one space for anything between.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """``pattern`` fits whole words; every text it fits contains ``keyword`` and ``also``.

    Detections of a ``phrase`` always count; others give way to those around them.
    """

    label: str
    keyword: str
    pattern: str
    certainty: float
    phrase: bool = False
    also: str = ""


PHRASES = (
    Signature("gpl", "gnu general public license", "gnu general public license", 0.9, True),
    Signature("apache", "apache license", "apache license", 0.9, True),
    Signature("cc-by", "cc by", "cc by", 0.7, True),
    Signature("mit", "mit license", "mit license", 0.9, True),
)

_CC = ("1 0", "2 0", "2 5", "3 0", "4 0")
# Label, keyword, name of the license as a pattern, its versions.
_FAMILIES = (
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e", ("1", "2", "3")),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e", ("2", "2 1", "3")),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", ("1", "3")),
    ("fdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache", r"apache (?:software )?licen[sc]e", ("1", "1 1", "2", "2 0")),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", ("1", "1 1", "2", "2 0")),
    ("epl", "eclipse", r"eclipse public licen[sc]e", ("1", "1 0", "2", "2 0")),
    ("cddl", "development and distribution", r"common development and distribution licen[sc]e", ("1", "1 0", "1 1")),
    ("eupl", "european union", r"european union public licen[sc]e", ("1", "1 1", "1 2")),
    ("artistic", "artistic", r"artistic licen[sc]e", ("1", "1 0", "2", "2 0")),
    ("boost", "boost", r"boost software licen[sc]e", ("1", "1 0")),
    ("osl", "open software", r"open software licen[sc]e", ("2", "2 1", "3", "3 0")),
    ("afl", "academic free", r"academic free licen[sc]e", ("2", "2 1", "3", "3 0")),
    ("odbl", "database", r"open (?:data commons )?(?:open )?database licen[sc]e", ("1", "1 0")),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e", ("1", "1 0", "1 1")),
    ("cc-by", "creative commons", r"creative commons attribution(?: \d \d)?(?: (?:international|unported))?", ()),
    ("cc-by-sa", "attribution share", r"(?:creative commons )?attribution share ?alike", _CC),
    ("cc-by-nd", "attribution no", r"(?:creative commons )?attribution no ?deriv(?:ative)?s?", _CC),
    ("cc-by-nc", "attribution non", r"(?:creative commons )?attribution non ?commercial", _CC),
    ("cc-by-nc-sa", "attribution non", r"(?:creative commons )?attribution non ?commercial share ?alike", _CC),
    ("cc-by-nc-nd", "attribution non", r"(?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s?", _CC),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ()),
    ("bsd-2-clause", "bsd", r"(?:simplified|(?:2|two) clause) bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?", ()),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|(?:3|three) clause) bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)?", ()),
    ("bsd-4-clause", "bsd", r"(?:original|(?:4|four) clause) bsd(?: licen[sc]e)?|bsd 4 clause(?: licen[sc]e)?", ()),
    ("0bsd", "bsd", r"0bsd|(?:zero|0) clause bsd(?: licen[sc]e)?", ()),
    ("psf", "python software", r"python software foundation licen[sc]e", ("1", "2")),
)
# Further titles: label, title up to the word "license", versions.
_TITLES = (
    ("aladdin", "aladdin free public", ("8", "9")),
    ("apsl", "apple public source", ("1 0", "1 1", "1 2", "2 0")),
    ("beerware", "beer ware", ()),
    ("bittorrent", "bittorrent open source", ("1 0", "1 1")),
    ("blueoak", "blue oak model", ("1 0 0",)),
    ("busl", "business source", ("1 0", "1 1")),
    ("cecill", "cecill free software", ("1 0", "2 0", "2 1")),
    ("cern-ohl", "cern open hardware", ("1 1", "1 2", "2")),
    ("cnri-python", "cnri python", ()),
    ("cpal", "common public attribution", ("1 0",)),
    ("cpl", "common public", ("0 5", "1 0")),
    ("design-science", "design science", ()),
    ("ecl", "educational community", ("1 0", "2 0")),
    ("efl", "eiffel forum", ("1", "2")),
    ("elastic", "elastic", ("1 0", "2 0")),
    ("entessa", "entessa public", ("1 0",)),
    ("erlang", "erlang public", ("1 1",)),
    ("etalab", "etalab open", ("1 0", "2 0")),
    ("eudatagrid", "eu datagrid software", ()),
    ("frameworx", "frameworx open", ("1 0",)),
    ("free-art", "free art", ("1 2", "1 3")),
    ("freetype", "freetype", ()),
    ("freetype", "freetype project", ()),
    ("gust-font", "gust font", ()),
    ("hippocratic", "hippocratic", ("2 1", "3 0")),
    ("imagemagick", "imagemagick", ()),
    ("intel", "intel open source", ()),
    ("interbase", "interbase public", ("1 0",)),
    ("ipl", "ibm public", ("1 0",)),
    ("jabber", "jabber open source", ()),
    ("java-research", "java research", ("1 5", "1 6")),
    ("llama-2", "llama 2 community", ()),
    ("llama-3", "llama 3 community", ()),
    ("lppl", "latex project public", ("1 0", "1 1", "1 2", "1 3", "1 3a", "1 3c")),
    ("lucent", "lucent public", ("1 0", "1 02")),
    ("miros", "miros", ()),
    ("motosoto", "motosoto open source", ()),
    ("ms-lpl", "microsoft limited public", ()),
    ("ms-pl", "microsoft public", ()),
    ("ms-rl", "microsoft reciprocal", ()),
    ("mulanpsl", "mulan permissive software", ("1", "2")),
    ("multics", "multics", ()),
    ("naumen", "naumen public", ()),
    ("ncsa", "ncsa open source", ()),
    ("nethack", "nethack general public", ()),
    ("nokia", "nokia open source", ()),
    ("npl", "netscape public", ("1 0", "1 1")),
    ("nposl", "non profit open software", ("3 0",)),
    ("oclc", "oclc research public", ("2 0",)),
    ("odc-by", "open data commons attribution", ("1 0",)),
    ("ogl", "open government", ("1 0", "2 0", "3 0")),
    ("open-content", "open content", ("1 0",)),
    ("open-game", "open game", ("1 0a",)),
    ("open-publication", "open publication", ("1 0",)),
    ("openldap", "openldap public", ("2 7", "2 8")),
    ("oracle-bcl", "oracle binary code", ()),
    ("oset", "oset public", ("2 1",)),
    ("otn", "oracle technology network", ()),
    ("parity", "parity public", ("6 0 0", "7 0 0")),
    ("pddl", "public domain dedication and", ("1 0",)),
    ("polyform-noncommercial", "polyform noncommercial", ("1 0 0",)),
    ("polyform-shield", "polyform shield", ("1 0 0",)),
    ("polyform-small-business", "polyform small business", ("1 0 0",)),
    ("prosperity", "prosperity public", ("2 0 0", "3 0 0")),
    ("qpl", "q public", ("1 0",)),
    ("ricoh", "ricoh source code public", ("1 0",)),
    ("rpl", "reciprocal public", ("1 1", "1 5")),
    ("rpsl", "realnetworks public source", ("1 0",)),
    ("sgi-b", "sgi free software", ("1 0", "1 1", "2 0")),
    ("simpl", "simple public", ("2 0",)),
    ("sissl", "sun industry standards source", ("1 1", "1 2")),
    ("solderpad", "solderpad hardware", ("0 5", "0 51", "2 1")),
    ("spl", "sun public", ("1 0",)),
    ("sspl", "server side public", ("1",)),
    ("tapr-ohl", "tapr open hardware", ("1 0",)),
    ("ubuntu-font", "ubuntu font", ("1 0",)),
    ("upl", "universal permissive", ("1 0",)),
    ("vovida", "vovida software", ("1 0",)),
    ("w3c", "w3c software notice and", ()),
    ("watcom", "sybase open watcom public", ("1 0",)),
    ("wtfpl", "do what the fuck you want to public", ("1", "2")),
    ("wxwindows", "wxwindows library", ("3 1",)),
    ("xfree86", "xfree86", ("1 0", "1 1")),
    ("zpl", "zope public", ("1 1", "2 0", "2 1")),
)
# Short names used in file headers and package data: label, name, versions.
_SHORT_NAMES = (
    ("gpl", "gpl", ("1", "1 0", "2", "2 0", "3", "3 0")),
    ("lgpl", "lgpl", ("2", "2 0", "2 1", "3", "3 0")),
    ("agpl", "agpl", ("1", "1 0", "3", "3 0")),
    ("fdl", "gfdl", ("1 1", "1 2", "1 3")),
    ("mpl", "mpl", ("1 0", "1 1", "2", "2 0")),
    ("epl", "epl", ("1 0", "2 0")),
    ("eupl", "eupl", ("1 0", "1 1", "1 2")),
    ("cddl", "cddl", ("1 0", "1 1")),
    ("apache", "apache", ("1 0", "1 1", "2 0")),
    ("cc-by", "cc by", _CC),
    ("cc-by-sa", "cc by sa", _CC),
    ("cc-by-nd", "cc by nd", _CC),
    ("cc-by-nc", "cc by nc", _CC),
    ("cc-by-nc-sa", "cc by nc sa", _CC),
    ("cc-by-nc-nd", "cc by nc nd", _CC),
    ("cc0", "cc0", ("1", "1 0")),
    ("wtfpl", "wtfpl", ("2",)),
    ("odbl", "odbl", ("1 0",)),
    ("sspl", "sspl", ("1", "1 0")),
    ("busl", "busl", ("1 1",)),
    ("cecill", "cecill", ("1 0", "2 0", "2 1")),
    ("lppl", "lppl", ("1 0", "1 3a", "1 3c")),
)
# Short names that also mean other things: they count beside the word "license" only.
_NAMES_BESIDE_LICENSE = (
    ("afl", "afl", ("2 1", "3 0")),
    ("apache", "apache", ("2",)),
    ("apsl", "apsl", ("1 2", "2 0")),
    ("artistic", "artistic", ("1 0", "2 0")),
    ("beerware", "beerware", ()),
    ("blueoak", "blueoak", ("1 0 0",)),
    ("boost", "bsl", ("1 0",)),
    ("bsd", "bsd", ()),
    ("cpal", "cpal", ("1 0",)),
    ("cpl", "cpl", ("1 0",)),
    ("curl", "curl", ()),
    ("ecl", "ecl", ("1 0", "2 0")),
    ("elastic", "elastic", ("2 0",)),
    ("fair", "fair", ()),
    ("freetype", "ftl", ()),
    ("hpnd", "hpnd", ()),
    ("icu", "icu", ()),
    ("ijg", "ijg", ()),
    ("ipl", "ipl", ("1 0",)),
    ("isc", "isc", ()),
    ("json", "json", ()),
    ("libpng", "libpng", ("2 0",)),
    ("libtiff", "libtiff", ()),
    ("mit", "mit", ()),
    ("mit-0", "mit 0", ()),
    ("ms-pl", "ms pl", ()),
    ("ms-rl", "ms rl", ()),
    ("mulanpsl", "mulanpsl", ("1 0", "2 0")),
    ("nasa", "nasa", ("1 3",)),
    ("ncsa", "ncsa", ()),
    ("ntp", "ntp", ()),
    ("ofl", "ofl", ("1 0", "1 1")),
    ("openssl", "openssl", ()),
    ("osl", "osl", ("1 0", "2 0", "2 1", "3 0")),
    ("php", "php", ("3 0", "3 01")),
    ("postgresql", "postgresql", ()),
    ("psf", "psf", ("2 0",)),
    ("python", "python", ("2 0",)),
    ("qpl", "qpl", ("1 0",)),
    ("ruby", "ruby", ()),
    ("sleepycat", "sleepycat", ()),
    ("tcl", "tcl", ()),
    ("unicode", "unicode", ("3 0",)),
    ("unicode-dfs", "unicode dfs", ("2015", "2016")),
    ("upl", "upl", ("1 0",)),
    ("vim", "vim", ()),
    ("w3c", "w3c", ()),
    ("x11", "x11", ()),
    ("zlib", "zlib", ()),
    ("zlib", "zlib libpng", ()),
    ("zpl", "zpl", ("2 0", "2 1")),
)
# What may stand between "license" and a name: "License: MIT", "license = 'Apache-2.0 OR MIT'".
# Java's look-behind takes repeated choices only if they are written out.
_LINK = r"(?: (?:identifier|expression|id|type|name|under|the|is))?"
_OTHER_NAME = r"(?: (?:0bsd|apache|artistic|bsd|bsl|cc0|isc|[al]?gpl|mit|mpl|unlicense|zlib)"
_OTHER_NAME += r"(?: (?:\d{1,2}|clause|only|or|and|later))?" * 5 + ")?"
_AFTER_LICENSE = r" licen[sc]e[ds]?" + _LINK * 3 + _OTHER_NAME * 3 + " "
# Sentences of license texts and notices: label, keyword, pattern.
_SENTENCE_PATTERNS = (
    ("isc", "permission to use", r"permission to use copy modify and (?:or )?distribute this software for any purpose"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed|is) (?:in|to|into) the public domain"),
    ("cc", "creative commons", r"creative commons licen[sc]e"),
)
# The same without variants: label, words.
_SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions"),
    ("isc", "provided that the above copyright notice and this permission notice appear in all copies"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("apache", "licensed under the apache license"),
    ("apache", "licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "you should have received a copy of the gnu general public license"),
    ("gpl-3", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("lgpl", "you should have received a copy of the gnu lesser general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("agpl", "you should have received a copy of the gnu affero general public license"),
    ("agpl-3", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("fdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("perl", "under the same terms as perl itself"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "the contents of this file are subject to the mozilla public license"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("cddl", "subject to the terms of the common development and distribution license"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ncsa", "permission to deal with the software without restriction"),
    ("x11", "shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization"),
    ("json", "the software shall be used for good not evil"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("php", "this product includes php software freely available from"),
    ("beerware", "you can buy me a beer in return"),
    ("wtfpl", "you just do what the fuck you want to"),
    ("ofl", "this font software is licensed under the sil open font license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0", "waived all copyright and related or neighboring rights to"),
    ("cc0", "no rights reserved"),
    ("cc", "some rights reserved"),
    ("cc", "licensed under a creative commons"),
    ("public-domain", "public domain dedication"),
    ("public-domain", "not subject to copyright protection and is in the public domain"),
    ("ogl", "contains public sector information licensed under the open government licence"),
    ("cdla-permissive", "community data license agreement permissive"),
    ("cdla-sharing", "community data license agreement sharing"),
    ("dl-de", "data licence germany attribution"),
    ("eula", "end user license agreement"),
    ("non-commercial", "licensed for non commercial use only"),
    ("non-commercial", "permission is granted for non commercial use"),
    ("proprietary", "all rights reserved"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "no part of this publication may be reproduced"),
    ("proprietary", "may not be reproduced without written permission"),
)


def _versioned(label: str, version: str) -> str:
    return f"{label}-{version.replace(' ', '.')}"


def signatures() -> tuple[Signature, ...]:
    """All rules in their order: phrases, versioned names, names, short names, sentences."""
    versioned, plain = [], []
    titles = [(label, title, f"{title} licen[sc]e", versions) for label, title, versions in _TITLES]
    for label, keyword, name, versions in (*_FAMILIES, *titles):
        also = "licen" if name.endswith("licen[sc]e") else ""
        for version in versions:
            number = (
                r"(?: as published by the free software foundation(?: either)?)?(?: (?:version|v))? "
                rf"v?{version}(?: of the licen[sc]e)?(?: or (?:at your option )?(?:any )?later(?: version)?)?"
            )
            versioned.append(Signature(_versioned(label, version), keyword, name + number, 1.0, also=also))
        plain.append(Signature(label, keyword, name, 0.9, also=also))
    for label, name, versions in _SHORT_NAMES:
        for version in versions:
            pattern = f"{name} ?(?:v|version)? ?{version}(?: only| or (?:any )?later)?"
            versioned.append(Signature(_versioned(label, version), f" {name}", pattern, 0.8))
        plain.append(Signature(label, f" {name} ", name, 0.5))
    for label, name, versions in _NAMES_BESIDE_LICENSE:
        names = [(_versioned(label, v), f"{name} ?(?:v|version)? ?{v}") for v in versions]
        for full, pattern in (*names, (label, name)):
            beside = f"(?:the )?{pattern} (?:style )?licen[sc]ed?|(?<={_AFTER_LICENSE}){pattern}"
            (plain if full == label else versioned).append(Signature(full, f" {name}", beside, 0.7, also="licen"))
    sentences = [Signature(label, keyword, pattern, 0.8) for label, keyword, pattern in _SENTENCE_PATTERNS]
    sentences += [Signature(label, words, words, 0.8) for label, words in _SENTENCES]
    return (*PHRASES, *versioned, *plain, *sentences)


# Parts that many keywords share, so that few searches rule out most texts.
_SHARED_PARTS = (
    "licen", "gpl", "cc by", "attribution", "creative commons", "public domain", "rights reserved", "permission",
    "redistribut", "confidential", "bsd", "this software",
)


def stems(rules: Iterable[Signature]) -> list[str]:
    """A few strings of which every text that one of ``rules`` fits contains one."""
    needed = set()
    for rule in rules:
        shared = (part for part in _SHARED_PARTS if part in rule.keyword or part in rule.also)
        needed.add(next(shared, rule.keyword))
    return sorted(s for s in needed if not any(other != s and other in s for other in needed))
