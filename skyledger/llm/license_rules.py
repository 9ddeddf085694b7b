"""Regex rules for license detection.

Patterns match whole lowercase words separated by single spaces, so "CC BY-SA 4.0" is matched as
``cc by sa 4 0``. A rule's keyword must appear in every match, beginning at the start of a word.
Rules without a label report no license and only suppress detections contained in their matches.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    label: str | None
    priority: int
    keyword: str
    pattern: str


def _build_rule_tier(
    priority: int, *rules: tuple[str | None, str, str]
) -> tuple[Rule, ...]:
    return tuple(
        Rule(label, priority, keyword, pattern) for label, keyword, pattern in rules
    )


# Negations and compatibility statements, which mention a license without granting it.
_NEGATION_RULES = _build_rule_tier(
    100,
    (None, "not licen", r"not licen[cs]ed under (the |an? )?(\S+ ){1,4}?licen[cs]e"),
    (None, "not released", r"not released under (the |an? )?(\S+ ){1,4}?licen[cs]e"),
    (None, "not covered", r"not covered by (the |an? )?(\S+ ){1,4}?licen[cs]e"),
    (None, "public domain", r"(is |are )?not (yet )?in the public domain"),
    (None, "compatible", r"compatible with (the )?(gnu )?[al]?gpl( ?v?[23])?"),
    (None, "incompatible", r"incompatible with (the )?(gnu )?[al]?gpl( ?v?[23])?"),
    (None, "compatible", r"(gnu )?[al]?gpl( ?v?[23])? compatible"),
)

# SPDX identifiers and license URLs.
_SPDX_RULES = _build_rule_tier(
    95,
    ("mit-0", "spdx", r"spdx license identifier mit 0"),
    ("mit", "spdx", r"spdx license identifier mit"),
    ("apache-2.0", "spdx", r"spdx license identifier (mit or )?apache 2 0"),
    ("gpl-2.0", "spdx", r"spdx license identifier gpl 2 0( only| or later)?"),
    ("gpl-3.0", "spdx", r"spdx license identifier gpl 3 0( only| or later)?"),
    ("lgpl-2.1", "spdx", r"spdx license identifier lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "spdx", r"spdx license identifier lgpl 3 0( only| or later)?"),
    ("agpl-3.0", "spdx", r"spdx license identifier agpl 3 0( only| or later)?"),
    ("bsd-2-clause", "spdx", r"spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx", r"spdx license identifier bsd 3 clause"),
    ("0bsd", "spdx", r"spdx license identifier 0bsd"),
    ("isc", "spdx", r"spdx license identifier isc"),
    ("mpl-2.0", "spdx", r"spdx license identifier mpl 2 0"),
    ("epl-2.0", "spdx", r"spdx license identifier epl 2 0"),
    ("bsl-1.0", "spdx", r"spdx license identifier bsl 1 0"),
    ("zlib", "spdx", r"spdx license identifier zlib"),
    ("unlicense", "spdx", r"spdx license identifier unlicense"),
    ("cc0", "spdx", r"spdx license identifier cc0 1 0"),
    ("apache-2.0", "apache org", r"apache org licenses license 2 0"),
    ("apache-1.1", "apache org", r"apache org licenses license 1 1"),
    ("mit", "opensource org", r"opensource org licenses? mit( license)?"),
    ("bsd-2-clause", "opensource org", r"opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", r"opensource org licenses? bsd 3 clause"),
    ("isc", "opensource org", r"opensource org licenses? isc"),
    ("gpl-2.0", "gnu org", r"gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", r"gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu org", r"gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", r"gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu org", r"gnu org licenses agpl( 3 0)?"),
    ("gfdl", "gnu org", r"gnu org (licenses|copyleft) fdl( 1 [123])?"),
    ("mpl-2.0", "mozilla org", r"mozilla org (en us )?mpl 2 0"),
    ("epl-1.0", "eclipse org", r"eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", r"eclipse org legal epl (2 0|v20)"),
    ("bsl-1.0", "boost org", r"boost org license 1 0( txt)?"),
    ("unlicense", "unlicense org", r"unlicense org"),
    ("ofl", "sil org", r"scripts sil org ofl"),
    ("odbl", "opendatacommons", r"opendatacommons org licenses odbl"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", r"creativecommons org publicdomain mark"),
)

# Phrases unique to the text of a specific license.
_LICENSE_TEXT_RULES = _build_rule_tier(
    90,
    (
        "mit",
        "free of charge",
        r"granted free of charge to any person obtaining a copy of this",
    ),
    (
        "bsl-1.0",
        "or organization",
        r"any person or organization obtaining a copy of the software",
    ),
    ("ncsa", "to deal with", r"to deal with the software without restriction"),
    ("json", "good not evil", r"software shall be used for good not evil"),
    (
        "x11",
        "x consortium",
        r"name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "without fee",
        r"for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "without fee",
        r"with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "without fee",
        r"its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "without fee",
        r"without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "binary forms",
        r"redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "to endorse",
        r"neither the name of (\S+ ){1,16}?may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        r"all advertising materials mentioning features or use of",
    ),
    ("zlib", "misrepresented", r"origin of this software must not be misrepresented"),
    (
        "apache-2.0",
        "foundation asf",
        r"licensed to the apache software foundation asf under one",
    ),
    (
        "apache-1.1",
        "apache",
        r"includes software developed by the apache software foundation",
    ),
    (
        "openssl",
        "openssl project",
        r"includes software developed by the openssl project",
    ),
    (
        "php",
        "includes php",
        r"this product includes php( software)? freely available from",
    ),
    (
        "gpl-2.0",
        "either version",
        r"gnu general public license (\S+ ){0,8}?either version 2",
    ),
    (
        "gpl-3.0",
        "either version",
        r"gnu general public license (\S+ ){0,8}?either version 3",
    ),
    (
        "lgpl-2.0",
        "either version",
        r"library general public license (\S+ ){0,8}?either version 2",
    ),
    (
        "lgpl-2.1",
        "either version",
        r"lesser general public license (\S+ ){0,8}?either version 2 1",
    ),
    (
        "lgpl-3.0",
        "either version",
        r"lesser general public license (\S+ ){0,8}?either version 3",
    ),
    (
        "agpl-3.0",
        "either version",
        r"affero general public license (\S+ ){0,8}?either version 3",
    ),
    (
        "mpl-2.0",
        "mpl was not",
        r"if a copy of the mpl was not distributed with this file",
    ),
    ("cddl", "cddl header", r"cddl header (start|end)"),
    (
        "artistic",
        "perl",
        r"under the same terms as (the )?perl( 5)?( programming language)?",
    ),
    (
        "unlicense",
        "unencumbered",
        r"unencumbered software released into the public domain",
    ),
    ("beerware", "buy me a beer", r"you can buy me a beer in return"),
    (
        "ofl",
        "font software",
        r"font software may be (bundled|sold|used)( redistributed)?",
    ),
    ("cc0", "waived all", r"waived all copyright and related or neighbou?ring rights"),
    ("sqlite-blessing", "a blessing", r"in place of a legal notice here is a blessing"),
    (
        "commons-clause",
        "right to sell",
        r"does not grant to you the right to sell the software",
    ),
    ("gutenberg", "gutenberg", r"under the terms of the project gutenberg licen[cs]e"),
)

# License names with a version or variant that determines the terms. Longer variants come first.
_VARIANT_RULES = _build_rule_tier(
    80,
    ("apache-2.0", "apache", r"apache (software )?licen[cs]e (version |v ?)?2( 0)?"),
    ("apache-2.0", "apache", r"apache v?2( 0)? licen[cs]ed?"),
    ("apache-1.1", "apache", r"apache (software )?licen[cs]e (version |v ?)?1 1"),
    (
        "agpl-3.0",
        "affero",
        r"affero general public licen[cs]e (agpl )?(version |v ?)?3( 0)?",
    ),
    ("agpl-3.0", "agpl", r"(gnu )?agpl ?(version |v ?)?3( 0)?"),
    (
        "lgpl-3.0",
        "lesser",
        r"lesser general public licen[cs]e (lgpl )?(version |v ?)?3( 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        r"lesser general public licen[cs]e (lgpl )?(version |v ?)?2 1",
    ),
    (
        "lgpl-2.0",
        "library general",
        r"library general public licen[cs]e (version |v ?)?2( 0)?",
    ),
    ("lgpl-3.0", "lgpl", r"(gnu )?lgpl ?(version |v ?)?3( 0)?"),
    ("lgpl-2.1", "lgpl", r"(gnu )?lgpl ?(version |v ?)?2 1"),
    (
        "gpl-3.0",
        "general public",
        r"general public licen[cs]e (gpl )?(version |v ?)?3( 0)?",
    ),
    (
        "gpl-2.0",
        "general public",
        r"general public licen[cs]e (gpl )?(version |v ?)?2( 0)?",
    ),
    ("gpl-1.0", "general public", r"general public licen[cs]e (version |v ?)1( 0)?"),
    ("gpl-3.0", "general public", r"version 3 of the gnu general public licen[cs]e"),
    ("gpl-2.0", "general public", r"version 2 of the gnu general public licen[cs]e"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl ?(version |v ?)?3( 0)?"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl ?(version |v ?)?2( 0)?"),
    (
        "gfdl-1.3",
        "free documentation",
        r"free documentation licen[cs]e (version |v ?)?1 3",
    ),
    (
        "gfdl-1.2",
        "free documentation",
        r"free documentation licen[cs]e (version |v ?)?1 2",
    ),
    ("mpl-2.0", "mozilla public", r"mozilla public licen[cs]e (version |v ?)?2( 0)?"),
    ("mpl-1.1", "mozilla public", r"mozilla public licen[cs]e (version |v ?)?1 1"),
    ("mpl-2.0", "mpl", r"mpl ?v?2( 0)?"),
    ("mpl-1.1", "mpl", r"mpl ?v?1 1"),
    ("epl-2.0", "eclipse public", r"eclipse public licen[cs]e (version |v ?)?2( 0)?"),
    ("epl-1.0", "eclipse public", r"eclipse public licen[cs]e (version |v ?)?1( 0)?"),
    ("epl-2.0", "epl", r"epl v?2 0"),
    ("epl-1.0", "epl", r"epl v?1 0"),
    ("eupl-1.2", "eupl", r"eupl (version |v ?)?1 2"),
    ("eupl-1.1", "eupl", r"eupl (version |v ?)?1 1"),
    ("cddl-1.1", "cddl", r"cddl (version |v ?)?1 1"),
    ("cddl-1.0", "cddl", r"cddl (version |v ?)?1 0"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e (version |v ?)?2( 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e (version |v ?)?1( 0)?"),
    (
        "afl-3.0",
        "academic free",
        r"academic free licen[cs]e (afl )?(version |v ?)?3( 0)?",
    ),
    (
        "osl-3.0",
        "open software",
        r"open software licen[cs]e (osl )?(version |v ?)?3( 0)?",
    ),
    ("ofl-1.1", "open font", r"open font licen[cs]e (ofl )?(version |v ?)?1 1"),
    ("elastic-2.0", "elastic licen", r"elastic licen[cs]e (version |v ?)?2( 0)?"),
    ("mit-0", "mit no", r"mit no attribution( licen[cs]e)?"),
    ("0bsd", "zero clause", r"(bsd zero clause|zero clause bsd)( licen[cs]e)?"),
    ("bsd-3-clause-clear", "clear", r"(clear bsd|bsd 3 clause clear) licen[cs]e"),
    ("bsd-4-clause", "bsd", r"(bsd (4|four) clause|(4|four) clause bsd)( licen[cs]e)?"),
    (
        "bsd-3-clause",
        "bsd",
        r"(bsd (3|three) clause|(3|three) clause bsd)( licen[cs]e)?",
    ),
    ("bsd-2-clause", "bsd", r"(bsd (2|two) clause|(2|two) clause bsd)( licen[cs]e)?"),
    ("bsd-4-clause", "bsd licen", r"(original|old) bsd licen[cs]e"),
    ("bsd-3-clause", "bsd licen", r"(new|modified|revised) bsd licen[cs]e"),
    ("bsd-2-clause", "simplified bsd", r"simplified bsd( licen[cs]e)?"),
    ("bsd-2-clause", "freebsd licen", r"freebsd licen[cs]e"),
    ("cecill-b", "cecill", r"cecill b"),
    ("cecill-c", "cecill", r"cecill c"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc", "cc by", r"cc by nc( [1-4] [05])?"),
    ("cc-by-nd", "cc by", r"cc by nd( [1-4] [05])?"),
    ("cc-by-sa", "cc by", r"cc by sa( [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by( [1-4] [05]| licen[cs]e)"),
    (
        "cc-by-nc-nd",
        "attribution",
        r"(creative commons )?attribution non ?commercial no ?deriv\S*",
    ),
    (
        "cc-by-nc-sa",
        "attribution",
        r"(creative commons )?attribution non ?commercial share ?alike",
    ),
    ("cc-by-nc", "attribution", r"(creative commons )?attribution non ?commercial"),
    ("cc-by-nd", "attribution", r"(creative commons )?attribution no ?deriv\S*"),
    ("cc-by-sa", "attribution", r"(creative commons )?attribution share ?alike"),
    (
        "cc-by-nc",
        "attribution",
        r"(creative commons )?attribution pas d\S* ?utilisation comm\S+",
    ),
    (
        "cc-by-nd",
        "attribution",
        r"(creative commons )?attribution pas de modifications?",
    ),
    (
        "cc-by-sa",
        "attribution",
        r"(creative commons )?attribution partage dans les mêmes",
    ),
    ("cc-by", "attribution", r"creative commons attribution"),
    (
        "cc-by-nc",
        "namensnennung",
        r"(creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        r"(creative commons )?namensnennung keine ?bearbeitung(en)?",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        r"(creative commons )?namensnennung weitergabe unter gleichen",
    ),
    ("cc-by", "namensnennung", r"creative commons namensnennung"),
    ("cc-by-nc", "atribución", r"(creative commons )?atribución no ?comercial"),
    ("cc-by-nd", "atribución", r"(creative commons )?atribución sin ?derivadas"),
    ("cc-by-sa", "atribución", r"(creative commons )?atribución compartir ?igual"),
    (
        "cc-by",
        "creative commons",
        r"creative commons (atribución|reconocimiento|attribuzione)",
    ),
    ("cc0", "creative commons", r"creative commons (zero|cc0)"),
    ("cc0", "cc0", r"cc0( 1 0)?( universal)?( public domain dedication)?"),
    (
        "cdla-permissive",
        "permissive",
        r"(cdla|community data license agreement) permissive",
    ),
    ("cdla-sharing", "sharing", r"(cdla|community data license agreement) sharing"),
    ("polyform-noncommercial", "polyform", r"polyform non ?commercial"),
    ("polyform-small-business", "polyform", r"polyform small business"),
    ("polyform-shield", "polyform", r"polyform shield"),
    (
        "classpath-exception",
        "classpath",
        r"(with|subject to) (the )?classpath exception",
    ),
    ("gcc-exception", "gcc runtime", r"gcc runtime library exception"),
    ("llvm-exception", "llvm exception", r"with llvm exceptions?"),
)

# License names without a version.
_NAME_RULES = _build_rule_tier(
    65,
    ("agpl", "affero", r"affero (general public licen[cs]e|gpl)"),
    ("lgpl", "general public", r"(lesser|library) general public licen[cs]e"),
    ("agpl", "agpl", r"(gnu )?agpl"),
    ("lgpl", "lgpl", r"(gnu )?lgpl"),
    ("gpl", "gpl", r"gnu gpl|gpl licen[cs]ed?"),
    ("gpl", "general public", r"general public licence"),
    ("gpl", "publique générale", r"licence publique générale gnu"),
    ("gpl", "pública general", r"licencia pública general (de )?gnu"),
    ("gfdl", "free documentation", r"free documentation licen[cs]e"),
    ("gfdl", "gfdl", r"gfdl"),
    ("mit", "licen", r"mit (licence|licen[cs]ed|style licen[cs]e)"),
    ("mit", "expat licen", r"expat licen[cs]e"),
    ("mit", "mit lizenz", r"(der|die|einer) mit lizenz"),
    ("mit", "licen", r"(licence|licencia|licenza|licença) mit"),
    ("apache", "apache", r"apache (licence|lizenz|software licen[cs]e)"),
    ("apache", "apache", r"(licence|licencia|licenza|licença) apache"),
    ("bsd", "bsd", r"bsd (style )?(licen[cs]ed?|lizenz)"),
    ("isc", "isc licen", r"isc licen[cs]ed?"),
    ("x11", "x11 licen", r"x11 licen[cs]e"),
    ("zlib", "zlib", r"zlib (libpng )?licen[cs]e"),
    ("bsl-1.0", "boost software", r"boost software licen[cs]e"),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e"),
    ("npl", "netscape public", r"netscape public licen[cs]e"),
    ("epl", "eclipse public", r"eclipse public licen[cs]e"),
    ("edl", "eclipse distribution", r"eclipse distribution licen[cs]e"),
    ("cpl", "common public", r"common public licen[cs]e"),
    ("cpal", "common public", r"common public attribution licen[cs]e"),
    ("ipl", "ibm public", r"ibm public licen[cs]e"),
    ("cddl", "common development", r"common development and distribution licen[cs]e"),
    ("eupl", "union public", r"european union public licen[cs]e"),
    ("eupl", "eupl", r"eupl"),
    ("cecill", "cecill", r"cecill"),
    (
        "artistic",
        "artistic licen",
        r"artistic licen[cs]e(?= (version|v\d|\d|as|or the))",
    ),
    ("afl", "academic free", r"academic free licen[cs]e"),
    ("osl", "open software", r"open software licen[cs]e"),
    ("ecl", "educational community", r"educational community licen[cs]e"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e"),
    ("apsl", "apple public", r"apple public source licen[cs]e"),
    ("spl", "sun public", r"sun public licen[cs]e"),
    ("qpl", "q public", r"q public licen[cs]e"),
    ("zpl", "zope public", r"zope public licen[cs]e"),
    ("lppl", "latex project", r"latex project public licen[cs]e"),
    ("rpl", "reciprocal public", r"reciprocal public licen[cs]e"),
    ("upl", "universal permissive", r"universal permissive licen[cs]e"),
    ("ncsa", "ncsa", r"ncsa (open source )?licen[cs]e"),
    ("nasa", "nasa open", r"nasa open source agreement"),
    ("psf", "python software", r"python software foundation licen[cs]e"),
    ("php", "php licen", r"the php licen[cs]e"),
    ("ruby", "ruby", r"(the ruby|ruby s) licen[cs]e"),
    ("vim", "vim licen", r"vim licen[cs]e"),
    ("postgresql", "postgresql licen", r"postgresql licen[cs]e"),
    ("openssl", "openssl licen", r"openssl licen[cs]e"),
    ("openldap", "openldap", r"openldap public licen[cs]e"),
    ("unicode", "unicode", r"unicode (inc )?licen[cs]e( agreement)?"),
    ("w3c", "w3c", r"w3c (software|document) (and document )?(notice and )?licen[cs]e"),
    ("freetype", "freetype", r"freetype (project )?licen[cs]e"),
    ("blue-oak", "blue oak", r"blue oak model licen[cs]e"),
    ("mulan-psl", "mulan", r"mulan (permissive software licen[cs]e|psl)"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beer", r"beer ?ware licen[cs]e"),
    ("unlicense", "the unlicense", r"the unlicense"),
    ("ofl", "open font", r"open font licen[cs]e"),
    ("ubuntu-font", "ubuntu font", r"ubuntu font licen[cs]e"),
    ("odbl", "open database", r"open database licen[cs]e"),
    ("odbl", "odbl", r"odbl"),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e"),
    ("pddl", "public domain", r"public domain dedication and licen[cs]e"),
    ("ogl", "open government", r"open government licen[cs]e"),
    ("etalab", "licence ouverte", r"licence ouverte"),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland"),
    ("free-art", "art li", r"free art licen[cs]e|licence art libre"),
    ("open-publication", "open publication", r"open publication licen[cs]e"),
    ("open-game", "open gam", r"open gam(e|ing) licen[cs]e"),
    ("sspl", "side public", r"server side public licen[cs]e"),
    ("busl", "business source", r"business source licen[cs]e"),
    ("fsl", "functional source", r"functional source licen[cs]e"),
    ("elastic", "elastic licen", r"elastic licen[cs]e"),
    ("commons-clause", "commons clause", r"commons clause"),
    ("hippocratic", "hippocratic licen", r"hippocratic licen[cs]e"),
    ("openrail", "open", r"(creativeml|bigscience|bigcode) open ?rail( m)?"),
)

# The three license families that are reported for every text, regardless of other detections.
FAMILY_RULES = _build_rule_tier(
    50,
    ("mit", "mit license", r"mit license"),
    ("apache", "apache license", r"apache license"),
    ("gpl", "general public license", r"general public license"),
)

# Rights statements that do not name a specific license.
_HINT_RULES = _build_rule_tier(
    35,
    ("creative-commons", "creative commons", r"creative commons"),
    ("creative-commons", "some rights", r"some rights reserved"),
    (
        "public-domain",
        "public domain",
        r"(released|placed|dedicated) (in)?(to)? the public domain",
    ),
    ("public-domain", "public domain", r"(is|are) in the public domain"),
    ("proprietary", "all rights", r"all rights reserved"),
    (
        "proprietary",
        "alle rechte",
        r"alle rechte vorbehalten|alle rechten voorbehouden",
    ),
    ("proprietary", "tous droits", r"tous droits (réservés|reserves)"),
    ("proprietary", "reservados", r"todos (los derechos|os direitos) reservados"),
    ("proprietary", "riservati", r"tutti i diritti (sono )?riservati"),
    (
        "proprietary",
        "confidential",
        r"proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "unauthori",
        r"unauthori[sz]ed (copying|reproduction) (\S+ ){1,10}?prohibited",
    ),
    ("proprietary", "be reproduced", r"no part of this \S+ may be reproduced"),
    ("eula", "end user licen", r"end user licen[cs]e agreement"),
    ("non-commercial", "non", r"for (personal )?non ?commercial (use|purposes) only"),
    ("research-only", "research", r"for (academic )?research (use|purposes) only"),
    (
        "no-mining",
        "data mining",
        r"text and data mining (\S+ ){0,6}?(prohibited|reserved)",
    ),
)

RULES = (
    _NEGATION_RULES
    + _SPDX_RULES
    + _LICENSE_TEXT_RULES
    + _VARIANT_RULES
    + _NAME_RULES
    + FAMILY_RULES
    + _HINT_RULES
)
