"""License detection rules used by ``licenses.scan_licenses``, in order of precedence.

Patterns run on text normalized to lowercase words joined by single spaces, so "GPL-3.0" becomes ``gpl 3 0``.
A pattern must match whole words, including at least one of the rule's keywords.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


# Priorities, lowest to highest: license family mention, specific license name, identifier or URL, quoted license text.
MENTION, NAME, IDENTIFIER, WORDING = PRIORITIES = (1, 2, 3, 4)

# These phrases are always counted and labelled, regardless of surrounding matches.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# LIC matches "license" or "licence"; V matches an optional version prefix.
PATTERN_MACROS = {"LIC": "licen[cs]e", "V": "(?:version |ver |v ?)?"}


def _parse_rules(priority: int, table: str) -> list[Rule]:
    """Expand pattern macros and parse one rule per line: label, comma-separated keywords, pattern."""
    for macro, expansion in PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    rows = [line.split(maxsplit=2) for line in table.strip().splitlines()]
    return [
        Rule(label, priority, tuple(keywords.split(",")), pattern)
        for label, keywords, pattern in rows
    ]


LICENSE_TEXT_RULES = r"""
mit              hereby          permission is hereby granted free of charge to any person obtaining a copy of this
mit              substantial     shall be included in all copies or substantial portions of the software
isc              hereby          (?:and or |and )distribute this software for any purpose with or without fee is hereby
hpnd             hereby          and its documentation for any purpose and without fee is hereby granted
bsd              redistribution  redistribution and use in source and binary forms with or without modification
bsd              redistributions redistributions of source code must retain the above copyright notice
bsd-3-clause     endorse         used to endorse or promote products derived from this software without specific
bsd-4-clause     advertising     all advertising materials mentioning features or use of this software
apache-2.0       contributor     licensed to the apache software foundation asf under one or more contributor
apache-2.0       reproduction    terms and conditions for use reproduction and distribution
apache-2.0       warranties      on an as is basis without warranties or conditions of any kind either express
gpl-3.0          copyleft        gnu general public LIC is a free copyleft LIC for software
gpl-2.0          guarantee       by contrast the gnu general public LIC is intended to guarantee your freedom
agpl-3.0         cooperation     to ensure cooperation with the community in the case of network server software
lgpl-3.0         incorporates    lesser general public LIC incorporates the terms and conditions of version 3
mpl-2.0          mpl             if a copy of the mpl was not distributed with this file
mpl-2.0          incompatible    this source code form is incompatible with secondary LICs
epl              accompanying    the accompanying program is provided under the terms of this eclipse public LIC
bsl-1.0          hereby          hereby granted free of charge to any person or organization obtaining a copy
zlib             misrepresented  the origin of this software must not be misrepresented
zlib             plainly         altered source versions must be plainly marked as such
unlicense        unencumbered    this is free and unencumbered software released into the public domain
cc0-1.0          waived          has waived all copyright and related or neighbou?ring rights
ofl-1.1          font            neither the font software nor any of its individual components
ncsa             restriction     to deal with the software without restriction
json             evil            the software shall be used for good not evil
beerware         beer            you can buy me a beer in return
postgresql       hereby          without fee and without a written agreement is hereby granted
fsfap            royalty         are permitted in any medium without royalty provided the copyright notice
fsful            unlimited       gives unlimited permission to copy (?:and or )?distribute (?:and modify )?it
artistic-1.0     semblance       maintains some semblance of artistic control over the development
blessing         blessing        in place of a legal notice here is a blessing
ms-pl            governs         this LIC governs use of the accompanying software
proprietary      prohibited      unauthori[sz]ed (?:copying|reproduction|distribution)(?: \S+){0,8} prohibited
proprietary      reproduced      no part of this (?:publication|book|document|work) may be reproduced
proprietary      redistributed   may not be published broadcast rewritten or redistributed
proprietary      confidential    (?:proprietary and confidential|confidential and proprietary)
"""

IDENTIFIER_RULES = r"""
mit              spdx            spdx LIC identifier mit(?! 0)
mit              opensource      opensource org LICs? mit
mit-0            spdx            spdx LIC identifier mit 0
isc              spdx            spdx LIC identifier isc
0bsd             0bsd            0bsd
zlib             spdx            spdx LIC identifier zlib
unlicense        unlicense       (?:spdx LIC identifier unlicense|unlicense org)
apache-2.0       spdx            spdx LIC identifier apache 2 0
apache-2.0       apache          apache org LICs LIC 2 0
apache-1.1       apache          apache org LICs LIC 1 1
gpl-1.0          gpl             gpl 1 0(?: only| or later)?
gpl-2.0          gpl             gpl 2 0(?: only| or later)?
gpl-3.0          gpl             gpl 3 0(?: only| or later)?
lgpl-2.0         lgpl            lgpl 2 0(?: only| or later)?
lgpl-2.1         lgpl            lgpl 2 1(?: only| or later)?
lgpl-3.0         lgpl            lgpl 3 0(?: only| or later)?
agpl-1.0         agpl            agpl 1 0(?: only| or later)?
agpl-3.0         agpl            agpl 3 0(?: only| or later)?
gfdl-1.1         gfdl            gfdl V1 1
gfdl-1.2         gfdl            gfdl V1 2
gfdl-1.3         gfdl            gfdl V1 3
mpl-1.1          mpl             (?:mozilla org )?mpl V1 1
mpl-2.0          mpl             (?:mozilla org )?mpl V2 0
epl-1.0          epl             epl (?:V1 0|v10)
epl-2.0          epl             epl (?:V2 0|v20)
cddl-1.0         cddl            cddl V1 0
cddl-1.1         cddl            cddl V1 1
eupl-1.1         eupl            eupl V1 1
eupl-1.2         eupl            eupl V1 2
bsd-1-clause     bsd             bsd 1 clause(?: LIC)?
bsd-2-clause     bsd             bsd 2 clause(?: LIC)?
bsd-2-clause-patent bsd          bsd 2 clause (?:plus )?patent(?: LIC)?
bsd-3-clause     bsd             bsd 3 clause(?: LIC)?
bsd-3-clause-clear bsd           bsd 3 clause clear(?: LIC)?
bsd-4-clause     bsd             bsd 4 clause(?: LIC)?
bsl-1.0          bsl,boost       (?:bsl 1 0|boost org LIC 1 0)
busl-1.1         busl            busl 1 1
sspl-1.0         sspl            sspl V1(?: 0)?
ofl-1.1          ofl             (?:ofl V1 1|sil org ofl)
lppl-1.3         lppl            lppl V1 3[a-c]?
osl-3.0          osl             osl V3 0
afl-3.0          afl             afl V3 0
upl-1.0          upl             upl V1 0
ecl-2.0          ecl             ecl V2 0
zpl-2.1          zpl             zpl V2 1
psf-2.0          psf             psf 2 0
mulanpsl-2.0     mulanpsl        mulanpsl V2(?: 0)?
odbl-1.0         odbl            (?:odbl V1 0|opendatacommons org LICs odbl)
odc-by-1.0       odc             odc by(?: V1 0)?
pddl-1.0         pddl            opendatacommons org LICs pddl
cdla-permissive  cdla            cdla permissive(?: [12] 0)?
cdla-sharing     cdla            cdla sharing(?: 1 0)?
cc0-1.0          cc0             cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0          creativecommons creativecommons org publicdomain zero
public-domain    creativecommons creativecommons org publicdomain mark
cc-by-2.0        cc,creativecommons (?:cc|creativecommons org LICs) by 2 0
cc-by-2.5        cc,creativecommons (?:cc|creativecommons org LICs) by 2 5
cc-by-3.0        cc,creativecommons (?:cc|creativecommons org LICs) by 3 0
cc-by-4.0        cc,creativecommons (?:cc|creativecommons org LICs) by 4 0
cc-by-sa-2.0     cc,creativecommons (?:cc|creativecommons org LICs) by sa 2 0
cc-by-sa-2.5     cc,creativecommons (?:cc|creativecommons org LICs) by sa 2 5
cc-by-sa-3.0     cc,creativecommons (?:cc|creativecommons org LICs) by sa 3 0
cc-by-sa-4.0     cc,creativecommons (?:cc|creativecommons org LICs) by sa 4 0
cc-by-nd-2.0     cc,creativecommons (?:cc|creativecommons org LICs) by nd 2 0
cc-by-nd-3.0     cc,creativecommons (?:cc|creativecommons org LICs) by nd 3 0
cc-by-nd-4.0     cc,creativecommons (?:cc|creativecommons org LICs) by nd 4 0
cc-by-nc-2.0     cc,creativecommons (?:cc|creativecommons org LICs) by nc 2 0
cc-by-nc-3.0     cc,creativecommons (?:cc|creativecommons org LICs) by nc 3 0
cc-by-nc-4.0     cc,creativecommons (?:cc|creativecommons org LICs) by nc 4 0
cc-by-nc-sa-2.0  cc,creativecommons (?:cc|creativecommons org LICs) by nc sa 2 0
cc-by-nc-sa-3.0  cc,creativecommons (?:cc|creativecommons org LICs) by nc sa 3 0
cc-by-nc-sa-4.0  cc,creativecommons (?:cc|creativecommons org LICs) by nc sa 4 0
cc-by-nc-nd-2.0  cc,creativecommons (?:cc|creativecommons org LICs) by nc nd 2 0
cc-by-nc-nd-3.0  cc,creativecommons (?:cc|creativecommons org LICs) by nc nd 3 0
cc-by-nc-nd-4.0  cc,creativecommons (?:cc|creativecommons org LICs) by nc nd 4 0
"""

NAME_RULES = r"""
mit              mit             (?:under|with) (?:the |an? )?(?:terms of the )?mit LIC
mit              expat           expat LIC
mit-0            mit             mit no attribution(?: LIC)?
x11              x11             (?:mit )?x11 LIC
isc              isc             isc LIC
apache-1.0       apache          apache (?:software )?LIC V1 0
apache-1.1       apache          apache (?:software )?LIC V1 1
apache-2.0       apache          apache (?:software )?LIC V2(?: 0)?
apache-2.0       apache          apache V2(?: 0)? LICd?
gpl-1.0          general         (?:gnu )?general public LIC (?:gpl )?V1(?: 0)?
gpl-2.0          general         (?:gnu )?general public LIC (?:gpl )?V2(?: 0)?
gpl-3.0          general         (?:gnu )?general public LIC (?:gpl )?V3(?: 0)?
gpl-2.0          gnu             gnu general public LIC as published by the free software foundation (?:either )?V2
gpl-3.0          gnu             gnu general public LIC as published by the free software foundation (?:either )?V3
gpl-2.0          gnu             version 2 of the gnu general public LIC
gpl-3.0          gnu             version 3 of the gnu general public LIC
gpl-2.0          gpl,gplv2,gpl2  (?:gnu )?gpl(?: V|v?)2
gpl-3.0          gpl,gplv3,gpl3  (?:gnu )?gpl(?: V|v?)3
lgpl-2.0         library         (?:gnu )?library general public LIC V2(?: 0)?
lgpl-2.1         lesser          (?:gnu )?lesser general public LIC (?:lgpl )?V2(?: 1)?
lgpl-3.0         lesser          (?:gnu )?lesser general public LIC (?:lgpl )?V3(?: 0)?
lgpl-2.1         lesser          gnu lesser general public LIC as published by(?: \S+){1,5} V2 1
lgpl-3.0         lesser          gnu lesser general public LIC as published by(?: \S+){1,5} V3
lgpl-2.1         lgpl,lgplv2     (?:gnu )?lgpl(?: V|v)2 1
lgpl-3.0         lgpl,lgplv3     (?:gnu )?lgpl(?: V|v)3
agpl-3.0         affero          (?:gnu )?affero general public LIC (?:agpl )?V3(?: 0)?
agpl-3.0         affero          gnu affero general public LIC as published by(?: \S+){1,5} V3
agpl-3.0         agpl,agplv3     (?:gnu )?agpl(?: V|v)3
gfdl-1.1         gnu             gnu free documentation LIC V1 1
gfdl-1.2         gnu             gnu free documentation LIC V1 2
gfdl-1.3         gnu             gnu free documentation LIC V1 3
classpath-exception classpath    classpath exception
gcc-exception    gcc             gcc runtime library exception
llvm-exception   llvm            llvm exceptions?
mpl-1.0          mozilla         mozilla public LIC V1 0
mpl-1.1          mozilla         mozilla public LIC V1 1
mpl-2.0          mozilla         mozilla public LIC V2(?: 0)?
npl              netscape        netscape public LIC
epl-1.0          eclipse         eclipse public LIC V1(?: 0)?
epl-2.0          eclipse         eclipse public LIC V2(?: 0)?
bsd-3-clause     eclipse         eclipse distribution LIC
cpl-1.0          common          common public LIC
cpal-1.0         attribution     common public attribution LIC
cddl-1.0         distribution    common development and distribution LIC (?:cddl )?V1 0
cddl-1.1         distribution    common development and distribution LIC (?:cddl )?V1 1
eupl-1.1         european        european union public LIC (?:eupl )?V1 1
eupl-1.2         european        european union public LIC (?:eupl )?V1 2
bsd-2-clause     bsd             (?:simplified|(?:2|two) clause) bsd(?: LIC)?
bsd-2-clause     freebsd         freebsd LIC
bsd-3-clause     bsd             (?:new|modified|revised|(?:3|three) clause) bsd LIC
bsd-4-clause     bsd             (?:original|old|(?:4|four) clause) bsd LIC
0bsd             bsd             (?:zero clause bsd|bsd zero clause)(?: LIC)?
artistic-1.0     artistic        artistic LIC V1(?: 0)?
artistic-2.0     artistic        artistic LIC V2(?: 0)?
artistic-1.0     perl            under the same terms as perl itself
bsl-1.0          boost           boost software LIC
zlib             zlib            zlib (?:libpng )?LIC
psf-2.0          python          python software foundation LIC
php              php             (?:the php LIC|php LIC V3)
ruby             ruby            ruby (?:s )?LIC
postgresql       postgresql      postgresql LIC
openssl          openssl         openssl LIC
oldap            openldap        openldap public LIC
curl             curl            curl LIC
vim              vim             vim LIC
ncsa             ncsa            ncsa open source LIC
w3c              w3c             w3c (?:software (?:and document )?(?:notice and )?|document )LIC
unicode          unicode         unicode (?:inc )?LIC(?: agreement)?
sleepycat        sleepycat       sleepycat (?:public )?LIC
ms-pl            microsoft       microsoft public LIC
ms-rl            microsoft       microsoft reciprocal LIC
apsl             apple           apple public source LIC
ipl-1.0          ibm             ibm public LIC
nasa-1.3         nasa            nasa open source agreement
afl              academic        academic free LIC
osl              software        open software LIC V[123]
ecl              educational     educational community LIC
upl-1.0          permissive      universal permissive LIC
zpl              zope            zope public LIC
lppl             latex           latex project public LIC
ofl-1.1          font            (?:sil )?open font LIC
cecill-b         cecill          cecill b
cecill-c         cecill          cecill c
cecill-2.1       cecill          cecill (?:LIC )?V2 1
mulanpsl-2.0     mulan           mulan (?:permissive software LIC|psl) V2
blueoak-1.0.0    oak             blue oak model LIC
hippocratic      hippocratic     hippocratic LIC
wtfpl            wtfpl           wtfpl
beerware         beerware,beer   beer ?ware LIC
unlicense        unlicense       the unlicense
sspl-1.0         server          server side public LIC
busl-1.1         business        business source LIC
elastic-2.0      elastic         elastic LIC V2(?: 0)?
commons-clause   commons         commons clause
polyform-noncommercial polyform  polyform non ?commercial(?: LIC)?
polyform-shield  polyform        polyform shield(?: LIC)?
openrail         openrail,rail   open ?rail (?:m|LIC)
odbl-1.0         database        open database LIC
odc-by-1.0       commons         open data commons attribution LIC
pddl-1.0         dedication      public domain dedication and LIC
ogl              government      open government LIC
etalab           ouverte         licence ouverte
dl-de            datenlizenz     datenlizenz deutschland
art-libre        libre,art       (?:licence art libre|free art LIC)
cc0-1.0          commons         creative commons (?:zero|cc0)
cc-by            commons         creative commons attribution
cc-by-3.0        commons         creative commons attribution (?:LIC )?V3 0
cc-by-4.0        commons         creative commons attribution (?:LIC )?V4 0
cc-by-sa         commons         creative commons attribution share ?alike
cc-by-sa-3.0     commons         creative commons attribution share ?alike (?:LIC )?V3 0
cc-by-sa-4.0     commons         creative commons attribution share ?alike (?:LIC )?V4 0
cc-by-nd         commons         creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-nd-4.0     commons         creative commons attribution no ?derivatives V4 0
cc-by-nc         commons         creative commons attribution non ?commercial
cc-by-nc-3.0     commons         creative commons attribution non ?commercial (?:LIC )?V3 0
cc-by-nc-4.0     commons         creative commons attribution non ?commercial (?:LIC )?V4 0
cc-by-nc-sa      commons         creative commons attribution non ?commercial share ?alike
cc-by-nc-sa-3.0  commons         creative commons attribution non ?commercial share ?alike V3 0
cc-by-nc-sa-4.0  commons         creative commons attribution non ?commercial share ?alike V4 0
cc-by-nc-nd      commons         creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-nd-3.0  commons         creative commons attribution non ?commercial no ?deriv(?:s|ative works) V3 0
cc-by-nc-nd-4.0  commons         creative commons attribution non ?commercial no ?derivatives V4 0
"""

MENTION_RULES = r"""
mit              mit             mit (?:LICd?|style LIC|lizenz)
mit              mit             (?:LIC|licencia) mit
apache           apache          apache (?:software |style )?LICd?
gpl              general         (?:gnu )?general public LIC
gpl              gpl             (?:gnu )?gpl
lgpl             lesser,library  (?:gnu )?(?:lesser|library) general public LIC
lgpl             lgpl            (?:gnu )?lgpl
agpl             affero          (?:gnu )?affero (?:general public LIC|gpl)
agpl             agpl            (?:gnu )?agpl
gfdl             gnu,gfdl        (?:gnu free documentation LIC|gfdl)
bsd              bsd             bsd (?:style |like )?LICd?
mpl              mozilla         mozilla public LIC
epl              eclipse         eclipse public LIC
cddl             distribution,cddl (?:common development and distribution LIC|cddl)
eupl             european,eupl   (?:european union public LIC|eupl)
cecill           cecill          cecill
odbl-1.0         odbl            odbl
creative-commons commons         creative commons
cc-by            cc              cc by
cc-by-sa         cc              cc by sa
cc-by-nd         cc              cc by nd
cc-by-nc         cc              cc by nc
cc-by-nc-sa      cc              cc by nc sa
cc-by-nc-nd      cc              cc by nc nd
public-domain    domain          (?:released|placed|dedicated|is) (?:in|into|to) the public domain
non-commercial   commercial,noncommercial (?:for non ?commercial (?:use|purposes) only|not for commercial use)
all-rights-reserved reserved     all rights reserved
all-rights-reserved vorbehalten  alle rechte vorbehalten
all-rights-reserved droits       tous droits r[ée]serv[ée]s
all-rights-reserved reservados   todos (?:los derechos|os direitos) reservados
all-rights-reserved riservati    tutti i diritti (?:sono )?riservati
all-rights-reserved voorbehouden alle rechten voorbehouden
copyright        copyright       copyright (?:c |© ?)?(?:19|20)\d\d
"""

RULES = (
    *_parse_rules(WORDING, LICENSE_TEXT_RULES),
    *_parse_rules(IDENTIFIER, IDENTIFIER_RULES),
    *_parse_rules(NAME, NAME_RULES),
    *_parse_rules(MENTION, MENTION_RULES),
)
