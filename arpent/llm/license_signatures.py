"""License signatures: patterns for license names, URLs and distinctive phrases, in priority order.

Patterns match whole lowercase words joined by single spaces, so `CC BY-NC 4.0` is matched as `cc by nc 4 0`. Each
alternative in a pattern marks exactly one whole word as its keyword, using `@word` or `@(?:word|other)`. A pattern
is only evaluated where a keyword occurs. Labels follow lowercase SPDX identifiers; an unversioned label denotes a
license family.
"""

import re
from typing import NamedTuple

from arpent.errors import InvalidOptionError

# Maximum number of words a match may extend on either side of its keyword.
MAX_KEYWORD_DISTANCE = 24


class Signature(NamedTuple):
    label: str
    pattern: str
    confidence: float

    def keywords(self) -> list[str]:
        matches = re.findall(
            r"@(?:\(\?:([\w|]+)\)|(\w+))(?=[ |)]|\(\?: |$)", self.pattern
        )
        if not matches or len(matches) != self.pattern.count("@"):
            raise InvalidOptionError(
                f"The signature {self.pattern!r} must mark whole words as its keywords."
            )
        return sorted(
            {
                word
                for alternatives, keyword in matches
                for word in (alternatives or keyword).split("|")
            }
        )


# Macros for the signature tables. In addition, `<v2 1>` matches a version number, with any trailing ` 0` optional.
_PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<gap>": "(?: [^ ]+){0,8}?",
    "<fsf>": "(?: as published by the free software foundation)?(?: either)?",
    "<later>": "(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?",
    "<cc>": "creative @commons(?: licen[cs]e)? attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
    "<under>": "(?:licen[cs]ed|released|distributed|published|available) under(?: the terms of)?(?: the| an?)?",
    "<tag>": "spdx licen[cs]e identifier",
}

# Excerpts from the license texts.
_LICENSE_TEXTS = """
mit                 permission is @hereby granted free of charge to any person obtaining a copy of this software
mit                 this permission notice shall be included in all copies or @substantial portions of the software
bsl-1.0             permission is @hereby granted free of charge to any person or organization obtaining a copy
ofl                 permission is @hereby granted free of charge to any person obtaining a copy of the font software
unicode             @hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files
isc                 for any purpose with or without fee is @hereby granted provided that the above copyright notice
0bsd                distribute this software for any purpose with or without fee is @hereby granted the software is
hpnd                its documentation for any purpose and without fee is @hereby granted provided that
postgresql          for any purpose without fee and without a written agreement is @hereby granted
x11                 except as contained in this notice the name of the x @consortium shall not be used
bsd-4-clause        all @advertising materials mentioning features or use of this software must display
bsd-3-clause        be used to @endorse or promote products derived from this software without specific prior
bsd-3-clause-clear  no express or implied licenses to any party s @patent rights are granted by this license
bsd                 @redistribution and use in source and binary forms with or without modification are permitted
zlib                the origin of this software must not be @misrepresented
zlib                @altered source versions must be plainly marked as such
unlicense           this is free and @unencumbered software released into the public domain
beerware            you think this stuff is worth it you can buy me a @beer in return
json                the software shall be used for good not @evil
blessing            in place of a legal notice here is a @blessing
fsfap               are permitted in any medium without @royalty provided the copyright notice
fsful               the free software foundation gives @unlimited permission to copy
apache-2.0          licensed to the @apache software foundation asf under one or more contributor license agreements
apache-1.1          this product includes software developed by the @apache software foundation
openssl             this product includes software developed by the @openssl project
mpl-2.0             if a copy of the @mpl was not distributed with this file
cc0-1.0             has @waived all copyright and related or neighbou?ring rights
cc0-1.0             dedicated all copyright and related and @(?:neighboring|neighbouring) rights to<gap> public domain
gfdl                with no @invariant sections(?: with)? no front cover texts
sleepycat           @redistributions in any form must be accompanied by information on how to obtain complete source
commons-clause      @commons clause license condition
llvm-exception      (?:with )?@llvm exceptions?
classpath-exception (?:with (?:the )?)?@classpath exception
gcc-exception       @gcc runtime library exception
"""

# Version-specific license names, identifiers and URLs.
_VERSIONS = """
agpl-3.0-or-later   (?:gnu )?@affero general public <license><fsf><v3 0><later>
agpl-3.0-or-later   (?:@agpl<v3 0>|@(?:agplv3|agpl3))<later>
agpl-3.0            (?:gnu )?@affero (?:general public <license>|gpl)<fsf><v3 0>
agpl-3.0            @agpl<v3 0>|@(?:agplv3|agpl3)
agpl-1.0            (?:@affero general public <license>|@agpl)<v1 0>
lgpl-3.0-or-later   (?:gnu )?@lesser general public <license><fsf><v3 0><later>
lgpl-3.0-or-later   (?:@lgpl<v3 0>|@(?:lgplv3|lgpl3))<later>
lgpl-2.1-or-later   (?:gnu )?@lesser general public <license><fsf><v2 1><later>
lgpl-2.1-or-later   (?:@lgpl<v2 1>|@(?:lgplv2|lgpl2) 1)<later>
lgpl-2.0-or-later   (?:gnu )?library @general public <license><fsf><v2 0><later>
lgpl-3.0            (?:gnu )?@lesser (?:general public <license>|gpl)<fsf><v3 0>
lgpl-3.0            @lgpl<v3 0>|@(?:lgplv3|lgpl3)
lgpl-2.1            (?:gnu )?@lesser (?:general public <license>|gpl)<fsf><v2 1>
lgpl-2.1            @lgpl<v2 1>|@(?:lgplv2|lgpl2) 1
lgpl-2.0            (?:gnu )?library @general public <license><fsf><v2 0>
lgpl-2.0            @lgpl<v2 0>|@(?:lgplv2|lgpl2)
gpl-3.0-or-later    (?:gnu )?@general public <license><fsf><v3 0><later>
gpl-3.0-or-later    (?:@gpl<v3 0>|@(?:gplv3|gpl3))<later>
gpl-2.0-or-later    (?:gnu )?@general public <license><fsf><v2 0><later>
gpl-2.0-or-later    (?:@gpl<v2 0>|@(?:gplv2|gpl2))<later>
gpl-1.0-or-later    (?:gnu )?@general public <license><fsf><v1 0><later>
gpl-3.0             (?:gnu )?@general public <license>(?: gpl)?<fsf><v3 0>
gpl-3.0             version 3 of the gnu @general public <license>
gpl-3.0             (?:gnu )?(?:@gpl<v3 0>|@(?:gplv3|gpl3))
gpl-2.0             (?:gnu )?@general public <license>(?: gpl)?<fsf><v2 0>
gpl-2.0             version 2 of the gnu @general public <license>
gpl-2.0             (?:gnu )?(?:@gpl<v2 0>|@(?:gplv2|gpl2))
gpl-1.0             (?:gnu )?(?:@general public <license><fsf>|@gpl)<v1 0>
gfdl-1.3            (?:(?:gnu )?free @documentation <license>|@gfdl)<v1 3>
gfdl-1.2            (?:(?:gnu )?free @documentation <license>|@gfdl)<v1 2>
gfdl-1.1            (?:(?:gnu )?free @documentation <license>|@gfdl)<v1 1>
apache-2.0          @apache (?:software )?<license><v2 0>
apache-2.0          @apache org licenses license 2 0
apache-2.0          (?:<under>|<tag>|<license>) @apache<v2 0>|@apache<v2 0> <license>
apache-1.1          @apache (?:software )?<license><v1 1>|<tag> @apache 1 1
apache-1.0          @apache (?:software )?<license><v1 0>|<tag> @apache 1 0
mpl-2.0             (?:@mozilla public <license>|@mpl)<v2 0>
mpl-1.1             (?:@mozilla public <license>|@mpl)<v1 1>
mpl-1.0             (?:@mozilla public <license>|@mpl)<v1 0>
npl-1.1             @netscape public <license><v1 1>|@npl 1 1
epl-2.0             @eclipse public <license><v2 0>|@epl v?2 0
epl-1.0             @eclipse public <license><v1 0>|@epl (?:v?1 0|v10)
cpl-1.0             common @public <license><v1 0>|@cpl 1 0
cddl-1.1            (?:common development and @distribution <license>|@cddl)<v1 1>
cddl-1.0            (?:common development and @distribution <license>|@cddl)<v1 0>
eupl-1.2            (?:european union @public <license>|@eupl)<v1 2>
eupl-1.1            (?:european union @public <license>|@eupl)<v1 1>
cecill-2.1          @cecill(?: free software <license> agreement| <license>)?<v2 1>
cecill-2.0          @cecill(?: free software <license> agreement| <license>)?<v2 0>
cecill-b            @cecill b
cecill-c            @cecill c
artistic-2.0        @artistic(?: <license><v2 0>| 2 0)
artistic-1.0        @artistic(?: <license><v1 0>| 1 0)
afl-3.0             @academic free <license><v3 0>|@afl 3 0
afl-2.1             @academic free <license><v2 1>|@afl 2 1
osl-3.0             open @software <license><v3 0>|@osl 3 0
osl-2.1             open @software <license><v2 1>|@osl 2 1
ecl-2.0             @educational community <license><v2 0>|@ecl 2 0
apsl-2.0            apple @public source <license><v2 0>|@apsl 2 0
lppl-1.3c           (?:@latex project public <license>|@lppl)<v1 3c>
ofl-1.1             (?:(?:sil )?open @font <license>|@ofl)<v1 1>
bsl-1.0             @boost software <license><v1 0>|<tag> @bsl 1 0
bsl-1.0             @boost org license 1 0 txt
busl-1.1            @business source <license><v1 1>|@busl 1 1
sspl-1.0            (?:server side @public <license>|@sspl)<v1 0>
elastic-2.0         @elastic <license><v2 0>|<tag> @elastic 2 0
upl-1.0             universal @permissive <license><v1 0>|@upl 1 0
mulanpsl-2.0        @mulan (?:psl|permissive software <license>)<v2 0>|@mulanpsl 2 0
blueoak-1.0.0       blue @oak model <license>|@blueoak 1 0 0
php-3.01            @php <license><v3 01>|<tag> @php 3 01
psf-2.0             @python software foundation <license><v2 0>|@psf 2 0
zpl-2.1             (?:@zope public <license>(?: zpl)?|@zpl)<v2 1>
oldap-2.8           @openldap public <license><v2 8>|@oldap 2 8
bsd-2-clause-patent @bsd (?:2 clause )?(?:plus )?patent
bsd-3-clause-clear  clear @bsd <license>|@bsd 3 clause clear
bsd-4-clause        @bsd (?:4|four) clause|(?:4|four) clause @bsd(?: <license>)?
bsd-4-clause        (?:original|old) @bsd <license>
bsd-3-clause        @bsd (?:3|three) clause|(?:3|three) clause @bsd(?: <license>)?
bsd-3-clause        (?:new|modified|revised) @bsd <license>
bsd-3-clause        @eclipse distribution <license>
bsd-2-clause        @bsd (?:2|two) clause|(?:2|two) clause @bsd(?: <license>)?
bsd-2-clause        simplified @bsd <license>|@freebsd <license>
bsd-1-clause        @bsd (?:1|one) clause
0bsd                @bsd zero clause|zero clause @bsd(?: <license>)?|@0bsd
mit-0               @mit no attribution|(?:<under>|<tag>) @mit 0
cc0-1.0             @cc0<v1 0>
cc0-1.0             @creativecommons org publicdomain zero 1 0
cc-pdm-1.0          @creativecommons org publicdomain mark 1 0|public @domain mark
odbl-1.0            (?:open @database <license>(?: odbl)?|@odbl)<v1 0>
odc-by-1.0          open data @commons attribution <license>|@odc by
pddl-1.0            public @domain dedication (?:and )?<license>|@pddl 1 0
cdla-permissive-2.0 (?:community data <license> agreement|cdla) @permissive<v2 0>
cdla-permissive-1.0 (?:community data <license> agreement|cdla) @permissive<v1 0>
cdla-sharing-1.0    (?:community data <license> agreement|cdla) @sharing
ogl-uk-3.0          open @government <license><v3 0>|@ogl uk 3 0
ogl-uk-2.0          open @government <license><v2 0>|@ogl uk 2 0
ogl-canada-2.0      open @government <license> canada
etalab-2.0          (?:licence @ouverte(?: open licence)?|@etalab)<v2 0>
dl-de-by-2.0        @datenlizenz deutschland<gap> namensnennung<gap> 2 0
dl-de-zero-2.0      @datenlizenz deutschland<gap> zero<gap> 2 0
"""

# Unversioned Creative Commons licenses, in English, French, German and Spanish.
_CREATIVE_COMMONS = """
cc-by-nc-nd         <cc> <nc> <nd>|@attribution <nc> <nd>
cc-by-nc-nd         (?:@cc|@creativecommons org licenses|creative @commons) by nc nd
cc-by-nc-nd         (?:creative commons )?@attribution<gap> commerciale<gap> pas de modification
cc-by-nc-nd         (?:creative commons )?@namensnennung<gap> kommerziell<gap> keine bearbeitung(?:en)?
cc-by-nc-nd         (?:creative commons )?(?:atribución|reconocimiento) @nocomercial (?:sinderivadas|sinobraderivada)
cc-by-nc-sa         <cc> <nc> <sa>|@attribution <nc> <sa>
cc-by-nc-sa         (?:@cc|@creativecommons org licenses|creative @commons) by nc sa
cc-by-nc-sa         (?:creative commons )?@attribution<gap> commerciale<gap> partage dans les mêmes conditions
cc-by-nc-sa         (?:creative commons )?@namensnennung<gap> kommerziell<gap> weitergabe unter gleichen bedingungen
cc-by-nc-sa         (?:creative commons )?(?:atribución|reconocimiento) @nocomercial compartirigual
cc-by-nc            <cc> <nc>|@attribution <nc>
cc-by-nc            (?:@cc|@creativecommons org licenses|creative @commons) by nc
cc-by-nc            (?:creative commons )?@attribution pas d[ ’]utilisation commerciale
cc-by-nc            (?:creative commons )?@namensnennung nicht ?kommerziell
cc-by-nc            (?:creative commons )?(?:atribución|reconocimiento) @nocomercial
cc-by-nd            <cc> <nd>|@attribution <nd>
cc-by-nd            (?:@cc|@creativecommons org licenses|creative @commons) by nd
cc-by-nd            (?:creative commons )?@attribution pas de modification
cc-by-nd            (?:creative commons )?@namensnennung keine bearbeitung(?:en)?
cc-by-nd            (?:creative commons )?(?:atribución|reconocimiento) @(?:sinderivadas|sinobraderivada)
cc-by-sa            <cc> <sa>|@attribution <sa>
cc-by-sa            (?:@cc|@creativecommons org licenses|creative @commons) by sa
cc-by-sa            (?:creative commons )?@attribution partage dans les mêmes conditions
cc-by-sa            (?:creative commons )?@namensnennung weitergabe unter gleichen bedingungen
cc-by-sa            (?:creative commons )?(?:atribución|reconocimiento) @compartirigual
cc-by               <cc>
cc-by               (?:@cc|@creativecommons org licenses|creative @commons) by
cc-by               creative @commons (?:namensnennung|atribución|reconocimiento)
"""
_CREATIVE_COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# Unversioned license names.
_NAMES = """
agpl                (?:gnu )?@affero (?:general public <license>|gpl)|@agpl
lgpl                (?:gnu )?@lesser (?:general public <license>|gpl)|@lgpl
lgpl                (?:gnu )?library @general public <license>
gpl                 (?:gnu|<under>) @gpl|@gpl licen[cs]ed?
gpl                 gnu org (?:licenses|copyleft) @gpl
gfdl                (?:gnu )?free @documentation <license>|@gfdl
apache              @apache (?:software <license>|licence|licensed)
mit                 (?:<under>|<tag>) @mit
mit                 @mit (?:licence|licensed|style <license>)
mit                 (?:opensource org|choosealicense com) licenses? @mit
mit                 @expat <license>
x11                 (?:mit )?@x11 <license>
isc                 @isc licen[cs]ed?|(?:<under>|<tag>) @isc
bsd                 @bsd (?:style )?licen[cs]ed?|<under> @bsd
mpl                 @mozilla public <license>
epl                 @eclipse public <license>
cddl                common development and @distribution <license>|<under> @cddl
eupl                european union @public <license>|@eupl
cecill              @cecill
artistic            @artistic <license>|under the same terms as @perl(?: 5)? itself
afl                 @academic free <license>
osl                 open @software <license>
lppl                @latex project public <license>|@lppl
ofl                 (?:sil )?open @font <license>|scripts sil org @ofl
bsl-1.0             @boost software <license>
zlib                @zlib (?:libpng )?<license>|<tag> @zlib
libpng              @libpng <license>
curl                @curl <license>|<tag> @curl
openssl             @openssl <license>|<tag> @openssl
postgresql          @postgresql <license>|<tag> @postgresql
psf                 @python software foundation <license>|@psf <license>
ruby                @ruby <license>|under the same terms as @ruby
vim                 @vim <license>|<tag> @vim
ncsa                (?:university of illinois )?@ncsa open source <license>|<tag> @ncsa
w3c                 @w3c software (?:and document )?(?:notice and )?<license>
unicode             @unicode (?:inc )?<license>
imagemagick         @imagemagick <license>
ftl                 @freetype (?:project )?<license>
ms-pl               microsoft @public <license>|<tag> ms @pl
ms-rl               microsoft @reciprocal <license>
rpl                 @reciprocal public <license>
ipl                 ibm @public <license>
qpl                 q @public <license>
cpal                common public @attribution <license>
nasa                @nasa open source agreement
sleepycat           @sleepycat (?:public )?<license>
wtfpl               @wtfpl
beerware            @beer ware <license>|@beerware
unlicense           (?:the|<tag>) @unlicense|@unlicense org
hippocratic         @hippocratic <license>
polyform-nc         @polyform noncommercial
polyform-shield     @polyform shield
openrail            @openrail|open @rail m
cern-ohl            @cern (?:open hardware <license>|ohl)
odbl                open @database <license>|@odbl
ogl                 open @government <license>
lal                 free @art <license>|licence @art libre
cc0-1.0             @cc0|creative @commons zero
"""

# Rights notices that do not identify a specific license.
_NOTICES = """
cc                  creative @commons <license>|(?:<under>|licence|licencia) creative @commons
public-domain       (?:released|placed|dedicated|is) (?:in|into|to) the public @domain
public-domain       dans le @domaine public|(?:de|en el) @dominio público|@gemeinfrei
proprietary         @proprietary and confidential|confidential and @proprietary
proprietary         @(?:unauthorized|unauthorised) (?:copying|reproduction|distribution)<gap> prohibited
proprietary         no part of this [^ ]+ may be @reproduced
proprietary         end user <license> @agreement
non-commercial      for (?:personal (?:and )?)?(?:non @commercial|@noncommercial) (?:use|purposes) only
all-rights-reserved all rights @reserved
all-rights-reserved tous @droits réservés
all-rights-reserved alle rechte @vorbehalten
all-rights-reserved todos los derechos @reservados
"""


def _parse_signatures(table: str, confidence: float) -> list[Signature]:
    def expand_version(match: re.Match) -> str:
        return f"(?: version| ver| v)? v?{re.sub(' 0$', '(?: 0)?', match[1])}"

    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    table = re.sub(r"<v([^>]+)>", expand_version, table)
    return [
        Signature(*line.split(maxsplit=1), confidence)
        for line in table.strip().splitlines()
    ]


# The three most common license names. Most other detections in these families contain one of them.
PLAIN_NAMES = (
    Signature("mit", "@mit license", 0.7),
    Signature("apache", "@apache license", 0.7),
    Signature("gpl", "@general public license", 0.7),
)

SIGNATURES = (
    *_parse_signatures(_LICENSE_TEXTS, 0.95),
    *_parse_signatures(_VERSIONS, 0.9),
    *(
        Signature(
            f"{label}-{version}",
            f"(?:{pattern}) v?{version.replace('.', ' ')}",
            confidence,
        )
        for label, pattern, confidence in _parse_signatures(_CREATIVE_COMMONS, 0.9)
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    *_parse_signatures(_CREATIVE_COMMONS, 0.7),
    *_parse_signatures(_NAMES, 0.7),
    *PLAIN_NAMES,
    *_parse_signatures(_NOTICES, 0.4),
)
