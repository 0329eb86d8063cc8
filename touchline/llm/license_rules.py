"""License detection signatures, in descending order of priority.

Each rule is a label and a regex, matched against whole words of normalized text: A to Z are lowercased and every run
of ASCII punctuation and whitespace collapses to one space, so "GPL-2.0+" becomes "gpl 2 0". Literal words outside all
groups and character classes are the rule's keywords; the regex only runs on texts that contain all of them.
"""

import re
from typing import NamedTuple

_VERSION_PREFIX = "(v ?|ver |version )?"
_LICENSE = "licen[sc]e"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"
_CC_URL = "creativecommons org licenses"
_SPDX = "spdx license identifier"
_OSI = "opensource org licenses?"

# SPDX identifiers and license URLs.
_IDENTIFIER_RULES = f"""
0bsd                {_SPDX} 0bsd
agpl-3.0            {_SPDX} agpl 3 0( only| or later)?
apache-2.0          {_SPDX} apache 2 0
artistic-2.0        {_SPDX} artistic 2 0
bsd-2-clause        {_SPDX} bsd 2 clause
bsd-3-clause        {_SPDX} bsd 3 clause
bsd-4-clause        {_SPDX} bsd 4 clause
bsl-1.0             {_SPDX} bsl 1 0
busl-1.1            {_SPDX} busl 1 1
cc-by               {_SPDX} cc by [1-4] [05]
cc-by-sa            {_SPDX} cc by sa [1-4] [05]
cc0                 {_SPDX} cc0 1 0
cddl                {_SPDX} cddl 1 [01]
epl-1.0             {_SPDX} epl 1 0
epl-2.0             {_SPDX} epl 2 0
eupl                {_SPDX} eupl 1 [012]
gfdl                {_SPDX} gfdl 1 [123]( only| or later)?
gpl-2.0             {_SPDX} gpl 2 0( only| or later)?
gpl-3.0             {_SPDX} gpl 3 0( only| or later)?
isc                 {_SPDX} isc
lgpl-2.0            {_SPDX} lgpl 2 0( only| or later)?
lgpl-2.1            {_SPDX} lgpl 2 1( only| or later)?
lgpl-3.0            {_SPDX} lgpl 3 0( only| or later)?
mit                 {_SPDX} mit
mit-0               {_SPDX} mit 0
mpl-2.0             {_SPDX} mpl 2 0
ofl                 {_SPDX} ofl 1 [01]
unlicense           {_SPDX} unlicense
zlib                {_SPDX} zlib
agpl-3.0            gnu org licenses agpl( 3 0)?
apache-1.1          apache org licenses license 1 1
apache-2.0          apache org licenses license 2 0
apache-2.0          {_OSI} apache 2 0
bsd-2-clause        {_OSI} bsd 2 clause
bsd-3-clause        {_OSI} bsd 3 clause
bsl-1.0             boost org license 1 0 txt
cc-by               {_CC_URL} by [1-4] [05]
cc-by-nc            {_CC_URL} by nc [1-4] [05]
cc-by-nc-nd         {_CC_URL} by (nc nd|nd nc) [1-4] [05]
cc-by-nc-sa         {_CC_URL} by nc sa [1-4] [05]
cc-by-nd            {_CC_URL} by nd [1-4] [05]
cc-by-sa            {_CC_URL} by sa [1-4] [05]
cc0                 creativecommons org publicdomain zero 1 0
epl-1.0             eclipse org legal epl v10
epl-2.0             eclipse org legal epl (2 0|v20)
gfdl                gnu org (licenses|copyleft) fdl
gpl-2.0             gnu org licenses( old licenses)? gpl 2 0
gpl-3.0             gnu org licenses gpl 3 0
isc                 {_OSI} isc
lgpl-2.1            gnu org licenses( old licenses)? lgpl 2 1
lgpl-3.0            gnu org licenses lgpl 3 0
mit                 {_OSI} mit( license)?
mpl-2.0             mozilla org( en us)? mpl 2 0
odbl                opendatacommons org licenses odbl
odc-by              opendatacommons org licenses by
ofl                 scripts sil org ofl
ogl-uk              nationalarchives gov uk doc open government licence
pddl                opendatacommons org licenses pddl
public-domain       creativecommons org publicdomain mark 1 0
unlicense           unlicense org
wtfpl               wtfpl net
"""

# Sentences unique to one license's text or standard notice.
_LICENSE_TEXT_RULES = f"""
agpl-3.0            gnu affero general public license as published by the free software foundation( either)? version 3
agpl-3.0            designed to ensure cooperation with the community in the case of network server software
apache-2.0          licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0          terms and conditions for use reproduction and distribution as defined by sections 1 through 9
artistic-1.0        copyright holder maintains some semblance of artistic control over the development of the package
beerware            you can buy me a beer in return
bsd                 redistribution and use in source and binary forms with or without modification are permitted
bsd                 redistributions in binary form must reproduce the above copyright notice
bsd-3-clause        neither the name of( [^ ]+){{1,12}} nor the names of its contributors may be used to endorse
bsd-4-clause        all advertising materials mentioning features or use of this software must display
bsl-1.0             permission is hereby granted free of charge to any person or organization obtaining a copy
cc0                 has waived all copyright and related or neighbou?ring rights
epl                 the accompanying program is provided under the terms of this eclipse public license
fsfap               are permitted in any medium without royalty provided the copyright notice and this notice
gfdl                with no invariant sections no front cover texts and no back cover texts
gpl-2.0             gnu general public license as published by the free software foundation( either)? version 2
gpl-3.0             gnu general public license as published by the free software foundation( either)? version 3
gpl-3.0             gnu general public license is a free copyleft license for software and other kinds of works
hpnd                permission to use copy modify and distribute this software and its documentation for any purpose and
isc                 permission to use copy modify and( or)? distribute this software for any purpose with or without fee
json                the software shall be used for good not evil
lgpl-2.0            gnu library general public license as published by the free software foundation( either)? version 2
lgpl-2.1            gnu lesser general public license as published by the free software foundation( either)? version 2 1
lgpl-3.0            gnu lesser general public license as published by the free software foundation( either)? version 3
mit                 permission is hereby granted free of charge to any person obtaining a copy of this software
mit                 this permission notice shall be included in all copies or substantial portions of the software
mpl-1.1             the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0             this source code form is subject to the terms of the mozilla public license
mpl-2.0             if a copy of the mpl was not distributed with this file
ncsa                to deal with the software without restriction
ofl                 this font software is licensed under the sil open font license
openssl             this product includes software developed by the openssl project
postgresql          for any purpose without fee and without a written agreement is hereby granted
public-domain       the author disclaims copyright to this source code
unlicense           this is free and unencumbered software released into the public domain
x11                 the name of the x consortium shall not be used in advertising
zlib                the origin of this software must not be misrepresented
zlib                altered source versions must be plainly marked as such
"""

# License names that include a version or variant.
_FULL_NAME_RULES = f"""
afl-3.0             academic free {_LICENSE}( afl)? {_VERSION_PREFIX}3( 0)?
agpl-3.0            affero general public {_LICENSE} {_VERSION_PREFIX}3( 0)?
agpl-3.0            agpl {_VERSION_PREFIX}3( 0)?
agpl-3.0            agplv3
apache-1.1          apache( software)? {_LICENSE} {_VERSION_PREFIX}1 1
apache-2.0          apache( software)? {_LICENSE} {_VERSION_PREFIX}2( 0)?
apache-2.0          apache {_VERSION_PREFIX}2( 0)? {_LICENSE}d?
apache-2.0          (under|under the|{_LICENSE}) apache {_VERSION_PREFIX}2 0
artistic-1.0        artistic {_LICENSE} {_VERSION_PREFIX}1 0
artistic-2.0        artistic {_LICENSE} {_VERSION_PREFIX}2( 0)?
0bsd                (zero|0) clause bsd
0bsd                bsd zero clause
bsd-2-clause        (2|two) clause bsd( {_LICENSE})?
bsd-2-clause        bsd (2|two) clause
bsd-2-clause        simplified bsd {_LICENSE}
bsd-2-clause        freebsd {_LICENSE}
bsd-3-clause        (3|three) clause bsd( {_LICENSE})?
bsd-3-clause        bsd (3|three) clause
bsd-3-clause        (new|modified|revised) bsd {_LICENSE}
bsd-4-clause        (4|four) clause bsd( {_LICENSE})?
bsd-4-clause        bsd (4|four) clause
bsd-4-clause        original bsd {_LICENSE}
cc-by               cc by [1-4] [05]
cc-by               creative commons attribution( {_LICENSE})? {_VERSION_PREFIX}[1-4] [05]
cc-by               attribution [1-4] [05] (international|unported|generic)
cc-by-nc            cc by nc
cc-by-nc            creative commons attribution {_NC}
cc-by-nc            attribution {_NC} [1-4] [05]
cc-by-nc            namensnennung nicht ?kommerziell
cc-by-nc            attribution pas d.utilisation commerciale
cc-by-nc-nd         cc by nc nd
cc-by-nc-nd         creative commons attribution {_NC} {_ND}
cc-by-nc-nd         attribution {_NC} {_ND} [1-4] [05]
cc-by-nc-sa         cc by nc sa
cc-by-nc-sa         creative commons attribution {_NC} {_SA}
cc-by-nc-sa         attribution {_NC} {_SA} [1-4] [05]
cc-by-nd            cc by nd
cc-by-nd            creative commons attribution {_ND}
cc-by-nd            attribution {_ND} [1-4] [05]
cc-by-nd            namensnennung keine bearbeitung(en)?
cc-by-nd            attribution pas de modification
cc-by-sa            cc by sa
cc-by-sa            creative commons attribution {_SA}
cc-by-sa            attribution {_SA} [1-4] [05]
cc-by-sa            namensnennung weitergabe unter gleichen bedingungen
cc-by-sa            attribution partage dans les mêmes conditions
cc-by-sa            atribución compartir ?igual
cc0                 cc0 1 0( universal)?( public domain dedication)?
cc0                 creative commons (zero|cc0)
cddl                cddl {_VERSION_PREFIX}1 [01]
cdla-permissive     cdla permissive [12] 0
cdla-sharing        cdla sharing 1 0
ecl-2.0             educational community {_LICENSE} {_VERSION_PREFIX}2 0
elastic-2.0         elastic {_LICENSE} {_VERSION_PREFIX}2( 0)?
epl-1.0             eclipse public {_LICENSE} {_VERSION_PREFIX}1 0
epl-2.0             eclipse public {_LICENSE} {_VERSION_PREFIX}2( 0)?
eupl                eupl {_VERSION_PREFIX}1 [012]
gpl-1.0             gnu general public {_LICENSE} {_VERSION_PREFIX}1( 0)?
gpl-2.0             gnu general public {_LICENSE}( gpl)? {_VERSION_PREFIX}2( 0)?
gpl-2.0             version 2 of the gnu general public {_LICENSE}
gpl-2.0             gpl {_VERSION_PREFIX}2( 0)?
gpl-2.0             gplv2
gpl-3.0             gnu general public {_LICENSE}( gpl)? {_VERSION_PREFIX}3( 0)?
gpl-3.0             version 3 of the gnu general public {_LICENSE}
gpl-3.0             gpl {_VERSION_PREFIX}3( 0)?
gpl-3.0             gplv3
lgpl-2.0            library general public {_LICENSE} {_VERSION_PREFIX}2( 0)?
lgpl-2.1            lesser general public {_LICENSE}( lgpl)? {_VERSION_PREFIX}2 1
lgpl-2.1            lgpl {_VERSION_PREFIX}2 1
lgpl-2.1            lgplv2 1
lgpl-3.0            lesser general public {_LICENSE}( lgpl)? {_VERSION_PREFIX}3( 0)?
lgpl-3.0            lgpl {_VERSION_PREFIX}3( 0)?
lgpl-3.0            lgplv3
mit-0               mit no attribution
mpl-1.1             mozilla public {_LICENSE} {_VERSION_PREFIX}1 1
mpl-2.0             mozilla public {_LICENSE} {_VERSION_PREFIX}2( 0)?
mpl-2.0             mpl {_VERSION_PREFIX}2 0
osl-3.0             open software {_LICENSE}( osl)? {_VERSION_PREFIX}3( 0)?
"""

# Names of licenses and license families.
_NAME_RULES = f"""
afl                 academic free {_LICENSE}
agpl                affero general public {_LICENSE}
agpl                gnu (agpl|affero gpl)
apache              apache (licence|software {_LICENSE})
apsl                apple public source {_LICENSE}
artistic            (perl|under the) artistic {_LICENSE}
blueoak             blue oak model {_LICENSE}
bsd                 bsd( style| like)? {_LICENSE}d?
bsl-1.0             boost software {_LICENSE}
busl-1.1            business source {_LICENSE}
cc-by               creative commons (attribution|namensnennung|atribución|reconocimiento)
cddl                common development and distribution {_LICENSE}
cdla                community data {_LICENSE} agreement
cecill              {_LICENSE} cecill
cecill              cecill( [bc])?( free software)? {_LICENSE}
commons-clause      commons clause {_LICENSE} condition
cpl                 common public {_LICENSE}
dl-de               datenlizenz deutschland
epl                 eclipse public {_LICENSE}
etalab              licence ouverte (etalab|open licence|{_VERSION_PREFIX}2 0)
eupl                european union public {_LICENSE}
free-art            free art {_LICENSE}
free-art            licence art libre
gfdl                gnu (fdl|free documentation {_LICENSE})
gpl                 gnu (gpl|general public licence|public {_LICENSE})
gpl                 licence publique générale gnu
gpl                 licencia pública general( de)? gnu
isc                 isc {_LICENSE}d?
lgpl                (lesser|library) general public {_LICENSE}
lgpl                gnu (lgpl|lesser gpl)
lppl                latex project public {_LICENSE}
mit                 mit (licence|lizenz|{_LICENSE}d|style {_LICENSE})
mit                 expat {_LICENSE}
mit                 (licence|licencia|licença) mit
mpl                 mozilla public {_LICENSE}
ms-pl               microsoft public {_LICENSE}
ms-rl               microsoft reciprocal {_LICENSE}
mulanpsl            mulan (psl|permissive software {_LICENSE})
ncsa                ncsa open source {_LICENSE}
odbl                open database {_LICENSE}
odc-by              open data commons attribution {_LICENSE}
ofl                 open font {_LICENSE}
ogl-canada          open government licence canada
ogl-uk              open government licence
openrail            openrail( m)? {_LICENSE}
openssl             openssl {_LICENSE}
osl                 under the open software {_LICENSE}
pddl                public domain dedication and {_LICENSE}
php                 php {_LICENSE}
polyform            polyform (noncommercial|shield|strict|perimeter|small business)
postgresql          postgresql {_LICENSE}
psf                 python software foundation {_LICENSE}
ruby                under the ruby {_LICENSE}
sspl                server side public {_LICENSE}
unicode             unicode( inc)? {_LICENSE} (agreement|v3)
unlicense           the unlicense
upl                 universal permissive {_LICENSE}
w3c                 w3c (software|document|software and document)( notice and)? {_LICENSE}
wtfpl               wtfpl
x11                 x11 {_LICENSE}
zlib                zlib( libpng)? {_LICENSE}
zpl                 zope public {_LICENSE}
"""

# Rights notices that do not name a specific license.
_NOTICE_RULES = f"""
all-rights-reserved all rights reserved
all-rights-reserved alle rechte vorbehalten
all-rights-reserved tous droits réservés
all-rights-reserved todos los derechos reservados
all-rights-reserved todos os direitos reservados
all-rights-reserved tutti i diritti( sono)? riservati
all-rights-reserved alle rechten voorbehouden
creative-commons    creative commons ({_LICENSE}d?|lizenz)
creative-commons    (licence|licencia|licença) creative commons
creative-commons    some rights reserved
no-ai-training      not be used (for|to) (train|training)( of)?( any)? (ai|artificial intelligence|machine learning)
no-ai-training      text and data mining( rights)? (is|are)( expressly)? (prohibited|reserved)
non-commercial      for( personal)?( and)? {_NC} (use|purposes) only
non-commercial      not for commercial (use|purposes)
proprietary         (proprietary and confidential|confidential and proprietary) (information|material|software) of
proprietary         unauthori[sz]ed (copying|reproduction|distribution)( [^ ]+){{0,8}} is( strictly)? prohibited
proprietary         no part of this [^ ]+ may be (reproduced|copied)
proprietary         end user {_LICENSE} agreement
public-domain       (released|placed|dedicated|put) (in|into|to) the public domain
public-domain       this (work|file|text|image|code|software) is in the public domain
public-domain       no known copyright restrictions
"""

# Phrases that are always counted and labelled, even when another signature's match overlaps them.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Confidence that a matching text actually states the labelled terms, by rule priority.
CONFIDENCE_BY_PRIORITY = {5: 1.0, 4: 0.95, 3: 0.9, 2: 0.75, 1: 0.5}


class Signature(NamedTuple):
    """A detection rule. When matches overlap, the higher ``priority`` wins; on a tie, the containing match wins."""

    label: str
    pattern: str
    priority: int
    is_base: bool = False

    @property
    def keywords(self) -> list[str]:
        """Literal words that every match must contain, longest first."""
        masked_pattern, n_replaced = self.pattern.replace(" ?", "*"), 1
        while n_replaced:
            masked_pattern, n_replaced = re.subn(
                r"\(([^()]*)\)(\?|\{[\d,]+\})?", _group_placeholder, masked_pattern
            )
        words = (
            []
            if "|" in masked_pattern
            else [word for word in masked_pattern.split(" ") if word.isalnum()]
        )
        if not words:
            raise ValueError(f"No word is sure to be in a match of {self.pattern!r}")
        return sorted(set(words), key=lambda word: (-len(word), word))


def _group_placeholder(group: re.Match) -> str:
    """Return a regex group's placeholder, as a separate word if the group holds only space-prefixed whole words."""
    is_space_prefixed = all(
        alternative.startswith(" ") for alternative in group[1].split("|")
    )
    return (
        " *"
        if is_space_prefixed and re.match(r"$|[ )|]|\( ", group.string[group.end() :])
        else "*"
    )


def _parse_signatures(table: str, priority: int) -> list[Signature]:
    return [
        Signature(*line.split(maxsplit=1), priority)
        for line in table.strip().splitlines()
    ]


SIGNATURES = (
    *_parse_signatures(_IDENTIFIER_RULES, 5),
    *_parse_signatures(_LICENSE_TEXT_RULES, 4),
    *_parse_signatures(_FULL_NAME_RULES, 3),
    *(
        Signature(label, phrase, 2, is_base=True)
        for phrase, label in BASE_PHRASES.items()
    ),
    *_parse_signatures(_NAME_RULES, 2),
    *_parse_signatures(_NOTICE_RULES, 1),
)
