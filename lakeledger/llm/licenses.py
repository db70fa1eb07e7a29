"""License detection with ordered signature rules.

A text is reduced to lower-case words joined by single blanks, and rules are regular expressions over
that. A rule runs only when one of its keywords occurs in the text. Where detections overlap, the one
with the higher priority suppresses those that lie inside it; of equal priority, the longer one does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII letters in lower case; all other ASCII characters but digits separate words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# Short mentions that are always reported: phrase and label.
MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Signature rules: label, priority (0 to 100, also the confidence in per cent), keyword, expression. Every text
# that the expression matches must have a word that begins with the keyword.
# In an expression "V" stands for an optional "version" or "v" and "OR LATER" for an optional "or later" clause.
SIGNATURES = """
agpl-3.0 95 affero gnu affero general public license V3(?: 0)?OR LATER
agpl-1.0 90 affero affero general public license V1(?: 0)?
agpl 80 affero (?:gnu )?affero general public license
agpl 70 agpl agpl(?: ?v?3(?: 0)?)?
lgpl-3.0 95 lesser gnu lesser general public license V3(?: 0)?OR LATER
lgpl-2.1 95 lesser gnu lesser general public license V2 1OR LATER
lgpl-2.0 95 library gnu library general public license V2(?: 0)?OR LATER
lgpl 80 lesser (?:gnu )?lesser general public license
lgpl 80 library gnu library general public license
lgpl 70 lgpl lgpl(?: ?v?[23](?: [01])?)?
gpl-3.0 95 general gnu general public license V3(?: 0)?OR LATER
gpl-2.0 95 general gnu general public license V2(?: 0)?OR LATER
gpl-1.0 95 general gnu general public license V1(?: 0)?OR LATER
gpl-3.0 90 free free software foundation either version 3 of the license
gpl-2.0 90 free free software foundation either version 2 of the license
gpl 85 redistribute redistribute it and or modify it under the terms of the gnu general public license
gpl 80 verbatim everyone is permitted to copy and distribute verbatim copies of this license document
gpl 70 gpl gpl(?: ?v?[123](?: 0)?)
gpl 60 gpl (?:under|licensed|license) (?:the )?gpl
gfdl-1.3 95 documentation gnu free documentation license V1 3OR LATER
gfdl 80 documentation gnu free documentation license
apache-2.0 95 apache apache license V2(?: 0)?
apache-2.0 95 apache www apache org licenses license 2 0
apache-1.1 95 apache apache software license V1 1
apache-1.0 95 apache apache (?:software )?license V1 0
apache 80 apache licensed under the apache license
apache 75 apache apache software license
mit 95 permission permission is hereby granted free of charge to any person obtaining a copy of this software
mit 90 notice the above copyright notice and this permission notice shall be included in all copies
mit 85 mit (?:under|by) the (?:terms of the )?(?:expat )?mit license
mit 80 expat expat license
mit-0 95 attribution mit no attribution
x11 90 x11 x11 license
isc 95 permission permission to use copy modify and or distribute this software for any purpose
isc 85 isc isc license
bsd-4-clause 95 advertising all advertising materials mentioning features or use of this software
bsd-3-clause 95 endorse neither the name of .{1,80} may be used to endorse or promote products
bsd-2-clause 85 redistribution redistribution and use in source and binary forms with or without modification
bsd-4-clause 90 bsd (?:original|old) bsd license
bsd-3-clause 90 bsd (?:3 clause|three clause|new|modified|revised) bsd(?: license)?
bsd-3-clause 90 bsd bsd 3 clause(?: license)?
bsd-2-clause 90 bsd (?:2 clause|two clause|simplified|freebsd) bsd(?: license)?
bsd-2-clause 90 bsd bsd 2 clause(?: license)?
0bsd 90 zero zero clause bsd(?: license)?
0bsd 90 0bsd 0bsd(?: license)?
bsd 70 bsd bsd (?:style )?license
mpl-2.0 95 mozilla mozilla public license V2(?: 0)?
mpl-1.1 95 mozilla mozilla public license V1 1
mpl-1.0 95 mozilla mozilla public license V1 0
mpl-2.0 95 mozilla this source code form is subject to the terms of the mozilla public license
mpl 80 mozilla mozilla public license
mpl 70 mpl mpl ?v?[12](?: [01])?
epl-2.0 95 eclipse eclipse public license V2(?: 0)?
epl-1.0 95 eclipse eclipse public license V1(?: 0)?
epl 80 eclipse eclipse public license
edl-1.0 90 eclipse eclipse distribution license(?: V1(?: 0)?)?
cddl-1.1 95 common common development and distribution license V1 1
cddl-1.0 95 common common development and distribution license V1 0
cddl 80 common common development and distribution license
cpl-1.0 90 common common public license(?: V1(?: 0)?)?
cpal-1.0 90 common common public attribution license(?: V1(?: 0)?)?
ipl-1.0 90 ibm ibm public license(?: V1(?: 0)?)?
eupl-1.2 95 european european union public licence V1 2
eupl-1.1 95 european european union public licence V1 1
eupl 80 european european union public licen[cs]e
eupl 70 eupl eupl(?: ?v?1 [012])?
cecill-2.1 95 cecill cecill(?: free software)? license V2 1
cecill-b 90 cecill cecill b(?: license)?
cecill-c 90 cecill cecill c(?: license)?
cecill 70 cecill cecill
osl-3.0 90 open open software license V3(?: 0)?
osl 80 open open software license
afl-3.0 90 academic academic free license V3(?: 0)?
afl 80 academic academic free license
artistic-2.0 95 artistic artistic license V2(?: 0)?
artistic-1.0 95 artistic artistic license V1(?: 0)?
artistic 80 artistic artistic license
perl 85 perl under the same terms as perl itself
python-2.0 90 python python software foundation license(?: V2)?
python-2.0 80 psf psf license(?: agreement)?
ruby 85 ruby ruby license
php-3.01 90 php php license V3 01
php 80 php php license
zlib 90 zlib zlib(?: libpng)? license
zlib 95 misrepresented the origin of this software must not be misrepresented
libpng 85 libpng libpng license
openssl 90 openssl openssl license
openssl 95 openssl product includes software developed by the openssl project
curl 85 curl curl license
postgresql 90 postgresql postgresql licen[cs]e
vim 85 vim vim license
w3c 90 w3c w3c software (?:notice and )?license
unicode 90 unicode unicode (?:inc )?license agreement
ncsa 90 ncsa (?:university of illinois )?ncsa open source license
ms-pl 90 microsoft microsoft public license
ms-rl 90 microsoft microsoft reciprocal license
bsl-1.0 95 boost boost software license(?: V1 0)?
busl-1.1 95 business business source license(?: V1 1)?
sspl-1.0 95 server server side public license(?: V1)?
elastic-2.0 90 elastic elastic license(?: V?2(?: 0)?)?
commons-clause 90 commons commons clause license condition
wtfpl 90 wtfpl wtfpl
wtfpl 95 fuck do what the fuck you want to public license
beerware 90 beer beer ?ware license
unlicense 95 unencumbered free and unencumbered software released into the public domain
unlicense 85 unlicense the unlicense
public-domain 85 domain (?:dedicated|released|placed) (?:to|into|in) the public domain
public-domain 60 domain (?:in|is) (?:in )?the public domain
cc0-1.0 95 cc0 cc0(?: 1 0)?(?: universal)?
cc0-1.0 90 dedication public domain dedication
cc-pdm 85 mark public domain mark(?: 1 0)?
odbl-1.0 95 odbl odbl(?: 1 0)?
odbl-1.0 95 database open database license(?: V1 0)?
odc-by-1.0 95 commons open data commons attribution license(?: V1 0)?
pddl-1.0 95 domain public domain dedication and license
ogl-uk-3.0 95 government open government licence V3(?: 0)?
ogl-uk 80 government open government licence
ofl-1.1 95 font sil open font license(?: V1 1)?
ofl 80 font open font license
cdla-permissive 90 community community data license agreement permissive
cdla-sharing 90 community community data license agreement sharing
llama 85 llama llama (?:[234] )?community license
openrail 85 open open ?rail(?: m)?(?: license)?
gemma 85 gemma gemma terms of use
proprietary 85 proprietary proprietary and confidential
proprietary 80 reserved all rights reserved
proprietary 80 permission may not be reproduced .{0,60}without (?:the )?(?:prior )?(?:written )?permission
apache-2.0 90 compliance you may not use this file except in compliance with the license
apache-2.0 85 applicable unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-1.1 85 apache this product includes software developed by the apache (?:software foundation|group)
mit 85 merchantability the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
mit 90 opensource opensource org licenses? mit(?: license)?
isc 90 disclaims the software is provided as is and the author disclaims all warranties with regard to this software
isc 90 opensource opensource org licenses? isc
hpnd 80 permission permission to use copy modify and distribute this software and its documentation for any purpose
gpl 80 redistribute this program is free software you can redistribute it and or modify it
gpl 80 received you should have received a copy of the gnu general public license
gpl 80 freedom the licenses for most software (?:and other practical works )?are designed to take away your freedom
gpl-3.0 90 gnu gnu org licenses gpl 3 0
gpl-2.0 90 gnu gnu org licenses (?:old licenses )?gpl 2 0
gpl 75 gnu gnu org (?:licenses gpl|copyleft gpl) html
gpl 75 gnu gnu (?:gpl|public licen[cs]e)
lgpl 85 redistribute redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lgpl 80 library this library is free software you can redistribute it and or modify it
lgpl-3.0 90 gnu gnu org licenses lgpl 3 0
lgpl-2.1 90 gnu gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-2.1 85 lgpl lgpl ?v?2 1
agpl 85 redistribute redistribute it and or modify it under the terms of the gnu affero general public license
agpl-3.0 90 gnu gnu org licenses agpl 3 0
gfdl 85 permission permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl 75 gfdl gfdl
fsfap 90 copying copying and distribution of this file with or without modification are permitted in any medium without royalty
bsd 80 redistributions redistributions of source code must retain the above copyright notice
bsd 80 redistributions redistributions in binary form must reproduce the above copyright notice
bsd 75 provided this software is provided by the (?:copyright holders?|regents|authors?)(?: and contributors)? as is
bsd-3-clause 90 opensource opensource org licenses? bsd 3 clause
bsd-2-clause 90 opensource opensource org licenses? bsd 2 clause
bsd-4-clause 90 bsd bsd (?:4|four) clause(?: license)?
bsd-4-clause 90 clause (?:4|four) clause bsd(?: license)?
mpl-2.0 95 mpl if a copy of the mpl was not distributed with this file you can obtain one
mpl-2.0 90 mozilla mozilla org (?:en us )?mpl 2 0
mpl-1.1 90 mozilla mozilla org mpl mpl 1 1
mpl 85 mozilla the contents of this file are subject to the mozilla public license
npl-1.1 90 netscape netscape public license(?: V1 1)?
epl 85 accompanying this program and the accompanying materials are made available under the terms of the eclipse public license
epl-2.0 90 eclipse eclipse org legal epl (?:2 0|v20)
epl-1.0 90 eclipse eclipse org legal epl v10
cddl 85 contents the contents of this file are subject to the terms of the common development and distribution license
cddl 70 cddl cddl(?: ?v?1 [01])?
zlib 85 altered altered source versions must be plainly marked as such
zlib 80 removed this notice may not be removed or altered from any source distribution
zlib 75 express this software is provided as is without any express or implied warranty
unlicense 90 anyone anyone is free to copy modify publish use compile sell or distribute this software
unlicense 90 unlicense unlicense org
bsl-1.0 90 boost boost org license 1 0 txt
bsl-1.0 90 organization permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
wtfpl 90 fuck you just do what the fuck you want to
ofl-1.1 85 sil scripts sil org ofl
ofl 85 font this font software is licensed under the sil open font license
cc0-1.0 95 creativecommons creativecommons org publicdomain zero 1 0
cc0-1.0 90 waived waived all copyright and related or neighbou?ring rights
cc0-1.0 90 creative creative commons (?:zero|cc0)
cc-pdm 90 creativecommons creativecommons org publicdomain mark 1 0
cc 60 creative creative commons licen[cs]ed?
public-domain 80 dedicate i hereby dedicate this (?:work|code|file|software) to the public domain
public-domain 75 copyright (?:no|without) copyright is claimed
us-government-work 80 government (?:is a )?work of the (?:united states|u s|us) government
osl-3.0 85 licensed licensed under the open software license version 3 0
ecl-2.0 90 educational educational community license(?: V2(?: 0)?)?
lppl-1.3c 90 latex latex project public license V1 3c?
lppl 80 latex latex project public license
lppl 70 lppl lppl
apsl-2.0 90 apple apple public source license(?: V2(?: 0)?)?
nasa-1.3 90 nasa nasa open source agreement(?: V1 3)?
rpl-1.5 90 reciprocal reciprocal public license(?: V?1 5)?
qpl-1.0 90 q q public license(?: V1 0)?
sleepycat 90 sleepycat sleepycat (?:public )?license
intel 85 intel intel open source license
lpl-1.02 85 lucent lucent public license(?: V1 02)?
motosoto 85 motosoto motosoto open source license
naumen 85 naumen naumen public license
ngpl 85 nethack nethack general public license
nokia 85 nokia nokia open source license
oclc-2.0 85 oclc oclc research public license(?: V?2 0)?
spl-1.0 85 sun sun public license(?: V1 0)?
sissl 85 sun sun industry standards source license
watcom-1.0 85 sybase sybase open watcom public license
vsl-1.0 85 vovida vovida software license
wxwindows 85 wxwindows wxwindows library licen[cs]e
xnet 85 x x net license
zpl-2.1 90 zope zope public license(?: V2 1)?
fair 80 fair fair license
miros 85 miros miros licen[cs]e
mulanpsl-2.0 90 mulan mulan (?:psl|permissive software license) ?V2
mulanpsl 80 mulan mulan permissive software license
rpsl-1.0 85 realnetworks realnetworks public source license
rscpl 85 ricoh ricoh source code public license
simpl-2.0 85 simple simple public license(?: V?2 0)?
upl-1.0 90 universal universal permissive license(?: V1 0)?
cern-ohl 85 cern cern open hardware licen[cs]e
tapr-ohl-1.0 85 tapr tapr open hardware license
solderpad 85 solderpad solderpad hardware license
blueoak-1.0.0 90 blue blue oak model license
parity-7.0.0 85 parity parity public license
polyform-noncommercial 90 polyform polyform non ?commercial license
polyform-small-business 90 polyform polyform small business license
prosperity-3.0.0 85 prosperity prosperity public license
anti-996 85 anti anti 996 license
hippocratic 85 hippocratic hippocratic license
json 90 json json license
json 95 evil the software shall be used for good not evil
imagemagick 85 imagemagick imagemagick license
info-zip 85 info info zip license
libtiff 85 libtiff libtiff license
ftl 85 freetype (?:the )?freetype (?:project )?license
bitstream-vera 85 bitstream bitstream vera (?:fonts? )?(?:copyright|license)
ijg 85 independent this software is based in part on the work of the independent jpeg group
tcl 85 tcl tcl(?: tk)? license
sgi-b-2.0 85 sgi sgi free software license b
oldap-2.8 90 openldap openldap public license(?: V2 8)?
eiffel-2.0 85 eiffel eiffel forum license(?: V2)?
entessa 85 entessa entessa public license
frameworx-1.0 85 frameworx frameworx open license
condor-1.1 85 condor condor public license
etalab-2.0 85 etalab (?:licence ouverte )?etalab(?: 2 0)? (?:open )?licen[cs]e
etalab-2.0 85 licence licence ouverte(?: V2 0)?
dl-de-by-2.0 90 datenlizenz datenlizenz deutschland namensnennung(?: V?2 0)?
dl-de-zero-2.0 90 datenlizenz datenlizenz deutschland zero(?: V?2 0)?
nlod-2.0 85 norwegian norwegian licen[cs]e for open government data
ogl-canada-2.0 90 canada open government licen[cs]e canada
dsl 80 design design science license
lal-1.3 85 art free art license(?: V?1 3)?
lal-1.3 85 art licence art libre
python-2.0 90 psf psf is making python available to licensee
oracle-bcl 85 oracle oracle binary code license agreement
microsoft-eula 85 microsoft microsoft software license terms
nvidia-eula 85 nvidia nvidia software license agreement
eula 70 end end user licen[cs]e agreement
unsplash 85 unsplash unsplash license
pexels 85 pexels pexels license
pixabay 85 pixabay pixabay (?:content )?license
openrail 85 big (?:bigscience|bigcode) (?:open ?)?rail(?: m)? license
openrail 85 creativeml creativeml open ?rail m
qwen 85 qwen (?:tongyi )?qwen (?:research )?license(?: agreement)?
deepseek 85 deepseek deepseek (?:model )?license(?: agreement)?
mistral-research 85 mistral mistral (?:ai )?research license
shareware 70 shareware this (?:program|software) is shareware
freeware 70 freeware this (?:program|software) is freeware
proprietary 85 unauthorized unauthorized (?:copying|reproduction|distribution|use) of this (?:file|software|document|material|work)
proprietary 80 trade contains (?:confidential information and )?trade secrets
proprietary 80 prohibited (?:reproduction|redistribution|copying) (?:in whole or in part )?(?:without (?:written )?permission )?is (?:strictly )?prohibited
proprietary 75 rewritten may not be published broadcast rewritten or redistributed
"""
# Names that stand for a license only in a statement such as "licensed under X", "license: X" or "X licensed":
# label, keyword, expression.
NAMES = """
apache-2.0 apache apache(?: licen[cs]e| software license)? V2(?: 0)?
apache apache apache
mit mit mit
mit expat expat
isc isc isc
bsd-3-clause bsd bsd 3(?: clause)?
bsd-3-clause clause (?:3|three) clause bsd
bsd-2-clause bsd bsd 2(?: clause)?
bsd-2-clause clause (?:2|two) clause bsd
bsd bsd bsd
gpl-3.0 gpl (?:gnu )?gpl ?V3(?: 0)?
gpl-2.0 gpl (?:gnu )?gpl ?V2(?: 0)?
gpl gpl (?:gnu )?gpl
gpl gplv gplv[23]
lgpl lgpl (?:gnu )?lgpl
agpl agpl (?:gnu )?agpl
mpl-2.0 mpl mpl ?V2(?: 0)?
mpl mpl mpl
epl-2.0 epl epl ?V2(?: 0)?
epl epl epl
cddl cddl cddl
eupl eupl eupl
cc0-1.0 cc0 cc0
cc creative (?:a )?creative commons
zlib zlib zlib
unlicense unlicense unlicense
wtfpl wtfpl wtfpl
bsl-1.0 boost boost
artistic-2.0 artistic artistic 2(?: 0)?
artistic artistic artistic
odbl-1.0 odbl odbl
ofl ofl (?:sil )?ofl
osl-3.0 osl osl ?V3(?: 0)?
afl-3.0 afl afl ?V3(?: 0)?
ms-pl ms ms pl
postgresql postgresql postgresql
python-2.0 psf psf
public-domain public public domain
proprietary proprietary proprietary
proprietary commercial commercial
"""
STATED = "(?:(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of the )?|licen[cs]e (?:is )?(?:the )?)"
# Creative Commons elements, long and short form; versions, and all their combinations, follow by rule.
CC_ELEMENTS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: bytes
    find: re.Pattern[bytes]


def _rule(label: str, priority: int, keyword: str, expression: str) -> Rule:
    expression = expression.replace("OR LATER", "(?: or (?:any |at your option any )?later(?: version)?)?")
    expression = re.sub(r"V(?=\??[0-9(])", "(?:version |v ?)?", expression.replace("V?", "V"))
    return Rule(label, priority, keyword.encode(), re.compile(rf"(?<= )(?:{expression})(?= )".encode()))


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, the highest priority first."""
    lines = [line.split(" ", 3) for line in SIGNATURES.strip().splitlines()]
    found = [_rule(label, int(priority), keyword, expression) for label, priority, keyword, expression in lines]
    for label, keyword, name in (line.split(" ", 2) for line in NAMES.strip().splitlines()):
        found.append(_rule(label, 85, keyword, f"{STATED}{name}(?: licen[cs]e)?|{name} licen[cs]ed"))
    for short, long in CC_ELEMENTS.items():
        for version in CC_VERSIONS:
            number, name = version.replace(".", " "), f"cc-{short}-{version}"
            found.append(_rule(name, 95, "cc", f"cc {short.replace('-', ' ')} {number}"))
            found.append(_rule(name, 95, "creative", f"creative commons {long}(?: international| generic)? {number}"))
            found.append(_rule(name, 95, "creativecommons", f"creativecommons org licenses {short.replace('-', ' ')} {number}"))
        found.append(_rule(f"cc-{short}", 80, "creative", f"creative commons {long}"))
        found.append(_rule(f"cc-{short}", 70, "cc", f"cc {short.replace('-', ' ')}"))
    # A tag names its license itself, so one rule per license follows from the labels.
    for label in sorted({r.label for r in found}):
        spelled = re.sub(r"[.-]", " ", label)
        found.append(_rule(label, 100, "spdx", f"spdx license identifier {spelled}(?: only| or later)?"))
    return tuple(sorted(found, key=lambda r: -r.priority))


@cache
def _keywords() -> re.Pattern[bytes]:
    """Any keyword of a rule or mention, at the start of a word."""
    words = {r.keyword for r in rules()} | {p.split()[0].encode() for p in MENTIONS}
    return re.compile(b" (" + b"|".join(sorted(words, reverse=True)) + b")")


@cache
def _mentions() -> tuple[tuple[re.Pattern[bytes], str], ...]:
    return tuple((re.compile(f"(?= ({phrase}) )".encode()), label) for phrase, label in MENTIONS.items())


@dataclass(frozen=True)
class Detection:
    """Where a license is named: first word and the word after the last, counted from 0."""

    label: str
    start: int
    end: int
    score: float
    mention: bool


def detect(text: str | None) -> tuple[int, list[Detection]]:
    """Number of words and all detections of a text: every mention, and the rule hits that are not suppressed."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
    plain = b" " + b" ".join(words) + b" "
    present = set(_keywords().findall(plain))
    if not present:
        return len(words), []
    hits = [(m.start(1), m.end(1), label, 50, True) for find, label in _mentions() for m in find.finditer(plain)]
    hits += [(*hit, False) for hit in _not_contained(_hits(plain, present))]
    found, at, counted = [], -1, 0
    for a, b, label, score, mention in sorted(hits):
        at, counted = at + plain.count(b" ", counted, a), a
        found.append(Detection(label, at, at + plain.count(b" ", a, b) + 1, score / 100, mention))
    return len(words), found


Hit = tuple[int, int, str, int]


def _not_contained(hits: Iterable[Hit]) -> list[Hit]:
    """The hits that lie in no other one of their own or a higher priority; of equal ones the first label stays."""
    kept: list[Hit] = []
    widest: list[tuple[int, int]] = []
    ordered = sorted(hits, key=lambda h: -h[3])
    for _, same in groupby(ordered, key=lambda h: h[3]):
        # In this order whatever contains a hit comes before it.
        line = sorted([(a, -b, "", None) for a, b in widest] + [(h[0], -h[1], h[2], h) for h in same], key=lambda e: e[:3])
        widest, reach = [], -1
        for start, end, _, hit in line:
            if -end > reach:
                reach = -end
                widest.append((start, reach))
                if hit:
                    kept.append(hit)
    return kept


def _hits(plain: bytes, present: set[bytes]) -> Iterator[Hit]:
    for rule in rules():
        if rule.keyword in present or any(k.startswith(rule.keyword) for k in present):
            for m in rule.find.finditer(plain):
                yield m.start(), m.end(), rule.label, rule.priority


DETECTIONS = "n_words long, detections array<struct<label: string, start: long, end: long, score: double, mention: boolean>>"


def scanned(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``detections`` of every row of ``docs``.

    Null and empty texts have no words and no detections; repeated rows get a row each, and columns
    besides ``doc_id`` and ``text`` are ignored. Ends are exclusive, and detections are sorted by place.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [detect(text.as_py()) for text in batch.column(1)]
            spans = [[vars(d) for d in detections] for _, detections in found]
            struct = pa.struct(
                [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("mention", pa.bool_())]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array(spans, pa.list_(struct))],
                ["doc_id", "n_words", "detections"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, {DETECTIONS}")


def summary(found: DataFrame) -> DataFrame:
    """One row per scanned document: places of the mentions, labels and the best score."""
    mentions = F.filter("detections", lambda d: d.mention)
    starts = F.transform(mentions, lambda d: d.start)
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda d: d.label))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(mentions).alias("base_labels"),
        joined(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d.score)), F.lit(0.0)).alias("score"),
    )
