"""Signature rules for licence notices.

The rules are matched against text with A-Z lower-cased and every run of
other ASCII characters than letters and digits turned into one space, so line
breaks, comment signs and punctuation don't matter ("Apache-2.0" reads
"apache 2 0").  Each line is: label, keyword, regular expression.  A rule is
tried only on texts that contain its keyword.  The groups are in order of
priority: a detection inside one of an equal or earlier group is suppressed.
"""

#: Notices: the sentences by which a text says what it is licensed under.
NOTICES = """
apache-2.0     | apache        | licensed under the apache license version 2( 0)?
apache-1.1     | apache        | (released|licensed) under the apache (software )?license version 1 1
apache-2.0     | apache        | you may not use this file except in compliance with the license .{0,80}apache
gpl-3.0        | general public| licensed under the (terms of the )?gnu general public license version 3( 0)?
gpl-2.0        | general public| licensed under the (terms of the )?gnu general public license version 2( 0)?
gpl-3.0-plus   | general public| gnu general public license as published by the free software foundation (either )?version 3 of the license or at your option any later version
gpl-2.0-plus   | general public| gnu general public license as published by the free software foundation (either )?version 2 of the license or at your option any later version
gpl-2.0-only   | general public| gnu general public license version 2 only
lgpl-2.1-plus  | general public| gnu lesser general public license as published by the free software foundation (either )?version 2 1 of the license or at your option any later version
lgpl-3.0-plus  | general public| gnu lesser general public license as published by the free software foundation (either )?version 3 of the license or at your option any later version
agpl-3.0-plus  | affero        | gnu affero general public license as published by the free software foundation (either )?version 3 of the license or at your option any later version
mit            | permission    | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit            | mit license   | (released|licensed|distributed|available) under the (terms of the )?mit license
x11            | x consortium  | except as contained in this notice the name of the x consortium shall not be used
isc            | permission    | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd           | permission    | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
hpnd           | permission    | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
bsd-2-clause   | redistribution| redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause   | endorse       | neither the names? of .{1,120} may be used to endorse or promote products derived from this software
bsd-4-clause   | advertising   | all advertising materials mentioning features or use of this software must display
mpl-2.0        | mozilla       | this source code form is subject to the terms of the mozilla public license v(ersion)? ?2 0
mpl-1.1        | mozilla       | the contents of this file are subject to the mozilla public license version 1 1
epl-2.0        | eclipse       | made available under the terms of the eclipse public license (v |version )?2 0
epl-1.0        | eclipse       | made available under the terms of the eclipse public license v1 0
cddl-1.0       | common develop| subject to the terms of the common development and distribution license
unlicense      | unencumbered  | this is free and unencumbered software released into the public domain
zlib           | as is         | this software is provided as is without any express or implied warranty in no event will the authors be held liable
wtfpl          | do what the   | do what the fuck you want to public license
bsl-1.0        | boost         | distributed under the boost software license version 1 0
ms-pl          | microsoft     | this license governs use of the accompanying software if you use the software you accept this license
ofl-1.1        | font software | this font software is licensed under the sil open font license version 1 1
cc0-1.0        | waived        | (has|have) waived all copyright and related or neighboring rights
cc0-1.0        | cc0           | (released|dedicated|licensed) (under|to the public domain under) (the )?(creative commons )?cc0
cc-by-nc-nd-4.0| cc by         | licensed under (a )?cc by nc nd 4 0
cc-by-nc-sa-4.0| cc by         | licensed under (a )?cc by nc sa 4 0
cc-by-nc-4.0   | cc by         | licensed under (a )?cc by nc 4 0
cc-by-sa-4.0   | cc by         | licensed under (a )?cc by sa 4 0
cc-by-nd-4.0   | cc by         | licensed under (a )?cc by nd 4 0
cc-by-4.0      | cc by         | licensed under (a )?cc by 4 0
cc-by-nc-nd-4.0| creative      | creative commons attribution non ?commercial no ?deriv(ative)?s? (works )?4 0 international
cc-by-nc-sa-4.0| creative      | creative commons attribution non ?commercial share ?alike 4 0 international
cc-by-nc-4.0   | creative      | creative commons attribution non ?commercial 4 0 international
cc-by-sa-4.0   | creative      | creative commons attribution share ?alike 4 0 international
cc-by-nd-4.0   | creative      | creative commons attribution no ?deriv(ative)?s? 4 0 international
cc-by-4.0      | creative      | creative commons attribution 4 0 international
proprietary    | reserved      | all rights reserved (no part|unauthori[sz]ed|reproduction|do not)
proprietary    | confidential  | (proprietary and confidential|confidential and proprietary)
proprietary    | copying       | unauthori[sz]ed copying of this (file|document|work|text) via any medium is strictly prohibited
odbl-1.0       | open database | made available under the open database license
odc-by-1.0     | open data     | made available under the open data commons attribution license
pddl-1.0       | public domain | made available under the public domain dedication and license
ogl-3.0        | open governm  | contains public sector information licensed under the open government licen[cs]e v3 0
ogl-2.0        | open governm  | contains public sector information licensed under the open government licen[cs]e v2 0
etalab-2.0     | licence ouvert| (sous|under) (la )?licence ouverte (v |version )?2 0
gfdl-1.3       | documentation | under the terms of the gnu free documentation license version 1 3
gfdl-1.2       | documentation | under the terms of the gnu free documentation license version 1 2
gpl-3.0        | gnu gpl       | (veröffentlicht|lizenziert) unter der gnu gpl (v |version )?3
mit            | mit lizenz    | (veröffentlicht|lizenziert) unter der mit lizenz
mit            | licence mit   | (publié|distribué|diffusé)e?s? sous (la )?licence mit
mit            | licencia mit  | (publicad|distribuid|licenciad)[oa]s? bajo (la )?licencia mit
apache-2.0     | apache        | (publié|distribué|diffusé)e?s? sous (la )?licence apache 2 0
apache-2.0     | apache        | (publicad|distribuid|licenciad)[oa]s? bajo (la )?licencia apache 2 0
"""

#: Identifiers: short forms used in file headers and package metadata.
IDENTIFIERS = """
apache-2.0     | spdx          | spdx license identifier apache 2 0
apache-1.1     | spdx          | spdx license identifier apache 1 1
mit            | spdx          | spdx license identifier mit
mit-0          | spdx          | spdx license identifier mit 0
isc            | spdx          | spdx license identifier isc
0bsd           | spdx          | spdx license identifier 0bsd
bsd-2-clause   | spdx          | spdx license identifier bsd 2 clause
bsd-3-clause   | spdx          | spdx license identifier bsd 3 clause
bsd-4-clause   | spdx          | spdx license identifier bsd 4 clause
gpl-1.0-plus   | spdx          | spdx license identifier gpl 1 0 or later
gpl-2.0-only   | spdx          | spdx license identifier gpl 2 0( only)?
gpl-2.0-plus   | spdx          | spdx license identifier gpl 2 0 or later
gpl-3.0-only   | spdx          | spdx license identifier gpl 3 0( only)?
gpl-3.0-plus   | spdx          | spdx license identifier gpl 3 0 or later
lgpl-2.0-plus  | spdx          | spdx license identifier lgpl 2 0 or later
lgpl-2.1-only  | spdx          | spdx license identifier lgpl 2 1( only)?
lgpl-2.1-plus  | spdx          | spdx license identifier lgpl 2 1 or later
lgpl-3.0-only  | spdx          | spdx license identifier lgpl 3 0( only)?
lgpl-3.0-plus  | spdx          | spdx license identifier lgpl 3 0 or later
agpl-3.0-only  | spdx          | spdx license identifier agpl 3 0( only)?
agpl-3.0-plus  | spdx          | spdx license identifier agpl 3 0 or later
mpl-1.1        | spdx          | spdx license identifier mpl 1 1
mpl-2.0        | spdx          | spdx license identifier mpl 2 0
epl-1.0        | spdx          | spdx license identifier epl 1 0
epl-2.0        | spdx          | spdx license identifier epl 2 0
eupl-1.2       | spdx          | spdx license identifier eupl 1 2
cddl-1.0       | spdx          | spdx license identifier cddl 1 0
cddl-1.1       | spdx          | spdx license identifier cddl 1 1
unlicense      | spdx          | spdx license identifier unlicense
zlib           | spdx          | spdx license identifier zlib
bsl-1.0        | spdx          | spdx license identifier bsl 1 0
busl-1.1       | spdx          | spdx license identifier busl 1 1
artistic-2.0   | spdx          | spdx license identifier artistic 2 0
postgresql     | spdx          | spdx license identifier postgresql
python-2.0     | spdx          | spdx license identifier python 2 0
ofl-1.1        | spdx          | spdx license identifier ofl 1 1
cc0-1.0        | spdx          | spdx license identifier cc0 1 0
cc-by-3.0      | spdx          | spdx license identifier cc by 3 0
cc-by-4.0      | spdx          | spdx license identifier cc by 4 0
cc-by-sa-3.0   | spdx          | spdx license identifier cc by sa 3 0
cc-by-sa-4.0   | spdx          | spdx license identifier cc by sa 4 0
cc-by-nc-4.0   | spdx          | spdx license identifier cc by nc 4 0
cc-by-nc-sa-4.0| spdx          | spdx license identifier cc by nc sa 4 0
cc-by-nc-nd-4.0| spdx          | spdx license identifier cc by nc nd 4 0
odbl-1.0       | spdx          | spdx license identifier odbl 1 0
wtfpl          | spdx          | spdx license identifier wtfpl
apache-2.0     | apache        | apache org licenses license 2 0
gpl-3.0        | gnu org       | gnu org licenses gpl 3 0
gpl-2.0        | gnu org       | gnu org licenses (old licenses )?gpl 2 0
lgpl-3.0       | gnu org       | gnu org licenses lgpl 3 0
agpl-3.0       | gnu org       | gnu org licenses agpl 3 0
gfdl-1.3       | gnu org       | gnu org licenses fdl 1 3
mit            | opensource org| opensource org licenses? mit
isc            | opensource org| opensource org licenses? isc
bsd-3-clause   | opensource org| opensource org licenses? bsd 3 clause
bsd-2-clause   | opensource org| opensource org licenses? bsd 2 clause
mpl-2.0        | mozilla       | mozilla org mpl 2 0
epl-2.0        | eclipse       | eclipse org legal epl 2 0
cc-by-4.0      | creativecommo | creativecommons org licenses by 4 0
cc-by-3.0      | creativecommo | creativecommons org licenses by 3 0
cc-by-sa-4.0   | creativecommo | creativecommons org licenses by sa 4 0
cc-by-sa-3.0   | creativecommo | creativecommons org licenses by sa 3 0
cc-by-nc-4.0   | creativecommo | creativecommons org licenses by nc 4 0
cc-by-nc-sa-4.0| creativecommo | creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0| creativecommo | creativecommons org licenses by nc nd 4 0
cc-by-nd-4.0   | creativecommo | creativecommons org licenses by nd 4 0
cc0-1.0        | creativecommo | creativecommons org publicdomain zero 1 0
public-domain  | creativecommo | creativecommons org publicdomain mark 1 0
unlicense      | unlicense org | unlicense org
odbl-1.0       | opendatacommo | opendatacommons org licenses odbl
"""

#: Names with a version.
VERSIONED_NAMES = """
apache-2.0     | apache        | apache (software )?licen[cs]e (v |version |v)?2( 0)?
apache-2.0     | apache        | apache 2 0 licen[cs]e
apache-1.1     | apache        | apache (software )?licen[cs]e (v |version |v)?1 1
apache-1.0     | apache        | apache (software )?licen[cs]e (v |version |v)?1 0
gpl-3.0        | general public| gnu general public licen[cs]e (v |version |v)3( 0)?
gpl-2.0        | general public| gnu general public licen[cs]e (v |version |v)2( 0)?
gpl-1.0        | general public| gnu general public licen[cs]e (v |version |v)1( 0)?
gpl-3.0        | gpl           | gpl ?(v |version |v)?3( 0)?
gpl-2.0        | gpl           | gpl ?(v |version |v)?2( 0)?
lgpl-3.0       | general public| gnu lesser general public licen[cs]e (v |version |v)3( 0)?
lgpl-2.1       | general public| gnu lesser general public licen[cs]e (v |version |v)2 1
lgpl-2.0       | general public| gnu library general public licen[cs]e (v |version |v)2( 0)?
lgpl-3.0       | lgpl          | lgpl ?(v |version |v)?3( 0)?
lgpl-2.1       | lgpl          | lgpl ?(v |version |v)?2 1
agpl-3.0       | affero        | gnu affero general public licen[cs]e (v |version |v)3( 0)?
agpl-3.0       | agpl          | agpl ?(v |version |v)?3( 0)?
gfdl-1.3       | documentation | gnu free documentation licen[cs]e (v |version |v)1 3
gfdl-1.2       | documentation | gnu free documentation licen[cs]e (v |version |v)1 2
mpl-2.0        | mozilla       | mozilla public licen[cs]e (v |version |v)?2 0
mpl-1.1        | mozilla       | mozilla public licen[cs]e (v |version |v)?1 1
mpl-1.0        | mozilla       | mozilla public licen[cs]e (v |version |v)?1 0
epl-2.0        | eclipse       | eclipse public licen[cs]e (v |version |v)?2 0
epl-1.0        | eclipse       | eclipse public licen[cs]e (v |version |v)?1 0
eupl-1.2       | european union| european union public licen[cs]e (v |version |v)?1 2
eupl-1.1       | european union| european union public licen[cs]e (v |version |v)?1 1
cpl-1.0        | common public | common public licen[cs]e (v |version |v)?1 0
cddl-1.0       | common develop| common development and distribution licen[cs]e (v |version |v)?1 0
cddl-1.1       | common develop| common development and distribution licen[cs]e (v |version |v)?1 1
bsd-4-clause   | bsd           | (original bsd|bsd 4 clause|4 clause bsd) licen[cs]e
bsd-3-clause   | bsd           | (new bsd|modified bsd|bsd 3 clause|3 clause bsd) licen[cs]e
bsd-2-clause   | bsd           | (simplified bsd|freebsd|bsd 2 clause|2 clause bsd) licen[cs]e
artistic-2.0   | artistic      | artistic licen[cs]e (v |version |v)?2( 0)?
artistic-1.0   | artistic      | artistic licen[cs]e (v |version |v)?1( 0)?
bsl-1.0        | boost         | boost software licen[cs]e (v |version |v)?1 0
busl-1.1       | business sour | business source licen[cs]e (v |version |v)?1 1
sspl-1.0       | server side   | server side public licen[cs]e (v |version |v)?1( 0)?
elastic-2.0    | elastic       | elastic licen[cs]e (v |version |v)?2 0
ofl-1.1        | open font     | (sil )?open font licen[cs]e (v |version |v)?1 1
osl-3.0        | open software | open software licen[cs]e (v |version |v)?3 0
afl-3.0        | academic free | academic free licen[cs]e (v |version |v)?3 0
cc-by-nc-nd-4.0| cc by         | cc by nc nd 4 0
cc-by-nc-nd-3.0| cc by         | cc by nc nd 3 0
cc-by-nc-sa-4.0| cc by         | cc by nc sa 4 0
cc-by-nc-sa-3.0| cc by         | cc by nc sa 3 0
cc-by-nc-4.0   | cc by         | cc by nc 4 0
cc-by-nc-3.0   | cc by         | cc by nc 3 0
cc-by-nd-4.0   | cc by         | cc by nd 4 0
cc-by-nd-3.0   | cc by         | cc by nd 3 0
cc-by-sa-4.0   | cc by         | cc by sa 4 0
cc-by-sa-3.0   | cc by         | cc by sa 3 0
cc-by-sa-2.5   | cc by         | cc by sa 2 5
cc-by-4.0      | cc by         | cc by 4 0
cc-by-3.0      | cc by         | cc by 3 0
cc-by-2.0      | cc by         | cc by 2 0
cc0-1.0        | cc0           | cc0 1 0( universal)?
ogl-3.0        | open governm  | open government licen[cs]e (v |version |v)?3( 0)?
odbl-1.0       | open database | open database licen[cs]e (v |version |v)?1 0
llama-2        | llama 2       | llama 2 community licen[cs]e( agreement)?
llama-3        | llama 3       | llama 3( [0-9])? community licen[cs]e( agreement)?
openrail-m     | openrail      | (creativeml |bigscience )?(open rail|openrail) ?m( licen[cs]e)?
"""

#: Names alone.
NAMES = """
apache         | apache        | apache (software )?licen[cs]e
gpl            | general public| (gnu )?general public licen[cs]e
lgpl           | general public| gnu (lesser|library) general public licen[cs]e
agpl           | affero        | (gnu )?affero general public licen[cs]e
gfdl           | documentation | (gnu )?free documentation licen[cs]e
mit            | mit           | mit licen[cs]e
mit            | expat         | expat licen[cs]e
isc            | isc           | isc licen[cs]e
bsd            | bsd           | bsd( style)? licen[cs]e
mpl            | mozilla       | mozilla public licen[cs]e
epl            | eclipse       | eclipse public licen[cs]e
eupl           | european union| european union public licen[cs]e
cddl           | common develop| common development and distribution licen[cs]e
artistic       | artistic      | artistic licen[cs]e
zlib           | zlib          | zlib( libpng)? licen[cs]e
postgresql     | postgresql    | postgresql licen[cs]e
python         | python        | python (software foundation )?licen[cs]e
php            | php           | php licen[cs]e
ruby           | ruby          | ruby licen[cs]e
openssl        | openssl       | openssl licen[cs]e
vim            | vim           | vim licen[cs]e
ofl            | open font     | open font licen[cs]e
odbl           | open database | open database licen[cs]e
ogl            | open governm  | open government licen[cs]e
cc-by-nc-nd    | cc by         | cc by nc nd
cc-by-nc-sa    | cc by         | cc by nc sa
cc-by-nc       | cc by         | cc by nc
cc-by-nd       | cc by         | cc by nd
cc-by-sa       | cc by         | cc by sa
cc-by          | cc by         | cc by
cc-by          | creative      | creative commons attribution
cc             | creative      | creative commons licen[cs]e
cc0            | cc0           | cc0
public-domain  | public domain | (in|into|to) the public domain
proprietary    | reserved      | all rights reserved
"""

#: Rule groups from the highest priority down, each with the confidence of its detections.
GROUPS = [(NOTICES, 1.0), (IDENTIFIERS, 0.95), (VERSIONED_NAMES, 0.8), (NAMES, 0.6)]

#: Phrases whose every occurrence is counted, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
