"""Licence signatures: what the scanner looks for, as ordered rules.

``LICENSES`` lists, for each licence, a label, a keyword that every mention of it
contains (in lower case, any white space as one blank), and a pattern for its name.  ``PHRASES`` lists telling
sentences of licence texts and file headers.  ``signature_rules`` turns both into
rules; a higher level wins over a lower one where detections cover each other.
"""

from __future__ import annotations

from typing import NamedTuple

TAG, TEXT, GRANT, NAME, MENTION = 5, 4, 3, 2, 1

# Label; keyword; pattern of the name (case does not matter; a blank stands for any white space).
LICENSES = r"""
0bsd; bsd; (?:0BSD|Zero[- ]Clause BSD)
afl-3.0; academic; Academic Free Licen[sc]e(?:,? v(?:ersion |\.? ?)?3(?:\.0)?)?
agpl-3.0; affero; (?:GNU )?Affero General Public Licen[sc]e(?:,?(?: version| v\.?) ?3(?:\.0)?)?
agpl-3.0; agpl; AGPL(?:[- ]?v?3(?:\.0)?)?
apache-1.0; apache; Apache(?: Software)? Licen[sc]e,?(?: version| v\.?)? ?1\.0
apache-1.1; apache; Apache(?: Software)? Licen[sc]e,?(?: version| v\.?)? ?1\.1
apache-2.0; apache; Apache(?: Software)? Licen[sc]e,?(?: version| v\.?)? ?2(?:\.0)?
apache-2.0; apache; Apache[- ]2(?:\.0)?
apsl-2.0; apple; Apple Public Source Licen[sc]e(?: 2\.0)?
artistic-1.0; artistic; Artistic Licen[sc]e(?: 1\.0)?
artistic-2.0; artistic; Artistic Licen[sc]e,?(?: version)? 2\.0
bsd-2-clause; bsd; (?:BSD[- ]2[- ]Clause|2[- ]clause BSD|Simplified BSD|FreeBSD Licen[sc]e)
bsd-3-clause; bsd; (?:BSD[- ]3[- ]Clause|3[- ]clause BSD|(?:New|Modified|Revised) BSD)
bsd-4-clause; bsd; (?:BSD[- ]4[- ]Clause|4[- ]clause BSD|Original BSD)
bsd; bsd; BSD(?:[- ]style)? Licen[sc]e
bsl-1.0; boost; Boost Software Licen[sc]e(?:,?(?: version)? 1\.0)?
busl-1.1; business; Business Source Licen[sc]e(?: 1\.1)?
cc-by-4.0; by; CC[- ]BY[- ]4\.0
cc-by-3.0; by; CC[- ]BY[- ]3\.0
cc-by-sa-4.0; by; CC[- ]BY[- ]SA[- ]4\.0
cc-by-sa-3.0; by; CC[- ]BY[- ]SA[- ]3\.0
cc-by-nc-4.0; by; CC[- ]BY[- ]NC[- ]4\.0
cc-by-nc-sa-4.0; by; CC[- ]BY[- ]NC[- ]SA[- ]4\.0
cc-by-nc-nd-4.0; by; CC[- ]BY[- ]NC[- ]ND[- ]4\.0
cc-by-nd-4.0; by; CC[- ]BY[- ]ND[- ]4\.0
cc-by; attribution; Creative Commons Attribution(?: \d\.\d)?(?: International| Unported)?(?: Public)? Licen[sc]e
cc-by-sa; sharealike; Creative Commons Attribution[- ]ShareAlike
cc-by-nc; commercial; Creative Commons Attribution[- ]Non-?Commercial
cc-by-nd; deriv; Creative Commons Attribution[- ]No-?Deriv(?:s|atives)
cc0-1.0; cc0; CC0(?:[- ]1\.0)?
cc0-1.0; zero; Creative Commons Zero
cddl-1.0; distribution; Common Development and Distribution Licen[sc]e(?: 1\.0)?
cecill-2.1; cecill; CeCILL(?:[- ]2\.1)?
cpl-1.0; common; Common Public Licen[sc]e(?: 1\.0)?
ecl-2.0; educational; Educational Community Licen[sc]e
efl-2.0; eiffel; Eiffel Forum Licen[sc]e
epl-1.0; eclipse; Eclipse Public Licen[sc]e(?:,?(?: version| -)? v?\.? ?1\.0)?
epl-2.0; eclipse; Eclipse Public Licen[sc]e,?(?: version| -)? v?\.? ?2\.0
eupl-1.2; european; European Union Public Licen[sc]e(?: v?\.? ?1\.2)?
gfdl-1.3; documentation; GNU Free Documentation Licen[sc]e
gpl-1.0; general; (?:GNU )?General Public Licen[sc]e,?(?: version| v\.?) ?1(?:\.0)?
gpl-2.0; general; (?:GNU )?General Public Licen[sc]e,?(?: version| v\.?) ?2(?:\.0)?
gpl-3.0; general; (?:GNU )?General Public Licen[sc]e,?(?: version| v\.?) ?3(?:\.0)?
gpl-2.0; gpl; GPL[- ]?v?2(?:\.0)?
gpl-3.0; gpl; GPL[- ]?v?3(?:\.0)?
gpl; general; GNU General Public Licen[sc]e
hpnd; historical; Historical Permission Notice and Disclaimer
ijg; jpeg; Independent JPEG Group Licen[sc]e
ipl-1.0; ibm; IBM Public Licen[sc]e
isc; isc; ISC Licen[sc]e
lgpl-2.0; library; (?:GNU )?Library General Public Licen[sc]e(?:,?(?: version| v\.?) ?2(?:\.0)?)?
lgpl-2.1; lesser; (?:GNU )?Lesser General Public Licen[sc]e,?(?: version| v\.?) ?2\.1
lgpl-3.0; lesser; (?:GNU )?Lesser General Public Licen[sc]e,?(?: version| v\.?) ?3(?:\.0)?
lgpl; lgpl; LGPL(?:[- ]?v?[23](?:\.[01])?)?
lppl-1.3c; latex; LaTeX Project Public Licen[sc]e
mit; mit; MIT(?:/Expat)? Licen[sc]e
mit-0; mit-0; MIT-0
mpl-1.1; mozilla; Mozilla Public Licen[sc]e,?(?: version| v\.?)? ?1\.1
mpl-2.0; mozilla; Mozilla Public Licen[sc]e,?(?: version| v\.?)? ?2(?:\.0)?
ms-pl; microsoft; Microsoft Public Licen[sc]e
ms-rl; microsoft; Microsoft Reciprocal Licen[sc]e
mulanpsl-2.0; mulan; Mulan P(?:SL|ermissive Software Licen[sc]e)(?:,? v(?:ersion )?2)?
ncsa; illinois; University of Illinois/NCSA Open Source Licen[sc]e
odbl-1.0; database; Open (?:Data Commons )?(?:Open )?Database Licen[sc]e
ofl-1.1; font; SIL Open Font Licen[sc]e(?:,?(?: version)? 1\.1)?
openssl; openssl; OpenSSL Licen[sc]e
osl-3.0; open; Open Software Licen[sc]e(?:,? v(?:ersion |\.? ?)?3\.0)?
php-3.01; php; PHP Licen[sc]e(?:,?(?: version)? 3\.01)?
postgresql; postgresql; PostgreSQL Licen[sc]e
psf-2.0; python; (?:Python Software Foundation|PSF) Licen[sc]e
qpl-1.0; public; Q Public Licen[sc]e
ruby; ruby; Ruby Licen[sc]e
sspl-1.0; server; Server Side Public Licen[sc]e
unlicense; unlicense; (?:the )?Unlicense
upl-1.0; universal; Universal Permissive Licen[sc]e
vim; vim; Vim Licen[sc]e
w3c; w3c; W3C Software Notice and Licen[sc]e
wtfpl; want; Do What The F\S+ You Want To Public Licen[sc]e
x11; x11; X11 Licen[sc]e
zlib; zlib; (?:zlib|zlib/libpng) Licen[sc]e
zpl-2.1; zope; Zope Public Licen[sc]e
"""

# Label; keyword; pattern of a sentence found in the licence or its usual header.
PHRASES = r"""
mit; hereby granted; Permission is hereby granted, free of charge, to any person obtaining a copy
mit; substantial portions; The above copyright notice and this permission notice shall be included in all copies or substantial portions
isc; with or without fee; Permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee
bsd; redistribution and use; Redistribution and use in source and binary forms, with or without modification, are permitted
bsd-3-clause; endorse or promote; Neither the name of [\s\S]{1,120}? may be used to endorse or promote products
bsd-4-clause; advertising materials; All advertising materials mentioning features or use of this software
apache-2.0; apache.org/licenses; apache\.org/licenses/LICENSE-2\.0
apache-2.0; compliance with the license; you may not use this file except in compliance with the License
gpl; free software; This program is free software[;:,] you can redistribute it and/or modify it
gpl-2.0; version 2; either version 2 of the License, or \(at your option\) any later version
gpl-3.0; version 3; either version 3 of the License, or \(at your option\) any later version
gpl; gnu.org/licenses; gnu\.org/licenses/(?:old-licenses/)?gpl
lgpl; gnu.org/licenses; gnu\.org/licenses/(?:old-licenses/)?lgpl
agpl-3.0; gnu.org/licenses; gnu\.org/licenses/agpl
mpl-2.0; source code form; This Source Code Form is subject to the terms of the Mozilla Public License
mpl-2.0; mozilla.org; mozilla\.org/(?:en-US/)?MPL/2\.0
epl-2.0; eclipse.org; eclipse\.org/(?:legal|org/documents)/epl-(?:v20|2\.0)
bsl-1.0; boost.org; boost\.org/LICENSE_1_0\.txt
unlicense; public domain; free and unencumbered software released into the public domain
public-domain; public domain; (?:released|placed|dedicated) (?:in)?to the public domain
zlib; as-is; This software is provided 'as-is', without any express or implied warranty
cc0-1.0; creativecommons; creativecommons\.org/publicdomain/zero/1\.0
cc-by-4.0; creativecommons; creativecommons\.org/licenses/by/4\.0
cc-by-sa-4.0; creativecommons; creativecommons\.org/licenses/by-sa/4\.0
cc-by-nc-4.0; creativecommons; creativecommons\.org/licenses/by-nc/4\.0
cc-by-nd-4.0; creativecommons; creativecommons\.org/licenses/by-nd/4\.0
cc-by-nc-sa-4.0; creativecommons; creativecommons\.org/licenses/by-nc-sa/4\.0
cc-by-nc-nd-4.0; creativecommons; creativecommons\.org/licenses/by-nc-nd/4\.0
proprietary; all rights reserved; All rights reserved\. (?:Unauthori[sz]ed|No part of)
proprietary; confidential; proprietary and confidential
"""


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    level: int


def _entries(table: str) -> list[list[str]]:
    return [line.split("; ", 2) for line in table.strip().splitlines()]


def _regex(text: str) -> str:
    return text.replace(" ?", r"\s*").replace("[- ]", r"[-\s]").replace(" ", r"\s+")


def signature_rules() -> list[Rule]:
    """All rules in order.  For each licence: its SPDX tag, a grant under it, its bare name."""
    rules = [Rule(label, keyword, rf"(?i){_regex(p)}", TEXT) for label, keyword, p in _entries(PHRASES)]
    for label, keyword, name in _entries(LICENSES):
        name = _regex(name)
        rules.append(Rule(label, keyword, rf"(?i)(?:licen[sc]ed|released|distributed|available|published|provided)\s+under\s+"
                          rf"(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?{name}(?![\w-])", GRANT))
        rules.append(Rule(label, keyword, rf"(?i)(?<![\w-]){name}(?![\w-])", NAME))
    for label in dict.fromkeys(label for label, _, _ in _entries(LICENSES)):
        escaped = label.replace(".", r"\.")
        rules.append(Rule(label, "spdx-license-identifier",
                          rf"(?i)SPDX-License-Identifier:\s*{escaped}(?:-only|-or-later)?(?![\w-]|\.\w)", TAG))
    return rules
