"""Wordings by which documents state a licence: full texts, file headers and short notices."""

from __future__ import annotations

from importlib.resources import files

# How notices lead up to the name of a licence.
LEADS = [
    *(f"{verb} under" for verb in (
        "licensed", "released", "distributed", "available", "published", "provided", "shared", "covered",
    )),
    "licensed under the", "licensed under a", "licensed under an", "licensed under the terms of the",
    "SPDX-License-Identifier:",
]

NAMES = {
    "Apache-2.0": [
        "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2",
        "Apache Software License, Version 2.0", "Apache Software License 2.0",
    ],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic-2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "BSD-style license"],
    "BSL-1.0": ["Boost Software License", "BSL-1.0"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0", "creativecommons.org/publicdomain/zero/1.0"],
    "CDDL-1.0": ["Common Development and Distribution License", "CDDL"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "EPL-1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "EPL-2.0"],
    "GFDL": ["GNU Free Documentation License", "GFDL"],
    "ISC": ["ISC License", "ISC"],
    "MIT": ["MIT License", "MIT"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"],
    "ODbL-1.0": ["Open Database License", "ODbL"],
    "OFL-1.1": ["SIL Open Font License", "OFL-1.1"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib License", "Zlib"],
}

# Code, name before "General Public License", and versions.
GNU = [
    ("GPL", "", ("1.0", "2.0", "3.0")),
    ("LGPL", "Lesser ", ("2.0", "2.1", "3.0")),
    ("LGPL", "Library ", ("2.0",)),
    ("AGPL", "Affero ", ("3.0",)),
]

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("BSD-3-Clause", "Use of this source code is governed by a {BSD-style license}"),
    ("MIT", "Use of this source code is governed by an {MIT-style license}"),
]


def _gnu_names() -> list[tuple[str, str]]:
    found = []
    for code, kind, versions in GNU:
        title = f"{kind}General Public License"
        found += [(code, f"GNU {title}"), (code, f"GNU {code}"), (code, code)]
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                found += [(f"{code}-{version}", name) for name in (
                    *(f"{full}{mark}{number}" for full in (f"GNU {title}", f"GNU {code}", code)
                      for mark in (" version ", " v", " v. ", " ")),
                    f"{code}v{number}", f"GNU {code}v{number}", f"version {number} of the GNU {title}",
                )]
    return found


def _gnu_headers() -> list[tuple[str, str]]:
    return [
        (f"{code}-{version}", f"""is free software: you can redistribute it and/or modify it under the terms of the
            GNU {kind}General Public License as published by the Free Software Foundation, either
            {{version {version.removesuffix(".0")}}} of the License, or (at your option) any later version.""")
        for code, kind, versions in GNU for version in versions
    ]


def _creative_commons() -> list[tuple[str, str]]:
    """Every kind and version, by code, name and address, and the sentence that opens a full text."""
    found = []
    for code, title in CREATIVE_COMMONS.items():
        notices = [(f"CC-{code}", f"CC {code}"), (f"CC-{code}", f"Creative Commons {title}")]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            own = f"CC-{code}-{version}"
            notices += [(own, name) for name in (
                f"CC {code} {version}", f"Creative Commons {title} {version}", f"{title} {version}",
                f"Creative Commons {title} License {version}",
            )]
            found += [
                (own, f"{{creativecommons.org/licenses/{code}/{version}}}"),
                (own, f"Creative Commons Legal Code {{{title} {version}}}"),
                (own, f"the terms and conditions of this Creative Commons {{{title} {version}}} International Public License"),
            ]
        found += [(name, f"{lead} {{{notice}}}") for name, notice in notices for lead in LEADS]
    return found


def known_wordings() -> list[tuple[str, str]]:
    """Licence names with their wordings; words in braces name the licence and must be there."""
    folder = files("meterline.llm") / "licenses"
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    affero = dict(texts)["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    names = [(name, notice) for name, notices in NAMES.items() for notice in notices] + _gnu_names()
    short = [(name, f"{lead} {{{notice}}}") for name, notice in names for lead in LEADS]
    return [*texts, ("AGPL-3.0", affero), *HEADERS, *_gnu_headers(), *_creative_commons(), *short]
