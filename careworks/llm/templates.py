"""Licence notices and texts that a license scan looks for, by their SPDX names."""

import re
from importlib.resources import files
from typing import NamedTuple

NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "This work has been dedicated to the public domain under CC0 1.0 Universal.",
}


def numbered(name: str, version: str) -> str:
    """``name`` with ``version`` as the first number after it, or right before it."""
    return rf"{name}(?: (?!v?\d)\S+){{0,10}} v?{version}|v?{version} of (?:the )?{name}"


def creative_commons(variant: str) -> str:
    return rf"cc[ -]by{variant}(?: (?:licen[cs]e|version|v|international))* v?4(?:\.0)?"


#: What tells a licence from others with like notices (its name, variant and version), in plain words.
MARKS = {name: re.compile(rf"(?<!\S)(?:{mark})(?!\S)") for name, mark in {
    "MIT": "mit",
    "Apache-2.0": numbered("apache", r"2(?:\.0)?"),
    "GPL-3.0": numbered(r"(?:gnu|the|under) general public licen[cs]e", r"3(?:\.0)?"),
    "LGPL-3.0": numbered(r"(?:gnu )?lesser general public licen[cs]e", r"3(?:\.0)?"),
    "AGPL-3.0": numbered(r"(?:gnu )?affero general public licen[cs]e", r"3(?:\.0)?"),
    "MPL-2.0": numbered(r"mozilla public licen[cs]e", r"2(?:\.0)?"),
    "BSD-3-Clause": r"(?:an?|the|new|revised|modified|3-clause) bsd(?:-style)?(?: 3-clause)? licen[cs]e",
    "CC-BY-4.0": creative_commons(""),
    "CC-BY-SA-4.0": creative_commons("[ -]sa"),
    "CC-BY-NC-4.0": creative_commons("[ -]nc"),
    "CC0-1.0": "cc0",
}.items()}


class Text(NamedTuple):
    """A licence text or file header, and the plain words that tell it from texts much like it."""

    license: str
    text: str
    mark: re.Pattern


APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} for more details. You should
have received a copy of the GNU {} along with this program. If not, see <https://www.gnu.org/licenses/>."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
CC0_HEADER = """To the extent possible under law, the author has waived all copyright and related or neighboring
rights to this work."""
CC_HEADER = "This work is licensed under a Creative Commons {} 4.0 International License."
#: How the legal code of a Creative Commons licence opens.
CC_OPENING = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
conditions of this Creative Commons {} 4.0 International Public License ("Public License"). To the extent this Public
License may be interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of
these terms and conditions, and the Licensor grants You such rights in consideration of benefits the Licensor receives
from making the Licensed Material available under these terms and conditions."""
ADVERTISING_CLAUSE = """All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the University."""
X11_CLAUSE = """Except as contained in this notice, the name of the X Consortium shall not be used in advertising or
otherwise to promote the sale, use or other dealings in this Software without prior written authorization from the X
Consortium."""
JSON_CLAUSE = "The Software shall be used for Good, not Evil."


def license_texts() -> list[Text]:
    """File headers and whole texts, and those of close relatives that would else be taken for them.

    The terms of the AGPL are those of the GPL but for one section, so the
    GPL's text finds it; its date tells which one it is.
    """
    whole = {name: (files("careworks.llm") / "licenses" / f"{name}.txt").read_text("utf-8")
             for name in ("MIT", "Apache-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0")}
    mit, bsd = whole["MIT"], whole["BSD-3-Clause"]
    third, warranty = bsd.index("3. Neither"), bsd.index("THIS SOFTWARE")
    found = [
        ("MIT", mit, "this permission notice shall be included"),
        ("X11", f"{mit} {X11_CLAUSE}", "shall not be used in advertising"),
        ("JSON", mit.replace("THE SOFTWARE IS", f"{JSON_CLAUSE} THE SOFTWARE IS"), "for good not evil"),
        ("BSD-2-Clause", bsd[:third] + bsd[warranty:], "redistributions in binary form"),
        ("BSD-3-Clause", bsd, "endorse or promote products"),
        ("BSD-4-Clause", f"{bsd[:third]} 3. {ADVERTISING_CLAUSE} {bsd[third:]}", "all advertising materials"),
        ("Apache-2.0", whole["Apache-2.0"], "apache license version 2.0"),
        ("GPL-3.0", whole["GPL-3.0"], "29 june 2007"),
        ("AGPL-3.0", whole["GPL-3.0"], "19 november 2007"),
        ("LGPL-3.0", whole["LGPL-3.0"], "29 june 2007"),
        ("MPL-2.0", whole["MPL-2.0"], r"mozilla public license(?: \S+)? 2\.0"),
        ("CC0-1.0", whole["CC0-1.0"], r"cc0(?: 1\.0)?"),
        ("CC0-1.0", CC0_HEADER, "waived all copyright"),
    ]
    for name, variant in (("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
                          ("CC-BY-NC-4.0", "Attribution-NonCommercial")):
        mark = rf"{variant.lower()} 4\.0"
        found += [(name, CC_HEADER.format(variant), mark), (name, CC_OPENING.format(variant), mark)]
    found += [(name, f"SPDX-License-Identifier: {name}{more}", re.escape(f"{name}{more}".lower()))
              for name in NOTICES for more in (("", "-only", "-or-later") if "GPL" in name else ("",))]
    headers = {"Apache-2.0": APACHE_HEADER, "MPL-2.0": MPL_HEADER} | {
        name: GNU_HEADER.format(*[f"{kind}General Public License"] * 3)
        for name, kind in (("GPL-3.0", ""), ("LGPL-3.0", "Lesser "), ("AGPL-3.0", "Affero "))}
    return ([Text(name, text, re.compile(rf"(?<!\S)(?:{mark})(?!\S)")) for name, text, mark in found]
            + [Text(name, text, MARKS[name]) for name, text in headers.items()])
