"""Built-in catalog of license texts by SPDX id, and equivalent spellings for normalization."""

from collections.abc import Iterator

# Spelling variants based on the SPDX matching guidelines, each mapped to a canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisations": "capitalizations",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "maximise": "maximize",
    "merchantibility": "merchantability",
    "modelled": "modeled",
    "modelling": "modeling",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "sub license": "sublicense",
}

# The published text of short licenses and standard headers, without copyright lines.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_BSD = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

{0} Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

{1} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{2}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_ENDORSEMENT = """
{0} Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GPL_HEADER = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""
_MPL_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# License names used in titles and one-line notices, followed by common notice templates.
_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (),
    "CC-BY-NC-SA-4.0": (),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-3.0": (),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-2.0-or-later": (),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "GPL-3.0-or-later": (),
    "ISC": ("ISC License",),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}
_NOTICES = (
    "Distributed under {}",
    "License: {}",
    "Licensed under {}",
    "Released under {}",
    "This project is licensed under {}",
    "This work is licensed under {}",
)


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield "MIT", MIT
    yield "ISC", _ISC.format(condition=_ISC_CONDITION)
    yield "0BSD", _ISC.format(condition="")
    for first, second, third in (("1.", "2.", "3."), ("*", "*", "*")):
        yield "BSD-2-Clause", _BSD.format(first, second, "")
        yield "BSD-3-Clause", _BSD.format(first, second, _BSD_ENDORSEMENT.format(third))


def _name_variants(license_id: str) -> list[str]:
    names = (license_id, *_NAMES[license_id])
    return [article + name for name in names for article in ("", "the ")]


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every known license text, header and notice."""
    for license_id, text in _iter_license_texts():
        for title in ("", *_name_variants(license_id)):
            yield license_id, f"{title}\n\n{text}"
    yield "Apache-2.0", _APACHE_HEADER
    yield "Apache-2.0", _APACHE_HEADER.partition("\n\n")[0]
    yield "GPL-2.0-or-later", _GPL_HEADER.format(kind="General", version=2)
    yield "GPL-3.0-or-later", _GPL_HEADER.format(kind="General", version=3)
    yield "AGPL-3.0-or-later", _GPL_HEADER.format(kind="Affero General", version=3)
    yield "MPL-2.0", _MPL_HEADER
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for license_id in _NAMES:
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in _name_variants(license_id):
            for notice in _NOTICES:
                yield license_id, notice.format(name)
