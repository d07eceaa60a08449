"""Built-in licence definitions for licence scanning, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted")

# Standard texts and shared templates for short licences.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

# Standard file headers that reference long licences.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""

APACHE_HEADER_END = """http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

ALL_RIGHTS_RESERVED = "All rights reserved."

# Canonical SHA-256 digests of long licences as published. A second entry omits the "how to apply" appendix.
LONG_LICENSE_DIGESTS = (
    (
        "Apache-2.0",
        "permissive",
        "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
    ),
    (
        "Apache-2.0",
        "permissive",
        "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
    ),
    (
        "Artistic-1.0-Perl",
        "copyleft",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "CC0-1.0",
        "public_domain",
        "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572",
    ),
    (
        "GFDL-1.2-only",
        "copyleft",
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    (
        "GFDL-1.3-only",
        "copyleft",
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    (
        "GPL-1.0-only",
        "copyleft",
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
    ),
    (
        "GPL-1.0-only",
        "copyleft",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    ),
    (
        "GPL-2.0-only",
        "copyleft",
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    ),
    (
        "GPL-2.0-only",
        "copyleft",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    (
        "GPL-3.0-only",
        "copyleft",
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    ),
    (
        "GPL-3.0-only",
        "copyleft",
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    ),
    (
        "LGPL-2.0-only",
        "copyleft",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ),
    (
        "LGPL-2.0-only",
        "copyleft",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    (
        "LGPL-2.1-only",
        "copyleft",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-2.1-only",
        "copyleft",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-3.0-only",
        "copyleft",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    (
        "MPL-1.1",
        "copyleft",
        "05473efb1d4b0d464200a7cc735a72d8cee99d3e146f1152d2b9007e1343b8cf",
    ),
    (
        "MPL-2.0",
        "copyleft",
        "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
    ),
)

# SPDX identifier, title and text of the licences short enough to store in full.
_FULL_TEXTS = (
    ("MIT", "MIT License", MIT),
    ("BSD-2-Clause", "BSD 2-Clause License", BSD.format("")),
    ("BSD-3-Clause", "BSD 3-Clause License", BSD.format(BSD_THIRD_CLAUSE)),
    ("ISC", "ISC License", ISC.format(ISC_CONDITION)),
    ("0BSD", "BSD Zero Clause License", ISC.format("")),
)
_GNU_FAMILIES = (
    ("GPL", "General Public License", ("2.0", "3.0")),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
_CREATIVE_COMMONS_FAMILIES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def notice_prefixes() -> list[str]:
    """Return the phrases that can precede a licence name in a one-line notice."""
    subjects = [
        "",
        *(
            f"This {work} is"
            for work in ("work", "project", "software", "file", "article")
        ),
    ]
    verbs = ("licensed", "released", "distributed", "available")
    phrases = product(subjects, verbs, ["under"], ("", "a", "the", "the terms of the"))
    return ["SPDX-License-Identifier:", "License:", *map(" ".join, phrases)]


def license_names() -> Iterator[tuple[str, str, list[str]]]:
    """Yield each licence's identifier, category and the aliases that may appear in a notice."""
    for license_id, title, _ in _FULL_TEXTS:
        yield license_id, "permissive", [license_id, title]
    for license_id, category, name in (
        ("Apache-2.0", "permissive", "Apache License"),
        ("MPL-2.0", "copyleft", "Mozilla Public License"),
    ):
        yield license_id, category, [
            license_id,
            f"{license_id} License",
            f"{name} 2.0",
            f"{name}, Version 2.0",
        ]
    for family, name, versions in _GNU_FAMILIES:
        for version in versions:
            short_version = version.removesuffix(".0")
            suffixes = (
                version,
                f"v{short_version}",
                f"v{version}",
                f"version {short_version}",
                f"version {version}",
            )
            names = [
                f"{title} {suffix}"
                for title in (family, f"GNU {family}", f"GNU {name}")
                for suffix in suffixes
            ]
            yield f"{family}-{version}-only", "copyleft", [
                f"{family}-{version}-only",
                *names,
            ]
            yield f"{family}-{version}-or-later", "copyleft", [
                f"{name} or later" for name in names
            ]
    for (family, name, category), version in product(
        _CREATIVE_COMMONS_FAMILIES, ("3.0", "4.0")
    ):
        short_name = f"CC {family} {version}"
        full_name = f"Creative Commons {name} {version}"
        jurisdiction = "Unported" if version == "3.0" else "International"
        yield f"CC-{family}-{version}", category, [
            short_name,
            f"{short_name} License",
            full_name,
            f"{full_name} {jurisdiction} License",
        ]
    yield "CC0-1.0", "public_domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]
    yield "Unlicense", "public_domain", ["Unlicense"]


def license_texts() -> Iterator[tuple[str, str, list[str]]]:
    """Yield each licence's identifier, category and the full texts or headers that identify it."""
    for license_id, title, text in _FULL_TEXTS:
        titles = ("", title, f"The {title}", f"The {title} ({license_id})")
        yield license_id, "permissive", list(
            map("\n".join, product(titles, ("", ALL_RIGHTS_RESERVED), [text]))
        )
    yield "Apache-2.0", "permissive", [
        APACHE_HEADER,
        f"{APACHE_HEADER}\n{APACHE_HEADER_END}",
    ]
    yield "MPL-2.0", "copyleft", [MOZILLA_HEADER]
    for family, name, versions in _GNU_FAMILIES:
        for version in versions:
            short_version = version.removesuffix(".0")
            headers = [
                GNU_HEADER.format(work=work, name=name, version=short_version)
                for work in ("program", "library")
            ]
            yield f"{family}-{version}-or-later", "copyleft", headers
    yield "LicenseRef-All-Rights-Reserved", "restricted", [ALL_RIGHTS_RESERVED]
