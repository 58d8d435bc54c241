"""Built-in licence texts, keyed by SPDX identifier.

The wording comes from the public licences and their standard notices.
Full texts not defined here are stored in the ``texts`` directory, one file per identifier.
"""

from collections.abc import Iterator
from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """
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

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""
# The GNU licences: short name, full name and version.
_GNU_LICENCES = (
    ("GPL", "GNU General Public License", 2),
    ("GPL", "GNU General Public License", 3),
    ("LGPL", "GNU Lesser General Public License", 3),
    ("AGPL", "GNU Affero General Public License", 3),
)
# The Creative Commons licences, and the terms that their codes stand for.
_CC_LICENCES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# The parts of a one-sentence notice such as "This work is licensed under the MIT License".
_SUBJECTS = (
    "",
    *(f"This {noun} is" for noun in ("code", "file", "project", "software", "work")),
)
_VERBS = ("available under", "distributed under", "licensed under", "released under")
_ARTICLES = ("", "a", "the", "the terms of the")

# Copies often omit an appendix or closing line and end at one of these markers instead.
_END_OF_TERMS_MARKERS = (
    "END OF TERMS AND CONDITIONS",
    "accepting any such warranty or additional liability.",
    "OTHER DEALINGS IN THE SOFTWARE.",
)
_OPTIONAL_TITLE = "zlib License"


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` pairs, where a full match on the text identifies the licence."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for licence, (text, *titles) in _build_full_texts().items():
        yield from ((licence, f"{title}\n{text}") for title in ("", *titles))
    yield "MIT", _first_paragraph(_MIT)
    for licence, header in _build_headers().items():
        yield from ((licence, header), (licence, _first_paragraph(header)))
    for licence, names in _build_licence_names().items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        prefixes = (
            f"{s} {verb} {a}" for s in _SUBJECTS for verb in _VERBS for a in _ARTICLES
        )
        for prefix in ("License:", *prefixes):
            yield from ((licence, f"{prefix} {name}") for name in (licence, *names))
    yield from _read_packaged_texts()


def _read_packaged_texts() -> Iterator[tuple[str, str]]:
    """Yield each licence in the ``texts`` directory, with and without its optional sections."""
    for file in sorted(
        (files(__package__) / "texts").iterdir(), key=lambda file: file.name
    ):
        text = file.read_text(encoding="utf-8")
        truncated_texts = [
            "".join(text.partition(marker)[:2]) for marker in _END_OF_TERMS_MARKERS
        ]
        for variant in dict.fromkeys(
            [text, text.removeprefix(_OPTIONAL_TITLE), *truncated_texts]
        ):
            yield file.name.removesuffix(".txt"), variant


def _first_paragraph(text: str) -> str:
    return text.split("\n\n")[0]


def _build_full_texts() -> dict[str, tuple[str, ...]]:
    """Map each licence identifier to its full text, followed by its common titles."""
    return {
        "MIT": (_MIT, "MIT License", "The MIT License", "The MIT License (MIT)"),
        "ISC": (_ISC.format(condition=_ISC_CONDITION), "ISC License"),
        "0BSD": (_ISC.format(condition=""), "BSD Zero Clause License"),
        "BSD-2-Clause": (_BSD.format(third_clause=""), "BSD 2-Clause License"),
        "BSD-3-Clause": (
            _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
            "BSD 3-Clause License",
        ),
    }


def _build_headers() -> dict[str, str]:
    return {"Apache-2.0": _APACHE_HEADER, "MPL-2.0": _MPL_HEADER} | {
        f"{short_name}-{version}.0-or-later": _GNU_HEADER.format(
            name=name, version=version
        )
        for short_name, name, version in _GNU_LICENCES
    }


def _build_licence_names() -> dict[str, tuple[str, ...]]:
    names = {
        "MIT": ("MIT License",),
        "ISC": ("ISC License",),
        "0BSD": ("BSD Zero Clause License",),
        "BSD-2-Clause": ("BSD 2-Clause License",),
        "BSD-3-Clause": ("BSD 3-Clause License",),
        "Apache-2.0": (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 License",
        ),
        "MPL-2.0": (
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
        ),
        "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    }
    for short_name, name, version in _GNU_LICENCES:
        aliases = (
            f"{name}, version {version}",
            f"{name} v{version}.0",
            f"{short_name}v{version}",
        )
        names[f"{short_name}-{version}.0-only"] = (
            *aliases,
            f"{short_name}-{version}.0",
        )
        names[f"{short_name}-{version}.0-or-later"] = tuple(
            f"{alias} or later" for alias in aliases
        )
    for code in _CC_LICENCES:
        title = (
            f"Creative Commons {'-'.join(_CC_TERMS[term] for term in code.split('-'))}"
        )
        names[f"CC-{code}-3.0"] = (f"{title} 3.0 Unported License",)
        names[f"CC-{code}-4.0"] = (f"{title} 4.0 International License",)
    return names
