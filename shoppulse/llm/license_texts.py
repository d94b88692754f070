"""Texts and notices by which documents state their licence.

``LICENSES`` are the licence texts in ``license_files``, as their authors publish them. ``HEADERS`` are the
paragraphs that authors ask to be put into each file, and ``notices`` makes the usual sentences from the
names of the licences. A phrase in «these marks» tells a licence from its kin, by its kind or version, and
has to stand in a document word for word; everything else may be altered.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

LICENSES = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8").strip()
    for file in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda file: file.name)
}

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the
    «GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of»
    the License, or (at your option) any later version. This program is distributed in the hope that it will be
    useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details."""
_MOZILLA = """This Source Code Form is subject to the terms of the «Mozilla Public License, v. 2.0». If a copy of the
    MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_APACHE = """Licensed under the «Apache License, Version 2.0» (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
    on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
    the specific language governing permissions and limitations under the License."""
_ECLIPSE = """This program and the accompanying materials are made available under the terms of the «Eclipse Public
    License {version}» which"""

#: Kinds and versions of the GNU licences.
_GNU_KINDS = {"GPL": ("", ("1", "2", "3")), "LGPL": ("Lesser ", ("2.1", "3")), "AGPL": ("Affero ", ("3",))}
#: Kinds of the Creative Commons licences, and what a version's name ends in.
_CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
#: Names of the other licences after "under"; those with an article are sentences' usual form.
_NAMES = {
    "MIT": ("the MIT License", "MIT"),
    "ISC": ("the ISC License", "ISC"),
    "0BSD": ("the Zero-Clause BSD License", "0BSD"),
    "BSD": ("the BSD License", "BSD", "a BSD-style license"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "BSD-2-Clause", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "BSD-3-Clause", "the New BSD License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"),
    "MPL-1.1": ("the Mozilla Public License 1.1", "the Mozilla Public License, version 1.1", "MPL 1.1"),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0", "MPL 2.0"),
    "EPL-1.0": ("the Eclipse Public License 1.0", "the Eclipse Public License v1.0", "EPL 1.0"),
    "EPL-2.0": ("the Eclipse Public License 2.0", "the Eclipse Public License v2.0", "the Eclipse Public License v. 2.0", "EPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal License", "CC0"),
    "OFL-1.1": ("the SIL Open Font License, Version 1.1", "OFL 1.1"),
    "BSL-1.0": ("the Boost Software License, Version 1.0", "BSL 1.0"),
    "Zlib": ("the zlib License", "zlib"),
    "Unlicense": ("the Unlicense",),
}


def _names() -> Iterator[tuple[str, str]]:
    for name, forms in _NAMES.items():
        yield from ((name, form) for form in forms)
    for short, (kind, versions) in _GNU_KINDS.items():
        full = f"GNU {kind}General Public License"
        yield from ((short, form) for form in (f"the {full}", f"the GNU {short}", f"the {short}", short))
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            forms = f"the {full}, version {version}", f"the {full} v{version}", f"the {full} {version}", f"the GNU {short} version {version}"
            yield from ((name, form) for form in (*forms, f"the GNU {short} v{version}", f"{short} version {version}", f"{short} {version}", f"{short}v{version}"))
    for short, kind in _CC_KINDS.items():
        for version in _CC_VERSIONS:
            area = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
            name = f"CC {short} {version}"
            yield from ((name, form) for form in (name, f"a Creative Commons {kind} {version} {area} License", f"the Creative Commons {kind} {version} License"))


def notices() -> Iterator[tuple[str, str]]:
    """(licence, sentence) for each usual way to name a licence in a sentence or a tag."""
    for name, form in _names():
        article, _, rest = form.partition(" ")
        start, named = (f"{article} ", rest) if article in ("the", "a") else ("", form)
        yield from ((name, f"{verb} under {start}«{named}»") for verb in ("Licensed", "Released", "Distributed"))
        if not start:
            yield name, f"SPDX-License-Identifier: «{named}»"
    yield "all rights reserved", "«All rights reserved»"


def _headers() -> Iterator[tuple[str, str]]:
    yield "Apache-2.0", _APACHE
    yield "MPL-2.0", _MOZILLA
    yield from ((f"EPL-{version}", _ECLIPSE.format(version=form)) for version in ("1.0", "2.0") for form in (f"v{version}", version))
    for short, (kind, versions) in _GNU_KINDS.items():
        yield from ((f"{short}-{v}" if "." in v else f"{short}-{v}.0", _GNU.format(kind=kind, version=v)) for v in versions)
    yield "AGPL-3.0", "«GNU Affero General Public License Version 3, 19 November 2007»"
    yield "EPL-2.0", "«Eclipse Public License - v 2.0» THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"
    for short, kind in _CC_KINDS.items():
        yield f"CC {short} 4.0", f"agree to be bound by the terms and conditions of this «Creative Commons {kind} 4.0 International Public License»"


HEADERS = tuple(_headers())

#: (name to report, text) of everything that states a licence.
TEMPLATES = (
    *LICENSES.items(),
    *HEADERS,
    *((name if name == "all rights reserved" else f"{name} notice", text) for name, text in notices()),
)
