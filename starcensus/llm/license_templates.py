"""License statement templates, labeled with SPDX identifiers.

There are three kinds: the full published license texts in ``license_texts/``, their standard
file headers, and short notices. Notices omit the leading verb, so that "released" and
"licensed" both match. None of these texts says anything about the license of this library.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    wording: str


# For this template, the licenses are parsed from the SPDX expression that follows the tag.
SPDX_TAG = Template("SPDX", "SPDX-License-Identifier:")

# Separates the terms from the appendix on applying them. Licenses appear with and without it.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT-0 License", "the MIT No Attribution License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
}

_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_GNU_SCOPES = {
    "only": ("", " only"),
    "or-later": (
        " or later",
        " or any later version",
        " or (at your option) any later version",
    ),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard file headers, each as a (grant sentence, remaining boilerplate) pair.
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License.",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is "
    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express '
    "or implied. See the License for the specific language governing permissions and limitations "
    "under the License.",
)
_MOZILLA_HEADER = (
    "subject to the terms of the Mozilla Public License, v. 2.0.",
    "If a copy of the MPL was not distributed with this file, You can obtain one at "
    "http://mozilla.org/MPL/2.0/.",
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {grant}.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
    "the {name} for more details.",
)
_GNU_GRANTS = {
    "only": "{name} version {version} as published by the Free Software Foundation",
    "or-later": "{name} as published by the Free Software Foundation, either version {version} of "
    "the License, or (at your option) any later version",
}


def load_standard_templates() -> tuple[Template, ...]:
    return (
        *_iter_full_text_templates(),
        *_iter_header_templates(),
        *_iter_notice_templates(),
        SPDX_TAG,
    )


def _iter_full_text_templates() -> Iterator[Template]:
    for file in sorted((files("starcensus.llm") / "license_texts").iterdir(), key=str):
        license_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield Template(license_id, text)
        if _END_OF_TERMS in text:
            yield Template(license_id, text.partition(_END_OF_TERMS)[0] + _END_OF_TERMS)


def _iter_header_templates() -> Iterator[Template]:
    headers = {"Apache-2.0": _APACHE_HEADER, "MPL-2.0": _MOZILLA_HEADER}
    for license_id, _, name, version, scope in _iter_gnu_licenses():
        grant = _GNU_GRANTS[scope].format(name=name, version=version)
        headers[license_id] = [
            part.format(name=name, grant=grant) for part in _GNU_HEADER
        ]
        yield Template(license_id, f"under the terms of the {grant}.")
    for license_id, (grant, boilerplate) in headers.items():
        yield Template(license_id, grant)
        yield Template(license_id, f"{grant} {boilerplate}")
        if license_id.startswith("LGPL"):
            yield Template(
                license_id, f"{grant} {boilerplate.replace('program', 'library')}"
            )


def _iter_notice_templates() -> Iterator[Template]:
    titles_by_license = dict(_LICENSE_NAMES)
    for license_id, family, name, version, scope in _iter_gnu_licenses():
        titles = name, f"GNU {family}", family
        suffixes = _GNU_SCOPES[scope]
        titles_by_license[license_id] = [
            f"the {title} v{version}{suffix}" for title in titles for suffix in suffixes
        ]
    for code, name in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            titles = (
                f"CC {code}",
                f"a Creative Commons {name}",
                f"the Creative Commons {name}",
            )
            titles_by_license[f"CC-{code}-{version}"] = [
                f"{title} {version}" for title in titles
            ]
    for license_id, titles in titles_by_license.items():
        yield Template(license_id, f"licensed under {license_id}.")
        for title in titles:
            yield Template(license_id, f"under {title}.")
            yield Template(license_id, f"under the terms of {title}.")
    yield Template("LicenseRef-All-Rights-Reserved", "All rights reserved.")
    yield Template(
        "Unlicense", "free and unencumbered software released into the public domain."
    )


def _iter_gnu_licenses() -> Iterator[tuple[str, str, str, str, str]]:
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version, scope in product(versions, _GNU_SCOPES):
            yield f"{family}-{float(version)}-{scope}", family, name, version, scope
