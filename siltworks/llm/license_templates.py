"""Templates for standard license notices, labeled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a license notice, with the license category in ``terms``."""

    license: str
    terms: str
    wording: str


_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

# SPDX identifier and license category, followed by common titles and notices.
_LICENSES = (
    (
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        _APACHE,
    ),
    (
        "MIT",
        "permissive",
        "under the MIT License",
        "under the terms of the MIT License",
        _MIT,
    ),
    ("ISC", "permissive", "under the ISC License", _ISC),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause License", _BSD_2),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause License", _BSD_3),
    ("MPL-2.0", "copyleft", "Mozilla Public License, version 2.0", _MOZILLA),
    ("Unlicense", "public_domain", _UNLICENSE),
    ("CC0-1.0", "public_domain", "CC0 1.0"),
)

# Title and versions of each GNU license.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", "2", "3"),
    "LGPL": ("GNU Lesser General Public License", "2.1", "3"),
    "AGPL": ("GNU Affero General Public License", "3"),
}

# Title and category of each Creative Commons license.
_CREATIVE_COMMONS_LICENSES = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}

# Words that distinguish between licenses or negate a statement.
SIGNIFICANT_WORDS = frozenset(
    "not no never neither nor except only later apache mit isc bsd mozilla gnu lesser library affero "
    "nc nd sa noncommercial noderivatives sharealike commercial".split()
)

# Word stems that may indicate a license notice.
LICENSE_KEYWORD_PATTERN = (
    r"licen[sc]|copyright|rights reserved|permi(?:ssion|tted)|redistribut|warrant|software|"
    r"disclaimer|public domain|creative commons|\bcc[ -]by\b|\bcc ?0\b"
)


def _templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved.")
    for spdx_id, terms, *wordings in _LICENSES:
        for wording in (*wordings, f"SPDX-License-Identifier: {spdx_id}"):
            yield LicenseTemplate(spdx_id, terms, wording)
    for abbreviation, (title, *versions) in _GNU_LICENSES.items():
        for version in versions:
            spdx_id = f"{abbreviation}-{float(version)}"
            yield LicenseTemplate(spdx_id, "copyleft", f"{title}, version {version}")
            yield LicenseTemplate(
                spdx_id, "copyleft", f"SPDX-License-Identifier: {spdx_id}"
            )
            yield LicenseTemplate(
                spdx_id, "copyleft", _GNU.format(name=title, version=version)
            )
    for abbreviation, (title, terms) in _CREATIVE_COMMONS_LICENSES.items():
        for version in ("3.0", "4.0"):
            for wording in (
                f"CC {abbreviation} {version}",
                f"Creative Commons {title} {version}",
            ):
                yield LicenseTemplate(f"CC-{abbreviation}-{version}", terms, wording)


TEMPLATES = tuple(_templates())
