"""Templates of common license notices, labeled with their SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# Standard notices, plus the most distinctive sentence from each license text.
_NOTICES = {
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "The ASF licenses this file to You under the Apache License, Version 2.0",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("This work is marked with CC0 1.0 Universal",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}

# GNU licenses as (SPDX prefix, full name, versions).
_GNU = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _templates() -> Iterator[LicenseTemplate]:
    for spdx_id, texts in _NOTICES.items():
        yield from (LicenseTemplate(spdx_id, text) for text in texts)
    for family, name, versions in _GNU:
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            yield LicenseTemplate(
                spdx_id, f"licensed under the {name}, version {version}"
            )
            fsf_clause = f"as published by the Free Software Foundation, either version {version}"
            yield LicenseTemplate(
                spdx_id, f"under the terms of the {name} {fsf_clause} of the License"
            )
    for abbreviation, name in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{abbreviation}-{version}"
            yield LicenseTemplate(
                spdx_id, f"Licensed under CC {abbreviation} {version}"
            )
            yield LicenseTemplate(
                spdx_id, f"licensed under a Creative Commons {name} {version}"
            )


TEMPLATES = tuple(_templates())
