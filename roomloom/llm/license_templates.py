"""Texts and standard notices of common public licenses, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license's text or notice.

    Attributes:
        license: The license identifier.
        category: The license category, such as permissive or copyleft.
        keys: Required keywords (names, terms and versions) that distinguish it from other licenses.
        text: The text to match, ignoring case and punctuation.
    """

    license: str
    category: str
    keys: str
    text: str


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

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# SPDX identifier, distinguishing keyword and version of each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# The terms of the Creative Commons licenses, and the category of each combination.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}


def _build_gnu_templates() -> list[LicenseTemplate]:
    templates = []
    for spdx_id, variant, version in _GNU_LICENSES:
        name = f"GNU {variant} General Public License"
        keywords = f"{variant} {version}"
        notice = f"licensed under the {name}, version {version}"
        for text in (notice, _GNU.format(name=name, version=version)):
            templates.append(LicenseTemplate(spdx_id, "copyleft", keywords, text))
    return templates


def _build_cc_templates() -> list[LicenseTemplate]:
    templates = []
    for terms, category in _CC_LICENSES.items():
        expanded_terms = " ".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in ("2.0", "3.0", "4.0"):
            for name in (
                f"CC {terms} {version}",
                f"Creative Commons {expanded_terms} {version}",
            ):
                notice = f"Licensed under {name}"
                templates.append(
                    LicenseTemplate(f"CC-{terms}-{version}", category, name, notice)
                )
    return templates


def _with_spdx_tags(templates: list[LicenseTemplate]) -> tuple[LicenseTemplate, ...]:
    categories = {template.license: template.category for template in templates}
    tags = (
        LicenseTemplate(
            spdx_id, category, spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id, category in categories.items()
    )
    return (*templates, *tags)


TEMPLATES = (
    *_with_spdx_tags(
        [
            LicenseTemplate("MIT", "permissive", "", _MIT),
            LicenseTemplate(
                "MIT", "permissive", "MIT", "Released under the MIT License"
            ),
            LicenseTemplate("ISC", "permissive", "", _ISC),
            LicenseTemplate("BSD-2-Clause", "permissive", "", _BSD_2),
            LicenseTemplate("BSD-3-Clause", "permissive", "", _BSD_3),
            LicenseTemplate("Apache-2.0", "permissive", "Apache 2.0", _APACHE),
            LicenseTemplate(
                "Apache-2.0", "permissive", "Apache 2.0", _APACHE.partition(" (")[0]
            ),
            LicenseTemplate("MPL-2.0", "copyleft", "2.0", _MPL),
            *_build_gnu_templates(),
            *_build_cc_templates(),
            LicenseTemplate("CC0-1.0", "public_domain", "CC0", "under CC0 1.0"),
            LicenseTemplate("Unlicense", "public_domain", "", _UNLICENSE),
        ]
    ),
    LicenseTemplate("All-Rights-Reserved", "proprietary", "", "All rights reserved"),
)
