"""Text templates for the grants and names of common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple

#: Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """A text that identifies a licence. Matching ignores case and punctuation."""

    license: str
    category: str
    text: str


def _build_templates(
    license_id: str, category: str, *texts: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(license_id, category, text)
        for text in (f"SPDX-License-Identifier: {license_id}", *texts)
    ]


def _build_gnu_templates(
    name: str, short_name: str, version: str
) -> list[LicenseTemplate]:
    return _build_templates(
        f"{short_name}-{float(version)}",
        "copyleft",
        f"GNU {name}, version {version}",
        f"GNU {name} v{version}",
        f"{short_name}v{version}",
        f"{short_name} v{version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} "
        "of the License, or (at your option) any later version",
    )


def _build_creative_commons_templates(
    code: str, name: str, category: str
) -> list[LicenseTemplate]:
    def build_for_version(version: str) -> list[LicenseTemplate]:
        title = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
        names = f"CC {code} {version}", f"Creative Commons {title} {version}"
        return _build_templates(f"CC-{code}-{version}", category, *names)

    return [
        template
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for template in build_for_version(version)
    ]


#: This phrase also precedes most licence grants, so it only implies a proprietary licence when no grant is nearby.
ALL_RIGHTS_RESERVED = LicenseTemplate(
    "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

TEMPLATES = (
    *_build_templates("CC0-1.0", "public_domain", "CC0 1.0 Universal"),
    *_build_templates(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain",
    ),
    *_build_templates(
        "MIT",
        "permissive",
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    *_build_templates(
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    *_build_templates(
        "BSD-2-Clause", "permissive", "BSD 2-Clause License", _BSD_CONDITIONS
    ),
    *_build_templates(
        "BSD-3-Clause",
        "permissive",
        "BSD 3-Clause License",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ),
    *_build_templates(
        "ISC",
        "permissive",
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    *_build_templates(
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    *_build_gnu_templates("General Public License", "GPL", "1"),
    *_build_gnu_templates("General Public License", "GPL", "2"),
    *_build_gnu_templates("General Public License", "GPL", "3"),
    *_build_gnu_templates("Library General Public License", "LGPL", "2"),
    *_build_gnu_templates("Lesser General Public License", "LGPL", "2.1"),
    *_build_gnu_templates("Lesser General Public License", "LGPL", "3"),
    *_build_gnu_templates("Affero General Public License", "AGPL", "3"),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "no_derivatives"
    ),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
    ALL_RIGHTS_RESERVED,
)
