"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to search for. Key phrases must match verbatim; if there are none, the full text must."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The shortest commonly used references to three licenses.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)


def _gnu_templates(
    label: str, name: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    """Return templates for the short reference and the standard file header of a GNU license."""
    header = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by the "
        f"Free Software Foundation, either version {version} of the License"
    )
    return LicenseTemplate(label, f"{name}, version {version}"), LicenseTemplate(
        label, header, (name, f"version {version}")
    )


# Names of common public licenses and the opening sentences of their standard notices.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        ("apache", "2.0"),
    ),
    LicenseTemplate("apache-2", "Apache License 2.0"),
    *_gnu_templates("gpl-2", "GNU General Public License", "2"),
    *_gnu_templates("gpl-3", "GNU General Public License", "3"),
    *_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("lgpl-3", "GNU Lesser General Public License", "3"),
    *_gnu_templates("agpl-3", "GNU Affero General Public License", "3"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# SPDX identifiers by label.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "bsd": "BSD",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}

TEMPLATES = (
    *BASE_TEMPLATES,
    *NOTICE_TEMPLATES,
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {identifier}")
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
)
