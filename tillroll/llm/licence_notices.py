"""Templates for common licence names and notices, in the wording recommended by each licence's steward."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A notice and its ``label``. The ``key_phrases`` must match exactly; if there are none, the whole text must."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("Redistribution and use", "are permitted"),
    ),
    Template(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Attribution 4.0",),
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public", "2"),
    ),
    Template(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either"
        " version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public", "3"),
    ),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("public domain",),
    ),
)
