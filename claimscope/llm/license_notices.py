"""License notice templates used to detect a file's license."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice template to match. ``?`` is a wildcard for any single word, such as a version number.

    A match must contain all ``key_phrases``, each of which must appear in ``wording``. If none are given,
    the entire wording is required.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Generic phrases that match wherever they appear in full.
BASE_PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Short notices and distinctive sentences from common licenses, with SPDX-style labels.
STANDARD_NOTICES = (
    Notice(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("affero general public license",),
    ),
    Notice("agpl", "GNU Affero General Public License"),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2 0"),
    ),
    Notice("apache-2.0", "Apache License, Version 2.0"),
    Notice("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms",),
    ),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice(
        "cc-by",
        "Creative Commons Attribution ? ? International License",
        ("creative commons attribution",),
    ),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc0", "CC0 1.0 Universal", ("cc0",)),
    Notice("gpl", "SPDX-License-Identifier: GPL"),
    Notice(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ("general public license version 2",),
    ),
    Notice(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ("general public license version 3",),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("with or without fee",),
    ),
    Notice(
        "lgpl", "GNU Lesser General Public License", ("lesser general public license",)
    ),
    Notice("mit", "MIT License"),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("free of charge", "obtaining a copy"),
    ),
    Notice(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
