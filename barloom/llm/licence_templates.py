"""Templates for common licence notices. Braces mark key phrases, which must match exactly."""

import re
from dataclasses import dataclass

from barloom.llm.corpus import NORMALISED_WORD_PATTERN


def _words(text: str) -> list[str]:
    return re.findall(NORMALISED_WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class Template:
    name: str
    label: str
    wording: str

    @property
    def words(self) -> list[str]:
        return _words(self.wording)

    @property
    def key_phrases(self) -> list[range]:
        """The word index range of each key phrase. A template without braces is a single key phrase."""
        char_spans = [
            match.span() for match in re.finditer(r"\{.*?\}", self.wording)
        ] or [(0, len(self.wording))]
        return [
            range(len(_words(self.wording[:start])), len(_words(self.wording[:end])))
            for start, end in char_spans
        ]


# Short phrases that explicitly name a licence.
MENTIONS = (
    Template("mit-mention", "mit", "under the MIT License"),
    Template("apache-2-mention", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-mention", "cc-by-nc", "CC BY-NC"),
)

# The names of other licences, and the opening words of the standard grants and notices.
NOTICES = (
    Template("gpl-2-name", "gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3-name", "gpl-3", "GNU General Public License, version 3"),
    Template("lgpl-name", "lgpl", "GNU Lesser General Public License"),
    Template("agpl-name", "agpl", "GNU Affero General Public License"),
    Template("gfdl-name", "gfdl", "GNU Free Documentation License"),
    Template("mpl-2-name", "mpl-2", "Mozilla Public License, Version 2"),
    Template("cc-by-name", "cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-mention", "cc-by", "CC BY 4.0"),
    Template("cc-by-sa-mention", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd-mention", "cc-by-nd", "CC BY-ND"),
    Template("cc0-mention", "cc0", "CC0 1.0"),
    Template("reserved-notice", "all-rights-reserved", "All rights reserved"),
    Template(
        "mit-grant",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Template(
        "bsd-grant",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "mpl-2-notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    *(
        Template(
            f"gpl-{version}-notice",
            f"gpl-{version}",
            "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as "
            f"published by the Free Software Foundation, either {{version {version}}} of the License",
        )
        for version in (2, 3)
    ),
)

# Maps SPDX identifiers to licence labels.
_SPDX = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "BSD": "bsd",
    "ISC": "isc",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "MPL-2.0": "mpl-2",
}
TAGS = tuple(
    Template(f"{label}-tag", label, f"SPDX-License-Identifier: {tag}")
    for tag, label in _SPDX.items()
)

TEMPLATES = (*MENTIONS, *NOTICES, *TAGS)
