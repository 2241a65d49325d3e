"""Templates for detecting common licences by name or by standard notice text."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies a licence. Every key phrase in square brackets must match word for word."""

    label: str
    text: str


# Licence names, matched anywhere in the text.
NAME_TEMPLATES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)

# Licence versions, variants, and the opening words of standard notices.
NOTICE_TEMPLATES = (
    Template(
        "agpl",
        "under the terms of the [GNU Affero General Public License] as published by the Free Software",
    ),
    Template("all-rights-reserved", "Copyright. [All rights reserved]."),
    Template(
        "apache-2.0",
        "Licensed under the [Apache License], Version [2.0]; you may not use this file except in",
    ),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided"
        " that the following conditions are met",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution] 4.0 International License",
    ),
    Template("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    Template(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    Template("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    Template(
        "cc-by-nd",
        "licensed under a [Creative Commons Attribution-NoDerivatives] 4.0 International License",
    ),
    Template("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Template(
        "cc-by-sa",
        "licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    Template("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    Template(
        "gpl-2.0",
        "under the [GNU General Public License] as published by the Foundation, [version 2]",
    ),
    Template("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    Template(
        "gpl-3.0",
        "under the [GNU General Public License] as published by the Foundation, [version 3]",
    ),
    Template("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is"
        " hereby granted",
    ),
    Template(
        "lgpl",
        "under the terms of the [GNU Lesser General Public License] as published by the Free Software",
    ),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
