"""Public licence notice templates, used to train the licence classifier and to confirm its predictions.

Brackets mark the identifying words of a template, which a text must match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

NO_LICENCE, UNKNOWN = "none", "unknown"

# Phrases stating that a work is under a named licence.
GRANTS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Published under {}",
    "Available under {}",
    "under the terms of {}",
    "under the terms and conditions of {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "{} licensed",
)

# Shorter grant phrases, which require an unambiguous licence name.
SHORT_GRANTS = ("under {}", "subject to {}", "governed by {}", "covered by {}", "{}.")

# Words that add another licence to a notice.
CONJUNCTIONS = ("and", "or")

# Licence names and aliases by family.
NAMES = {
    "mit": ("the [MIT] License", "the [Expat] License"),
    "apache": ("the [Apache] License, Version 2.0", "the [Apache] Software License"),
    "bsd": ("the [BSD] License", "the 3-Clause [BSD] License", "a [BSD]-style license"),
    "mpl": ("the [Mozilla Public License], v. 2.0", "[MPL]-2.0"),
    "gpl": (
        "the [GNU General Public License], version 3",
        "the GNU [GPL]",
        "[GPL]-2.0",
        "[GPL]v3",
    ),
    "lgpl": (
        "the GNU [Lesser General Public License]",
        "the GNU [Library General Public License]",
        "[LGPL]-2.1",
    ),
    "agpl": ("the GNU [Affero General Public License], version 3", "[AGPL]-3.0"),
    "cc-by": (
        "a [Creative Commons Attribution] 4.0 International License",
        "[CC BY] 4.0",
    ),
    "cc-by-sa": (
        "a [Creative Commons Attribution-ShareAlike] 4.0 International License",
        "[CC BY-SA] 4.0",
    ),
    "cc-by-nd": (
        "a [Creative Commons Attribution-NoDerivatives] 4.0 International License",
        "[CC BY-ND] 4.0",
    ),
    "cc-by-nc": (
        "a [Creative Commons Attribution-NonCommercial] 4.0 International License",
        "a [Creative Commons Attribution-NonCommercial-ShareAlike] 4.0 International License",
        "a [Creative Commons Attribution-NonCommercial-NoDerivatives] 4.0 International License",
        "[CC BY-NC] 4.0",
        "[CC BY-NC-SA] 3.0",
        "[CC BY-NC-ND] 4.0",
        "[CC BY-SA-NC]",
        "[CC BY-ND-NC] 1.0",
    ),
    "public-domain": (
        "[CC0] 1.0 Universal",
        "the [Creative Commons Zero] dedication",
        "the [Unlicense]",
    ),
}

# Ambiguous names, which also have meanings unrelated to licensing.
SHORT_NAMES = {
    "mit": ("[MIT]",),
    "apache": ("[Apache]-2.0",),
    "bsd": ("[BSD]-3-Clause",),
}

# Sentences from the licences and from their standard headers.
CLAUSES = {
    "mit": (
        "[Permission is hereby granted], free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and [this permission notice shall be included] in all copies",
    ),
    "apache": (
        "Unless [required by applicable law] or agreed to in writing, software distributed under the License",
    ),
    "bsd": (
        "[Redistribution and use] in source and binary forms, with or without modification, are permitted",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License]",
    ),
    "gpl": (
        "you can redistribute it and/or modify it under the terms of the [GNU General Public License]",
    ),
    "lgpl": (
        "you can redistribute it and/or modify it under the terms of the GNU [Lesser General Public License]",
    ),
    "agpl": (
        "you can redistribute it and/or modify it under the terms of the GNU [Affero General Public License]",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the [public domain]",
        "Released into the [public domain]",
        "Dedicated to the [public domain]",
        "Placed in the [public domain]",
        "[is in the public domain]",
        "[are in the public domain]",
    ),
    "proprietary": (
        "[All rights reserved]",
        "[No part of this] publication may be reproduced",
        "[Unauthorized copying] of this file is strictly prohibited",
    ),
}

# Maps a line of each full licence text to its family and the other families or templates that it only mentions.
LEGAL_TEXTS = {
    "[Redistributions of source code must retain] the above copyright notice": (
        "bsd",
        ("[All rights reserved]",),
    ),
    "[Apache] License, Version 2.0, January 2004": ("apache", ()),
    "[GNU General Public License], Version 3, 29 June 2007": ("gpl", ("lgpl", "agpl")),
    "GNU [Lesser General Public License], Version 3, 29 June 2007": ("lgpl", ("gpl",)),
    "GNU [Lesser General Public License], Version 2.1, February 1999": (
        "lgpl",
        ("gpl",),
    ),
    "GNU [Affero General Public License], Version 3, 19 November 2007": (
        "agpl",
        ("gpl",),
    ),
}

# Regex replacements that normalize spelling variants, applied in order.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "n['’]t\\b|\\bno longer\\b": " not",
    "v(?=[0-9])": " ",
    "(lesser|library) (gnu )?(general public license|gpl)": "lgpl",
    "affero (gnu )?(general public license|gpl)": "agpl",
    "gnu (general )?public license": "gpl",
    "mozilla public license": "mpl",
    "\\bcc ?0\\b": "cc zero",
    "creative commons( license)?": "cc",
    "attribution": "by",
    "non ?commercial": "nc",
    "share ?alike": "sa",
    "no ?deriv\\w*( works)?": "nd",
    "\\b(by|nc|sa|nd)(,| and)+ (?=(nc|sa|nd)\\b)": "$1 ",
    "(?<!cc )\\bby (?=(nc|sa|nd)\\b)": "cc by ",
}

# Stop words that do not affect a match, and words that negate the notice that follows them.
FILLER_WORDS = "a an the either version v gnu clause international unported generic universal".split()
NEGATIONS = "not never neither nor cannot".split()

# Sentence subjects prepended to grants in training examples.
SUBJECTS = ("", "This work is", "Text is", "The code of this project is")

# Licences outside the known families. The first list is used for training; the second is held out for calibration.
OTHER_NAMES = (
    "the Eclipse Public License, Version 2.0",
    "the Artistic License",
    "the Boost Software License",
    "the GNU Free Documentation License",
    "a custom license",
    "Zlib",
)
UNSEEN_NAMES = (
    "the European Union Public Licence",
    "the SIL Open Font License, Version 1.1",
    "ODbL 1.0",
)

# Synthetic hard negatives: sentences that use licence vocabulary but are not notices.
NON_GRANT_MENTIONS = (
    "She lost her driving license in the spring",
    "The court suspended his license for a year",
    "They are licensed to sell wine",
    "The album was released under another name",
    "He studied at MIT and then flew an Apache helicopter",
    "All seats are reserved for the general public",
    "This work is available in the library, free of charge",
    "The new version of the software is distributed by mail",
    "The terms of the treaty protect the rights of any person",
    "Under the terms of the lease, the rent is subject to review in January and June",
    "The island is governed by a council and covered by forest",
    "The code of this project is not published, and no part of the text is finished",
    "This work is not in the public eye",
    "The rights of the tenant are reserved to the court",
)


def expand_grants(names: Sequence[str], grants: Sequence[str] = GRANTS) -> list[str]:
    """Return every combination of grant phrase and licence name."""
    return [grant.format(name) for name in names for grant in grants]


TEMPLATES = {
    family: [
        *expand_grants(NAMES.get(family, ()), (*GRANTS, *SHORT_GRANTS)),
        *expand_grants(SHORT_NAMES.get(family, ())),
        *expand_grants(
            (*NAMES.get(family, ()), *SHORT_NAMES.get(family, ())),
            [f"{word} {{}}" for word in CONJUNCTIONS],
        ),
        *CLAUSES.get(family, ()),
        *(
            line
            for line, (line_family, _) in LEGAL_TEXTS.items()
            if line_family == family
        ),
    ]
    for family in NAMES | CLAUSES
}
