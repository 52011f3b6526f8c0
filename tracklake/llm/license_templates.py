"""Templates for license scanning: license names and the standard notices that their stewards recommend."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. ``min_score`` is the minimum fraction of words a span must match, in order."""

    label: str
    text: str
    min_score: float = 1.0


# Phrases for which a scan reports exact counts.
CORE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Additional license names and tags. These are too short for fuzzy matching.
NAMES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("agpl-3", "GNU Affero General Public License"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2", "Mozilla Public License, version 2"),
)

# The opening words of standard notices, which authors rewrap, fill in and reword.
NOTICES = (
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        0.75,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
        0.7,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        0.7,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.7,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        0.7,
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        0.7,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        0.7,
    ),
)

# The rest of those notices, with one template per paragraph so that each matches independently.
# Other licenses have similar clauses, so the match threshold is higher than for the openings.
PARAGRAPHS = (
    Template(
        "apache-2",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS basis, without warranties or conditions of any kind, either express or implied. See "
        "the License for the specific language governing permissions and limitations under the License.",
        0.8,
    ),
    Template(
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        0.8,
    ),
    Template(
        "bsd",
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by",
        0.8,
    ),
    Template(
        "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        0.8,
    ),
    Template(
        "bsd",
        "This software is provided by the copyright holders and contributors as is and any express or implied "
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
        "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
        "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) "
        "however caused and on any theory of liability, whether in contract, strict liability, or tort (including "
        "negligence or otherwise) arising in any way out of the use of this software, even if advised of the "
        "possibility of such damage.",
        0.8,
    ),
    Template(
        "isc",
        "The software is provided as is and the author disclaims all warranties with regard to this software "
        "including all implied warranties of merchantability and fitness. In no event shall the author be liable for "
        "any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of "
        "use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of "
        "or in connection with the use or performance of this software.",
        0.8,
    ),
    Template(
        "mit",
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        0.8,
    ),
    Template(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        0.8,
    ),
    Template(
        "mit",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited "
        "to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event "
        "shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an "
        "action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or "
        "other dealings in the software.",
        0.8,
    ),
    Template(
        "mpl-2",
        "This Source Code Form is Incompatible With Secondary Licenses, as defined by the Mozilla Public License, v. "
        "2.0.",
        0.8,
    ),
    Template(
        "unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        0.8,
    ),
    Template(
        "unlicense",
        "In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all "
        "copyright interest in the software to the public domain. We make this dedication for the benefit of the "
        "public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt "
        "act of relinquishment in perpetuity of all present and future rights to this software under copyright law.",
        0.8,
    ),
    Template(
        "unlicense",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited "
        "to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event "
        "shall the authors be liable for any claim, damages or other liability, whether in an action of contract, "
        "tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in "
        "the software.",
        0.8,
    ),
)

# License URLs referenced by the notices.
LICENSE_URLS = (
    Template("apache-2", "apache.org/licenses/LICENSE-2.0"),
    Template("mpl-2", "mozilla.org/MPL/2.0"),
    Template("unlicense", "please refer to <http://unlicense.org>"),
    Template("unlicense", "please refer to <https://unlicense.org>"),
)

# The GNU notices differ mainly in the name, so each needs its own templates to avoid being misclassified as the GPL.
_GNU_NAMES = (
    ("gpl", "GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("agpl-3", "GNU Affero General Public License"),
)
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation"
)
_GNU_CLOSINGS = (
    "This program is distributed in the hope that it will be useful, but without any warranty; without even the "
    "implied warranty of merchantability or fitness for a particular purpose. See the {} for more details.",
    "You should have received a copy of the {} along with this program. If not, see <https://www.gnu.org/licenses/>.",
    "You should have received a copy of the {} along with this program; if not, write to the Free Software Foundation",
)
GNU_PARAGRAPHS = (
    *(
        Template(label, _GNU_GRANT.format(name), 0.7)
        for label, name in _GNU_NAMES
        if label != "gpl"
    ),
    # Other notices reuse the warranty disclaimer, so it must not be enough for a match on its own.
    *(
        Template(label, text.format(name), 0.85)
        for label, name in _GNU_NAMES
        for text in _GNU_CLOSINGS
    ),
)

# The versions differ by a single word, so these require an exact match.
VERSION_CLAUSES = tuple(
    Template(
        f"gpl-{version}",
        f"GNU General Public License as published by the Free Software Foundation; {clause}",
    )
    for version in (1, 2, 3)
    for clause in (f"either version {version}", f"version {version}")
)

TEMPLATES = (
    CORE_PHRASES
    + NAMES
    + NOTICES
    + PARAGRAPHS
    + LICENSE_URLS
    + GNU_PARAGRAPHS
    + VERSION_CLAUSES
)
