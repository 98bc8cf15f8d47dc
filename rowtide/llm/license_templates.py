"""Standard license notice templates, keyed by SPDX identifier.

Each license has templates for its title, its common one-line notices, and the opening sentence of
its standard header. Short permissive licenses, which files often quote in full, also have a full text.
"""

from collections.abc import Iterator

PROPRIETARY = "LicenseRef-Proprietary"

# (SPDX identifier, full name, short name used in notices)
LICENSE_NAMES = (
    ("Apache-2.0", "Apache License, Version 2.0", "Apache 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License", "Simplified BSD"),
    ("BSD-3-Clause", "BSD 3-Clause License", "New BSD"),
    ("BSL-1.0", "Boost Software License, Version 1.0", "Boost 1.0"),
    (
        "CC-BY-4.0",
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    (
        "CC-BY-ND-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    (
        "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal License", "CC0 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0", "EPL 2.0"),
    ("ISC", "ISC License", "ISC"),
    ("MIT", "MIT License", "MIT"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"),
)
# (SPDX identifier, name, version) for the GNU licenses, whose headers are otherwise identical.
GNU_LICENSE_NAMES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3"),
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)
# Keywords that identify a license, a license variant, or a commonly added restriction.
DISTINCTIVE_WORDS = (
    "advertising affero agpl apache artistic boost bsd cc cc0 commercial commons eclipse elastic epl evil exception "
    "gfdl gnu gpl isc lesser lgpl mit mozilla mpl nc nd noderivatives noncommercial not sa sharealike"
).split()

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
MIT_TERMS = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software. The Software is provided "as is", without warranty of any kind, express or implied, including but '
    "not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no "
    "event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an "
    "action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or "
    "other dealings in the Software."
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
ISC_TERMS = (
    'The software is provided "as is" and the author disclaims all warranties with regard to this software including '
    "all implied warranties of merchantability and fitness. In no event shall the author be liable for any special, "
    "direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, "
    "whether in an action of contract, negligence or other tortious action, arising out of or in connection with the "
    "use or performance of this software."
)
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
BSD_TERMS = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
    "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
    "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
FULL_TEXTS = (
    ("BSD-2-Clause", f"{BSD_GRANT} {BSD_TERMS}"),
    ("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE} {BSD_TERMS}"),
    ("ISC", f"{ISC_GRANT} {ISC_TERMS}"),
    ("MIT", f"{MIT_GRANT} {MIT_TERMS}"),
)
OPENING_PASSAGES = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    ("CC0-1.0", "Creative Commons Legal Code: CC0 1.0 Universal"),
    ("ISC", ISC_GRANT),
    ("MIT", MIT_GRANT),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (PROPRIETARY, "All rights reserved."),
    (PROPRIETARY, "Proprietary and confidential."),
    (PROPRIETARY, "Unauthorized copying of this file is strictly prohibited."),
)


def iter_standard_templates() -> Iterator[tuple[str, str]]:
    """Yield an (SPDX identifier, text) pair for each standard notice template."""
    gnu_names = [
        (spdx_id, f"{name}, version {version}", spdx_id.replace("-", " "))
        for spdx_id, name, version in GNU_LICENSE_NAMES
    ]
    for spdx_id, name, short_name in [*LICENSE_NAMES, *gnu_names]:
        yield spdx_id, name
        yield spdx_id, f"Licensed under {short_name}."
        for prefix in ("Licensed", "Released", "This work is licensed"):
            yield spdx_id, f"{prefix} under the {name}."
    for spdx_id, name, version in GNU_LICENSE_NAMES:
        yield spdx_id, (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version."
        )
    yield from OPENING_PASSAGES
