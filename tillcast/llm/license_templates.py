"""Text templates for matching licence notices and licence files."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, "
    "indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising "
    "in any way out of the use of this software, even if advised of the possibility of such damage."
)
_GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your "
    "option) any later version."
)

# Licence names as cited in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["the CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Standard licence headers and grant clauses, keyed by SPDX identifier.
_LICENSE_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format(work="program", name="Affero General", version="3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    "GPL-2.0": _GNU_NOTICE.format(work="program", name="General", version="2"),
    "GPL-3.0": _GNU_NOTICE.format(work="program", name="General", version="3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_NOTICE.format(
        work="library", name="Lesser General", version="2.1"
    ),
    "LGPL-3.0": _GNU_NOTICE.format(work="library", name="Lesser General", version="3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Licence titles, keyed by SPDX identifier. Versions of a licence share most of their text but have distinct titles.
_LICENSE_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-1.0": "The Artistic License",
    "Artistic-2.0": "The Artistic License 2.0",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "PSF-2.0": "Python Software Foundation License Version 2",
}

# The BSD licences have no title and differ by one clause, so also match on the full text and on that clause alone.
_BSD_TEXTS = [
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_ENDORSEMENT),
]

_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# (SPDX identifier, template text) pairs.
TEMPLATES = [
    *[
        (spdx, f"{prefix} {name}.")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ],
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES],
    *_LICENSE_NOTICES.items(),
    *_LICENSE_TITLES.items(),
    *_BSD_TEXTS,
]
