"""Text templates for detecting common licences by name or by standard notice."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern for the licence ``label``. Exact matches of ``base`` templates are also counted."""

    label: str
    text: str
    base: bool = False


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License", base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", base=True),
)

_LICENSE_NAMES = {
    "agpl-3": [
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "all-rights-reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "apache-2": ["under the Apache 2.0 License", "SPDX-License-Identifier: Apache-2.0"],
    "bsd-2-clause": ["BSD 2-Clause"],
    "bsd-3-clause": ["BSD 3-Clause"],
    "cc-by": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution 4.0",
    ],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl-2": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["SPDX-License-Identifier: MIT"],
    "mpl-2": [
        "Mozilla Public License Version 2.0",
        "Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
    License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License
    for more details.
"""

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""

_NOTICES = {
    "apache-2": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.
    """,
    "bsd-2-clause": _BSD_TERMS,
    "bsd-3-clause": _BSD_TERMS + _BSD_THIRD_CLAUSE,
    "gpl-2": _GNU_NOTICE.format(name="General", version=2),
    "gpl-3": _GNU_NOTICE.format(name="General", version=3),
    "agpl-3": _GNU_NOTICE.format(name="Affero General", version=3),
    "lgpl": _GNU_NOTICE.format(name="Lesser General", version=3),
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.
    """,
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.
    """,
}

TEMPLATES = (
    *BASE_PHRASES,
    *(
        LicenseTemplate(label, name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(LicenseTemplate(label, notice) for label, notice in _NOTICES.items()),
)
