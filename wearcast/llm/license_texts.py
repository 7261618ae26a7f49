"""Built-in licence templates, as ``(SPDX identifier, text)`` pairs."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-all-rights-reserved"

# The names used for each licence in titles and one-line statements.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-4-Clause": ["BSD 4-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-1.0": [
        "Eclipse Public License, Version 1.0",
        "Eclipse Public License - v 1.0",
    ],
    "EPL-2.0": [
        "Eclipse Public License, Version 2.0",
        "Eclipse Public License - v 2.0",
    ],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "BUSL-1.1": ["Business Source License 1.1"],
    "Elastic-2.0": ["Elastic License 2.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "EUPL, Version 1.2"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "SSPL-1.0": ["Server Side Public License, version 1"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# GNU licences, as (abbreviation, qualifier before "General", versions).
_GNU = [("GPL", "", "2 3"), ("LGPL", "Lesser ", "2 2.1 3"), ("AGPL", "Affero ", "3")]
_NAMES |= {
    f"{code}-{float(version)}": [
        f"GNU {qualifier}General Public License, version {version}",
        f"{code}v{version}",
        f"GNU {code} v{version}",
    ]
    for code, qualifier, versions in _GNU
    for version in versions.split()
}

# Creative Commons conditions and their combinations, all of which include attribution.
_CONDITIONS = dict(
    BY="Attribution", NC="NonCommercial", ND="NoDerivatives", SA="ShareAlike"
)
_NAMES |= {
    f"CC-{code}-{edition[:3]}": [
        f"CC {code} {edition[:3]}",
        f"Creative Commons {'-'.join(map(_CONDITIONS.get, code.split('-')))} {edition}",
    ]
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for edition in ("2.0 Generic", "3.0 Unported", "4.0 International")
}

_STATEMENTS = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
)

# Grant clauses and standard notices, quoted from the licences.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {}General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""

_DOCUMENTATION_NOTICE = """Permission is granted to copy, distribute and/or modify this document
under the terms of the GNU Free Documentation License, Version {} or any later version published by
the Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover
Texts."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} 3. {_BSD_ENDORSEMENT}",
    "BSD-4-Clause": f"""{_BSD_GRANT} 3. All advertising materials mentioning features or use of this
        software must display the following acknowledgement: This product includes software
        developed by the organization. 4. {_BSD_ENDORSEMENT}""",
    "LicenseRef-Commons-Clause": """Without limiting other conditions in the License, the grant of
        rights under the License will not include, and the License does not grant to you, the right
        to Sell the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization
        obtaining a copy of the software and accompanying documentation covered by this license (the
        "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and
        to prepare derivative works of the Software, and to permit third-parties to whom the
        Software is furnished to do so, all subject to the following:""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions:""",
    "PSF-2.0": """Subject to the terms and conditions of this License Agreement, PSF hereby grants
        Licensee a nonexclusive, royalty-free, world-wide license to reproduce, analyze, test,
        perform and/or display publicly, prepare derivative works, distribute, and otherwise use
        Python alone or in any derivative version, provided, however, that PSF's License Agreement
        and PSF's notice of copyright are retained in Python alone or in any derivative version
        prepared by Licensee.""",
    "CDDL-1.0": """The contents of this file are subject to the terms of the Common Development and
        Distribution License (the "License"). You may not use this file except in compliance with
        the License.""",
    "EPL-1.0": """This program and the accompanying materials are made available under the terms of
        the Eclipse Public License v1.0 which accompanies this distribution, and is available at""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of
        the Eclipse Public License 2.0 which is available at""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1
        (the "License"); you may not use this file except in compliance with the License. You may
        obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-1.0": _GNU_NOTICE.format("", "1"),
    "GPL-2.0": _GNU_NOTICE.format("", "2"),
    "GPL-3.0": _GNU_NOTICE.format("", "3"),
    "LGPL-2.0": _GNU_NOTICE.format("Library ", "2"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser ", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero ", "3"),
    "GFDL-1.2": _DOCUMENTATION_NOTICE.format("1.2"),
    "GFDL-1.3": _DOCUMENTATION_NOTICE.format("1.3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}

# Distinctive paragraphs for licences whose full text may appear without the standard notice.
_PARAGRAPHS = {
    "Apache-2.0": """Grant of Copyright License. Subject to the terms and conditions of this
        License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive,
        no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative
        Works of, publicly display, publicly perform, sublicense, and distribute the Work and such
        Derivative Works in Source or Object form.""",
    "LGPL-3.0": """This version of the GNU Lesser General Public License incorporates the terms and
        conditions of version 3 of the GNU General Public License, supplemented by the additional
        permissions listed below.""",
}

TEMPLATES = (
    *_NOTICES.items(),
    *_PARAGRAPHS.items(),
    *(
        (spdx_id, statement.format(spdx_id))
        for spdx_id in [*_NAMES, "Unlicense"]
        for statement in (
            "SPDX-License-Identifier: {}",
            "License: {}",
            "Licensed under {}",
        )
    ),
    *(
        (spdx_id, statement.format(name))
        for spdx_id, names in _NAMES.items()
        for name in names
        for statement in _STATEMENTS
    ),
)
