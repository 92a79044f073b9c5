"""Notices by SPDX identifier: short forms, standard headers, and how the license texts begin.

A long license text is known by its title or first sentences.  Licenses whose notices differ in a
word or a version each have their own, so that none is taken for its relative.
"""

from __future__ import annotations

NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "NCSA": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal with the Software "
        "without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an \"AS IS\" BASIS",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Mozilla Public License Version 1.1",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR "
        "DISCLAIMS ALL WARRANTIES",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": (
        "has waived all copyright and related or neighboring rights to",
        "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication",
        "Creative Commons CC0 1.0 Universal",
        "Creative Commons Legal Code CC0 1.0 Universal",
        "Licensed under CC0 1.0.",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event "
        "will the authors be held liable for any damages arising from the use of this software.",
    ),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "EPL-1.0": ("Eclipse Public License - v 1.0", "Eclipse Public License v1.0"),
    "EPL-2.0": ("Eclipse Public License - v 2.0", "terms of the Eclipse Public License 2.0"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1",),
    "PSF-2.0": ("Python Software Foundation License Version 2",),
    "CDDL-1.0": ("Common Development and Distribution License (CDDL) Version 1.0",),
    "EUPL-1.2": ("European Union Public Licence v. 1.2",),
}

_GNU = (  # identifier, kind of work, name, version, date of the text
    ("GPL-1.0", "program", "General Public License", "1", "February 1989"),
    ("GPL-2.0", "program", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "library", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "program", "Affero General Public License", "3", "19 November 2007"),
)
for _id, _work, _name, _version, _date in _GNU:
    NOTICES[_id] = (
        f"This work is licensed under the GNU {_name}, version {_version}.",
        f"This {_work} is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {_name} as published by the Free Software Foundation, either "
        f"version {_version} of the License",
        f"under the terms of the GNU {_name} version {_version} as published by the Free Software "
        "Foundation",
        f"GNU {_name} Version {_version}, {_date}",
    )
for _version in ("1.1", "1.2", "1.3"):
    NOTICES[f"GFDL-{_version}"] = (
        f"under the terms of the GNU Free Documentation License, Version {_version}",
        f"GNU Free Documentation License Version {_version}",
    )

_TERMS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _version, _scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
    for _terms, _name in _TERMS.items():
        if _version != "4.0":
            _name = _name.replace("NoDerivatives", "NoDerivs")
        NOTICES[f"CC-{_terms}-{_version}"] = (
            f"Licensed under CC {_terms} {_version}.",
            f"Creative Commons {_name} {_version} {_scope}",
            f"creativecommons.org/licenses/{_terms.lower()}/{_version}",
        )
