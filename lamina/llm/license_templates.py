"""License notices to look for, as their licenses ask to have them written or as they are commonly named."""

#: Words that tell licenses apart. A notice has exactly those of its template, and all of its version numbers.
TELLING_WORDS = frozenset("""
    0bsd affero agpl apache artistic attribution boost bsd cc cc0 cddl clause eclipse endorse eupl gpl isc lesser lgpl
    library mit mozilla mpl nc nd noderivatives noderivs noncommercial sa sharealike unlicense wtfpl zero zlib
""".split())

_NAMES = {
    "0BSD": ["0BSD License", "Zero-Clause BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal License"],
    "CDDL-1.0": ["CDDL 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "EUPL-1.2": ["EUPL 1.2"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"],
    "Zlib": ["zlib License"],
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _code, _title in _CREATIVE_COMMONS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _NAMES[f"CC-{_code}-{_version}"] = [
            f"CC {_code} {_version}", f"Creative Commons {_title} {_version} International License",
            f"Creative Commons {_title} {_version} License"]

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
_BSD_2 = _BSD + (": Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                 "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list "
                 "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
                 "distribution")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted")

#: SPDX identifier, then the notice. "BSD" is a BSD notice without the conditions that tell its variants apart.
LICENSE_TEMPLATES = [
    *((name, f"{lead} {title}") for name, titles in _NAMES.items() for title in titles
      for lead in ("Licensed under the", "Licensed under", "Released under the", "This work is licensed under the",
                   "This work is licensed under a")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.0", _GNU.format("Library General Public License", "2")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_2 + ". Neither the name of the copyright holder nor the names of its contributors may be used to "
                              "endorse or promote products derived from this software without specific prior written permission"),
    ("0BSD", _ISC),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
]
