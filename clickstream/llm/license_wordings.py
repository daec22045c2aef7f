"""Names of licences and usual sentences of licence notices, by SPDX identifier.

Between asterisks are the words that tell a licence from similar ones: a notice has to hold them as they stand, while its
other words may differ a little.  A notice without a version gets the identifier without one, such as GPL or CC-BY.
"""

from __future__ import annotations

from itertools import permutations

_LATER = ("+", " or later", " or newer", " or any later", " or at your option any later")
_FREE = "you can redistribute it and/or modify it under the terms of the"
_FSF = "as published by the Free Software Foundation"
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_2 = f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_MIT = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so'
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Identifier and names of licences without versions.
_PLAIN = {
    "MIT": ("MIT License", "MIT/X11 License", "MIT (X11) License", "MIT Expat License", "Expat License", "MIT"),
    "MIT-0": ("MIT-0", "MIT No Attribution"),
    "ISC": ("ISC License", "ISC"),
    "BSD": ("BSD License", "BSD style License", "BSD"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "BSD two-clause", "Simplified BSD", "BSD Simplified", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "BSD three-clause", "New BSD", "Modified BSD", "Revised BSD"),
    "BSD-4-Clause": ("BSD 4-Clause", "4-Clause BSD", "four-clause BSD", "Original BSD"),
    "0BSD": ("0BSD", "Zero-Clause BSD", "BSD Zero Clause"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "WTFPL": ("WTFPL", "Do What The Fuck You Want To Public License"),
}
#: Names that also mean something else; they count only after "licensed under" or the like.
AMBIGUOUS = ("MIT", "ISC", "BSD", "Apache", "Artistic", "MPL", "EPL", "BSL", "OFL")

#: Identifier, versions and names of licences with versions.
_VERSIONED = {
    "Apache": (("1.0", "1.1", "2.0"), ("Apache License", "Apache Software License", "Apache Public License", "Apache")),
    "GPL": (("1.0", "2.0", "3.0"), ("GNU General Public License", "General Public License", "GNU General Public License (GPL)", "GNU Public License", "GNU GPL", "GPL")),
    "LGPL": (("2.0", "2.1", "3.0"), ("GNU Lesser General Public License", "Lesser General Public License", "GNU Lesser General Public License (LGPL)", "GNU Library General Public License", "GNU LGPL", "LGPL")),
    "AGPL": (("1.0", "3.0"), ("GNU Affero General Public License", "Affero General Public License", "GNU Affero General Public License (AGPL)", "GNU AGPL", "AGPL")),
    "MPL": (("1.0", "1.1", "2.0"), ("Mozilla Public License", "MPL")),
    "EPL": (("1.0", "2.0"), ("Eclipse Public License", "EPL")),
    "EUPL": (("1.0", "1.1", "1.2"), ("European Union Public License", "EUPL")),
    "CDDL": (("1.0", "1.1"), ("Common Development and Distribution License", "CDDL")),
    "BSL": (("1.0",), ("Boost Software License", "Boost License", "BSL")),
    "Artistic": (("1.0", "2.0"), ("Artistic License", "Perl Artistic License", "Artistic")),
    "OFL": (("1.0", "1.1"), ("SIL Open Font License", "Open Font License", "OFL")),
    "CC0": (("1.0",), ("CC0", "Creative Commons Zero", "Creative Commons CC0", "CC0 Universal", "Creative Commons Zero Universal")),
}
_PARTS = {"NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"), "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works")}
for _parts in ((), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")):
    _names = []
    for _order in permutations(_parts):
        _long = [""]
        for _part in _order:
            _long = [f"{a} {b}" for a in _long for b in _PARTS[_part]]
        _short = " ".join(("BY", *_order))
        _names += [f"CC {_short}", f"Creative Commons {_short}", *(f"Creative Commons Attribution{a}{b}" for a in _long for b in ("", " License"))]
    _VERSIONED["-".join(("CC", "BY", *_parts))] = (("1.0", "2.0", "2.5", "3.0", "4.0"), tuple(_names))


def _names_of_licenses() -> list[tuple[str, str]]:
    """Identifier and name with version, as notices spell them."""
    found = [(license, name) for license, names in _PLAIN.items() for name in names]
    for family, (versions, names) in _VERSIONED.items():
        found += [(family, name) for name in names]
        for version in versions:
            for number in dict.fromkeys((version, version.removesuffix(".0"))):
                full = [f"{name} {number}" for name in names] + [f"{name}v{number}" for name in names if name.isupper() and " " not in name]
                found += [(f"{family}-{version}", name) for name in [*full, *(f"{number} of the {name}" for name in names)]]
                if family.endswith("GPL"):
                    found += [(f"{family}-{version}-or-later", name + later) for name in full for later in _LATER]
    return found


def _sentences() -> list[tuple[str, str]]:
    found = [
        ("Apache-2.0", "Licensed under the *Apache License, Version 2.0*."),
        ("MIT", "This project is licensed under the *MIT License*."),
        ("GPL-3.0", "This work is licensed under the GNU *General Public License, version 3*."),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons *Attribution 4.0* International License."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons *Attribution-ShareAlike 4.0* International License."),
        ("Apache-2.0", 'Licensed under the *Apache License, Version 2.0* (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
        ("MIT", f"{_MIT}, subject to the following conditions:"),
        ("MIT", f"{_MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
        ("MIT-0", f'{_MIT}. *THE SOFTWARE IS PROVIDED "AS IS"*, WITHOUT WARRANTY OF ANY KIND'),
        ("ISC", f"{_ISC}, *provided that the above copyright notice* and this permission notice appear in all copies."),
        ("0BSD", f'{_ISC}. *THE SOFTWARE IS PROVIDED "AS IS"* AND THE AUTHOR DISCLAIMS ALL WARRANTIES'),
        ("BSD", _BSD),
        ("BSD-2-Clause", _BSD_2),
        ("BSD-3-Clause", f"{_BSD_2} 3. *Neither the name of* the copyright holder nor the names of its contributors may be used to *endorse or promote* products derived from this software without specific prior written permission."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ]
    for family, names in {"GPL": ("GNU General Public License",), "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License"), "AGPL": ("GNU Affero General Public License",)}.items():
        for version in _VERSIONED[family][0]:
            for number in dict.fromkeys((version, version.removesuffix(".0"))):
                for name in names:
                    start = f"This program is free software: {_FREE} *{name}*"
                    found += [
                        (f"{family}-{version}-or-later", f"{start} {_FSF}, either version *{number}* of the License, or (at your option) any *later* version."),
                        (f"{family}-{version}", f"{start} {_FSF}, version *{number}* of the License."),
                        (f"{family}-{version}", f"{start} *version {number}* {_FSF}."),
                    ]
    return found


NAMES = tuple(_names_of_licenses())
TEMPLATES = tuple(_sentences())
