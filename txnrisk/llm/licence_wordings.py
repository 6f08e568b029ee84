"""Wordings by which texts state common licences: full texts, and short forms.

Short forms join a lead such as "under the" to a name such as "MIT License". One other word in them,
such as a version, can mean another licence, so they are to be matched word for word. Full texts are
the files in ``licence_texts``.

Not covered are the full texts of licences without a file there, such as AGPL-3.0 and Creative Commons
BY; their short forms are.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

LEADS = (
    "under", "under the", "under a", "under an", "terms of", "terms of the", "terms of a", "by the", "by a", "either of",
    "or", "or the", "license the", "approved",
)
#: Leads that make even a bare identifier a notice.
STRONG_LEADS = ("license", "license is", "licensed", "identifier", "licenses", "0 or")

#: Names with a clear meaning after any lead.
TITLES = {
    "0BSD": ["0BSD", "BSD Zero Clause License", "Zero-Clause BSD"],
    "Apache-2.0": ["Apache License", "Apache Software License"],
    "Artistic-1.0": ["Artistic License", "Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD-2-Clause": [
        "BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD", "FreeBSD License", "BSD two-clause",
    ],
    "BSD-3-Clause": [
        "BSD license", "BSD-style license", "BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "BSD three-clause", "New BSD",
        "Modified BSD", "Revised BSD",
    ],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "ISC": ["ISC License", "ISC-style license"],
    "MIT": ["MIT License", "MIT-style license", "MIT/X11 license", "X11 license", "Expat license", "MIT (Expat) license"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib License", "zlib/libpng license"],
}
#: Identifiers that mean too much else to count after a weak lead.
IDENTIFIERS = {"Apache-2.0": ["Apache"], "BSD-3-Clause": ["BSD"], "ISC": ["ISC"], "MIT": ["MIT"], "Zlib": ["Zlib"]}

#: Licence families: names, and versions. Without a version, the family is named alone.
FAMILIES = {
    "AGPL": (["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "Apache": (["Apache License", "Apache Software License", "Apache Public License", "Apache"], ["1.0", "1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "EUPL": (["European Union Public Licence", "EUPL"], ["1.1", "1.2"]),
    "GFDL": (["GNU Free Documentation License", "GNU FDL", "GFDL"], ["1.1", "1.2", "1.3"]),
    "GPL": (["GNU General Public License", "General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    "LGPL": (
        ["GNU Lesser General Public License", "Lesser General Public License", "GNU Library General Public License",
         "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"],
    ),
    "MPL": (["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
}
#: What stands between a family's name and the version.
LINKS = (
    " ", " v", "v", " v. ", " version ", " (the License) version ",
    " as published by the Free Software Foundation; version ", " as published by the Free Software Foundation, version ",
    " as published by the Free Software Foundation; either version ",
)
CC_PARTS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": [
        "Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike", "Attribution-NonCommercial-Share Alike",
    ],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _titles() -> dict[str, set[str]]:
    """All names that any lead turns into a notice."""
    found = {name: set(titles) for name, titles in TITLES.items()}
    for family, (names, versions) in FAMILIES.items():
        if family != "Apache":
            found.setdefault(family, set()).update(names)
        for version, name in product(versions, names):
            numbers = [version, version[:-2]] if version.endswith(".0") else [version]
            known = found.setdefault(f"{family}-{version}", set())
            known.update(name + link + number for link, number in product(LINKS, numbers))
            known.update(f"version {number} of the {name}" for number in numbers)
    for parts, names in CC_PARTS.items():
        for version in CC_VERSIONS:
            found[f"CC-{parts}-{version}"] = {f"CC {parts} {version}"} | {
                f"{lead} {name} {version}" for lead in ("Creative Commons", "CC") for name in names
            }
    return found


def phrases() -> dict[str, list[str]]:
    """Short forms of each licence."""
    found = {}
    for name, titles in _titles().items():
        some = {f"{lead} {title}" for lead, title in product(LEADS + STRONG_LEADS, titles)}
        found[name] = some | {f"{title} {end}" for title, end in product(titles, ("licensed", "Copyright"))}
    for name, identifiers in IDENTIFIERS.items():
        found[name] |= {f"{lead} {i}" for lead, i in product(STRONG_LEADS, identifiers)} | {f"{i} licensed" for i in identifiers}
    for parts, version in product(CC_PARTS, CC_VERSIONS):
        found[f"CC-{parts}-{version}"].add(f"creativecommons.org/licenses/{parts}/{version}")
    found["CC0-1.0"].add("creativecommons.org/publicdomain/zero/1.0")
    found["Apache-2.0"].add("apache.org/licenses/LICENSE-2.0")
    found["MPL-2.0"].add("mozilla.org/MPL/2.0")
    return {name: sorted(some) for name, some in found.items()}


def full_texts() -> dict[str, str]:
    """Licence texts by name."""
    folder = files(__package__) / "licence_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
