"""Training templates for the licence scan: the names and standard notices of each licence family."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceFamily:
    """Licence `names` for grant templates such as "Licensed under ...", and standalone `notices`."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_gnu_family(title: str, abbreviation: str, *versions: str) -> LicenceFamily:
    names = [
        f"the GNU {title}",
        f"the GNU {abbreviation}",
        f"the {abbreviation} license",
    ]
    for version in versions:
        short_version = version.removesuffix(".0")
        names += [
            f"the GNU {title}, version {short_version}",
            f"{abbreviation}-{version}",
            f"{abbreviation}v{short_version}",
        ]
    return LicenceFamily(
        tuple(names),
        (
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the GNU {title} as published by the Free Software Foundation",
            f"You should have received a copy of the GNU {title} along with this program.",
        ),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    names = []
    for code, title in variants:
        names += [
            f"CC {code} 4.0",
            f"CC {code} 3.0",
            f"CC {code} 2.0",
            f"a CC {code} license",
        ]
        names += [
            f"a Creative Commons {title} license",
            f"a Creative Commons {title} 4.0 International License",
            f"creativecommons.org/licenses/{code.lower()}",
        ]
    return LicenceFamily(tuple(names))


# Public licence names, SPDX identifiers and the notices recommended by each licence steward.
FAMILIES = {
    "MIT": LicenceFamily(
        ("the MIT License", "an MIT-style license", "the Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenceFamily(
        ("the Apache License, Version 2.0", "the Apache License", "Apache-2.0"),
        (
            "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenceFamily(
        ("the BSD License", "a BSD-style license", "BSD-3-Clause", "BSD-2-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenceFamily(
        ("the ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    "MPL": LicenceFamily(
        ("the Mozilla Public License", "the Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "GPL": _build_gnu_family("General Public License", "GPL", "2.0", "3.0"),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL", "2.1", "3.0"),
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL", "3.0"),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0 1.0", "CC0 1.0 Universal", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    "all-rights-reserved": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "Tous droits réservés.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# Common phrasings of a licence grant, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Synthetic sentences that use licence vocabulary but do not grant any licence in FAMILIES.
HARD_NEGATIVES = (
    "She studied physics at MIT and later taught there.",
    "The MIT campus lies across the river.",
    "The Apache lived in the south-west, and the Apache language is still spoken.",
    "Restart the Apache server after upgrading to version 2.4.",
    "A gnu is a large antelope.",
    "The museum is open to the general public, free of charge.",
    "You need a license to fish in this lake.",
    "The restaurant is licensed under the Food Act.",
    "He was released under the terms of the agreement.",
    "All seats are reserved, and all rights of way must be kept clear.",
    "The bill passed the House of Commons after a creative compromise.",
    "Please cc me by Friday.",
    "Version 2.0 of the program is available, and version 3 follows in May.",
    "This work is the source of much debate in the public sphere.",
    "Mozilla makes a web browser that also runs on BSD.",
    "Ask for permission before you copy or modify the files of this domain.",
    *(
        grant.format("the Example Corporation Evaluation License")
        for grant in GRANT_TEMPLATES
    ),
)
