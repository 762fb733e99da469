"""Labelled paragraphs used to train the licence classifier and to confirm its predictions."""

# Common names for each licence family.
LICENSE_NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Apache Software License",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
        "New BSD License",
    ),
    "ISC": ("ISC License",),
    "MPL": ("Mozilla Public License", "Mozilla Public License Version 1.1", "MPL 2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPLv3",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
}

# Common licence grant phrases. Each is formatted with every licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
)

# SPDX identifiers of each family.
SPDX_IDS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation"
)

# Characteristic sentences from the licence texts and their standard headers.
STANDARD_SENTENCES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": (_GNU_HEADER.format("General"),),
    "LGPL": (_GNU_HEADER.format("Lesser General"),),
    "AGPL": (_GNU_HEADER.format("Affero General"),),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Boilerplate that often accompanies a grant but does not affect the licence.
COPYRIGHT_LINES = (
    "Copyright (c) the authors. All rights reserved.",
    "See the LICENSE file for details.",
)

# Hard negatives: sentences that use licence vocabulary but do not grant a known licence.
NON_LICENSE_SENTENCES = (
    "You need a valid license to drive in this country.",
    "The restaurant is licensed to sell wine under the new law.",
    "The prisoner was released under the terms of the agreement.",
    "The report was released to the general public on Monday.",
    "They studied computer science at MIT and Berkeley.",
    "The Apache are a group of peoples of the Southwest.",
    "Apache Spark version 4.0 is available for download.",
    "The gnu is a large antelope.",
    "Mozilla has released version 2.0 of the browser.",
    "All seats are reserved for members.",
    "Human rights apply to all people.",
    "The House of Commons praised the creative industries.",
    "Register a domain for your public project.",
    "Permission to land was granted free of charge.",
    "This work is distributed over many machines.",
    "The source code of this program is hard to read.",
    "Licensed under the terms of your subscription.",
    "This work is licensed under a custom license.",
    "Distributed under the Eclipse Public License.",
    "Released under the Artistic License 2.0.",
    "SPDX-License-Identifier: Zlib",
    "See the LICENSE file for details.",
    "Copyright (c) the authors.",
)


def standard_notices() -> dict[str, list[str]]:
    """Return all built-in notices, grouped by licence family."""
    return {
        family: [
            *(
                template.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for template in GRANT_TEMPLATES
            ),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in SPDX_IDS.get(family, ())
            ),
            *STANDARD_SENTENCES.get(family, ()),
        ]
        for family in LICENSE_NAMES | STANDARD_SENTENCES
    }
