"""License detection templates, keyed by SPDX identifier.

The built-in templates cover the terms of short licenses, the titles and standard headers of long ones, one-line
notices and SPDX tags. ``read_templates`` loads additional full texts, such as those in the SPDX license list.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import regexp_replace

from shelfmatch.sources.store import Folder

# Cap the total template size because every executor holds an index of the templates.
MAX_TEMPLATE_BYTES = 16 * 2**20


class Template(NamedTuple):
    license: str
    text: str


def read_templates(spark: SparkSession, folder: str) -> list[Template]:
    """Read one template from each ``<identifier>`` or ``<identifier>.txt`` file in a folder."""
    if Folder(spark, folder).n_bytes() > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"{folder} holds more than {MAX_TEMPLATE_BYTES} bytes of templates"
        )
    spdx_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return sorted(
        Template(*row)
        for row in spark.read.text(folder, wholetext=True)
        .select(spdx_id, "value")
        .collect()
    )


# GNU software licenses as (SPDX identifier, name, version, date).
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)
# Format strings for the GNU license title and common notice variants.
_GNU_NOTICE_FORMATS = (
    "{name} Version {version}, {date}",
    "under the {name}, version {version}",
    "under the terms of the {name}, version {version}",
    "under the terms of the {name} as published by the Free Software Foundation; version {version}",
    "under the terms of the {name} as published by the Free Software Foundation; either version {version}",
)
# GNU Free Documentation License versions and dates, followed by its title and notice formats.
_GFDL_VERSIONS = (
    ("1.1", "March 2000"),
    ("1.2", "November 2002"),
    ("1.3", "3 November 2008"),
)
_GFDL_NOTICE_FORMATS = (
    "GNU Free Documentation License Version {version}, {date}",
    "under the terms of the GNU Free Documentation License, Version {version}",
)
# Creative Commons license conditions as (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
# Text shared by all BSD licenses, followed by the variant-specific clauses.
_BSD_TEXT_FORMAT = (
    "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary "
    "form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. {clauses}This software is provided by "
    'the copyright holders and contributors "as is" and any express or implied warranties, including, but not '
    "limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In "
    "no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or "
    "services; loss of use, data, or profits; or business interruption) however caused and on any theory of "
    "liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any "
    "way out of the use of this software, even if advised of the possibility of such damage."
)
_ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization. "
)
_ENDORSEMENT_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_AUTHOR_ENDORSEMENT_CLAUSE = (
    "The name of the author may not be used to endorse or promote products derived from this software without "
    "specific prior written permission. "
)
_BSD_VARIANTS = (
    ("BSD-2-Clause", ""),
    ("BSD-3-Clause", _ENDORSEMENT_CLAUSE),
    ("BSD-3-Clause", _AUTHOR_ENDORSEMENT_CLAUSE),
    ("BSD-4-Clause", _ADVERTISING_CLAUSE + _ENDORSEMENT_CLAUSE),
)

# The remaining licenses are matched by their standard notice and by their title or grant clause.
_TEXT_TEMPLATES = (
    Template("MIT", "under the MIT License"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    Template("Apache-1.1", "The Apache Software License, Version 1.1"),
    Template("Apache-2.0", "Apache License Version 2.0, January 2004"),
    Template("Apache-2.0", "under the Apache License, Version 2.0"),
    Template(
        "Artistic-1.0-Perl",
        'The "Artistic License" Preamble The intent of this document',
    ),
    Template("Artistic-2.0", "The Artistic License 2.0"),
    Template("BSL-1.0", "Boost Software License, Version 1.0"),
    Template("CC0-1.0", "CC0 1.0 Universal"),
    Template("EPL-1.0", "Eclipse Public License - v 1.0"),
    Template("EPL-2.0", "Eclipse Public License - v 2.0"),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    Template(
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may '
        "not use this file except in compliance with the License. You may obtain a copy of the License at "
        'https://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, '
        "WITHOUT WARRANTY OF ANY KIND, either express or implied. See the License for the specific language "
        "governing rights and limitations under the License. The Original Code is ___. The Initial Developer of the "
        "Original Code is ___. Portions created by ___ are Copyright (C) ___. All Rights Reserved.",
    ),
    Template("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("PSF-2.0", "Python Software Foundation License Version 2"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    *(
        Template(spdx_id, _BSD_TEXT_FORMAT.format(clauses=clauses))
        for spdx_id, clauses in _BSD_VARIANTS
    ),
    *(
        Template(spdx_id, notice_format.format(name=name, version=version, date=date))
        for spdx_id, name, version, date in _GNU_LICENSES
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    *(
        Template(f"GFDL-{version}", notice_format.format(version=version, date=date))
        for version, date in _GFDL_VERSIONS
        for notice_format in _GFDL_NOTICE_FORMATS
    ),
    *(
        Template(f"CC-{short_name}-{version}", f"{name} {version}")
        for short_name, full_name in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
    ),
)
# Licenses detected only by their SPDX tag.
_SPDX_TAG_ONLY_LICENSES = (
    "0BSD",
    "CDDL-1.0",
    "CDDL-1.1",
    "EUPL-1.2",
    "MIT-0",
    "OFL-1.1",
    "PostgreSQL",
    "WTFPL",
)

TEMPLATES = (
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *_TEXT_TEMPLATES,
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in (*dict(_TEXT_TEMPLATES), *_SPDX_TAG_ONLY_LICENSES)
    ),
)
