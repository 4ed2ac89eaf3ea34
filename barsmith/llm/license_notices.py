"""The default licence notices used by the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A licence's standard wording. Key phrases, in square brackets, must match exactly.

    The other words may be missing or shifted, at the cost of a lower score.
    """

    label: str
    text: str


# The opening text of public licences, and the short statements that commonly refer to them.
LICENSE_NOTICES = (
    LicenseNotice(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License], version 3",
    ),
    LicenseNotice("all-rights-reserved", "[All rights reserved]"),
    LicenseNotice("apache-2", "Licensed under the [Apache License, Version 2].0"),
    LicenseNotice("apache-2", "[SPDX-License-Identifier: Apache-2].0"),
    LicenseNotice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseNotice("cc-by", "Licensed under [CC BY 4].0"),
    LicenseNotice(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4].0 International License",
    ),
    LicenseNotice("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    LicenseNotice(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] License",
    ),
    LicenseNotice("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    LicenseNotice(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] License"
    ),
    LicenseNotice("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    LicenseNotice(
        "gpl-2", "licensed under the [GNU General Public License, version 2]"
    ),
    LicenseNotice(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseNotice(
        "gpl-3", "licensed under the [GNU General Public License, version 3]"
    ),
    LicenseNotice(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or [distribute this software for any purpose] "
        "[with or without fee] is hereby granted",
    ),
    LicenseNotice("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    LicenseNotice("mit", "Released under the [MIT License]"),
    LicenseNotice("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseNotice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    LicenseNotice(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseNotice(
        "unlicense",
        "[free and unencumbered software] released into the [public domain]",
    ),
)
