"""Text templates for common licenses and license notices."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class License(NamedTuple):
    """A license's category and the names used for it in notices."""

    terms: str
    names: tuple[str, ...] = ()


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = ("public domain", "permissive", "copyleft", "restricted")

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"


def _gnu_license(title: str, abbrev: str, version: str) -> License:
    return License(
        "copyleft",
        (
            f"the GNU {title} Public License, version {version}",
            f"the GNU {abbrev} v{version}",
        ),
    )


def _creative_commons_license(category: str, abbrev: str, title: str) -> License:
    return License(
        category,
        (f"CC {abbrev} 4.0", f"a Creative Commons {title} 4.0 International License"),
    )


# Keyed by SPDX identifier.
LICENSES = {
    "CC0-1.0": License("public domain", ("CC0 1.0 Universal",)),
    "Unlicense": License("public domain", ("the Unlicense",)),
    "Apache-2.0": License(
        "permissive", ("the Apache License, Version 2.0", "the Apache 2.0 License")
    ),
    "BSD-2-Clause": License("permissive", ("the BSD 2-Clause License",)),
    "BSD-3-Clause": License("permissive", ("the BSD 3-Clause License",)),
    "CC-BY-4.0": _creative_commons_license("permissive", "BY", "Attribution"),
    "ISC": License("permissive", ("the ISC License",)),
    "MIT": License("permissive", ("the MIT License",)),
    "AGPL-3.0": _gnu_license("Affero General", "AGPL", "3"),
    "CC-BY-SA-4.0": _creative_commons_license(
        "copyleft", "BY-SA", "Attribution-ShareAlike"
    ),
    "GPL-2.0": _gnu_license("General", "GPL", "2"),
    "GPL-3.0": _gnu_license("General", "GPL", "3"),
    "LGPL-2.1": _gnu_license("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_license("Lesser General", "LGPL", "3"),
    "MPL-2.0": License("copyleft", ("the Mozilla Public License 2.0",)),
    "CC-BY-NC-4.0": _creative_commons_license(
        "restricted", "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_license(
        "restricted", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_license(
        "restricted", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_license(
        "restricted", "BY-ND", "Attribution-NoDerivatives"
    ),
    ALL_RIGHTS_RESERVED: License("restricted"),
}

# A short notice consists of one of these prefixes followed by a license name.
NOTICE_PREFIXES = ("licensed under", "released under", "distributed under")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# The excerpt of each license that grants or reserves rights.
LICENSE_EXCERPTS = {
    "Unlicense": _UNLICENSE,
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD_2,
    "BSD-3-Clause": _BSD_3,
    "ISC": _ISC,
    "MIT": _MIT,
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "MPL-2.0": _MOZILLA,
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def template_texts() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for all license excerpts, SPDX tags and short notices."""
    tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in LICENSES
        if spdx_id != ALL_RIGHTS_RESERVED
    ]
    notices = [
        (spdx_id, f"{prefix} {name}")
        for spdx_id, license_info in LICENSES.items()
        for name in license_info.names
        for prefix in NOTICE_PREFIXES
    ]
    return [*LICENSE_EXCERPTS.items(), *tags, *notices]


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return `template_texts` as a DataFrame with `license` and `text` columns."""
    spdx_ids, texts = (F.lit(list(column)) for column in zip(*template_texts()))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(spdx_ids, texts)))
        .toDF("license", "text")
    )
