"""Notice templates for common public licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Standard notices and operative clauses, keyed by SPDX identifier.
_NOTICES_BY_LICENSE = {
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
    "LicenseRef-All-Rights-Reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
}

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICES = [
    "{name}, version {version}",
    "{name} v{version}",
    """is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License""",
]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def list_notices() -> list[tuple[str, str]]:
    """Return an (SPDX identifier, notice text) pair for each notice variant."""
    notices = {name: list(texts) for name, texts in _NOTICES_BY_LICENSE.items()}
    notices["BSD-2-Clause"].append(_BSD_TWO_CLAUSES)
    notices["BSD-3-Clause"].append(f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}")
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        notices[spdx_id] = [
            text.format(name=name, version=version) for text in _GNU_NOTICES
        ]
    for code, terms in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            texts = [f"CC {code} {version}", f"Creative Commons {terms} {version}"]
            notices[f"CC-{code}-{version}"] = texts
    return [
        (spdx_id, text)
        for spdx_id, texts in notices.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]


def create_notice_table(spark: SparkSession) -> DataFrame:
    """Return `list_notices()` as a DataFrame with `license` and `text` columns."""
    licenses, texts = (F.lit(list(column)) for column in zip(*list_notices()))
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(F.inline(F.arrays_zip(licenses, texts))).toDF(
        "license", "text"
    )
