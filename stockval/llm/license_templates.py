"""Default templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources
from pathlib import Path


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for ``license``. A match needs all ``essential`` words and none of ``vetoes``."""

    license: str
    text: str
    essential: str = ""
    vetoes: str = ""


def load_templates(directory: Path) -> tuple[LicenseTemplate, ...]:
    """Load a template from each ``IDENTIFIER.txt`` file, e.g. from the SPDX license list."""
    files = sorted(
        (file for file in directory.iterdir() if file.name.endswith(".txt")), key=str
    )
    return tuple(
        LicenseTemplate(f.name.removesuffix(".txt"), f.read_text("utf-8").strip())
        for f in files
    )


# Standard license grants and file headers as officially published, with their SPDX identifiers.
_STANDARD_TEXTS = (
    LicenseTemplate(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        "Apache",
    ),
    LicenseTemplate(
        "MPL-1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License.""",
        "Mozilla 1",
        vetoes="0 2",
    ),
    LicenseTemplate(
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        "Mozilla",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
)

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} General Public License as published by the Free Software Foundation, either version
    {version} of the License"""

# GNU licenses as (SPDX identifier, variant word preceding "General", version).
_GNU_LICENSES = (
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library", "2"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
# Creative Commons license terms, mapped from abbreviation to full name.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_notice_template(
    license_id: str, name: str, required_words: str, excluded_words: str = ""
) -> LicenseTemplate:
    """Build a one-line notice template, omitting the verb ("licensed", "released", "distributed")."""
    return LicenseTemplate(license_id, f"under {name}", required_words, excluded_words)


def _build_gnu_templates(
    license_id: str, variant: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    """Build the header and notice templates for a GNU license.

    GNU notices differ by only a word or two, so each excludes the other variants and versions.
    """
    distinguishing_words = {
        word for _, *words in _GNU_LICENSES for word in ".".join(words).split(".")
    }
    rules = f"GNU {variant} {version}", " ".join(
        sorted(distinguishing_words - {variant, *version.split(".")})
    )
    return (
        LicenseTemplate(
            license_id, _GNU_HEADER.format(kind=variant, version=version), *rules
        ),
        _build_notice_template(
            license_id,
            f"the GNU {variant} General Public License, version {version}",
            *rules,
        ),
    )


def _build_gfdl_template(version: str) -> LicenseTemplate:
    name = f"GNU Free Documentation License, Version {version}"
    return LicenseTemplate(f"GFDL-{version}", name, name)


def _build_creative_commons_templates(
    short_terms: str, full_terms: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    license_id = f"CC-{short_terms}-4.0"
    name = f"Creative Commons {full_terms} 4.0"
    return _build_notice_template(license_id, license_id, license_id), LicenseTemplate(
        license_id, name, name
    )


DEFAULT_TEMPLATES = (
    *_STANDARD_TEXTS,
    LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse"
    ),
    _build_notice_template("MIT", "the MIT License", "MIT License"),
    _build_notice_template("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    *(template for entry in _GNU_LICENSES for template in _build_gnu_templates(*entry)),
    *(
        template
        for entry in _CREATIVE_COMMONS_TERMS.items()
        for template in _build_creative_commons_templates(*entry)
    ),
    *map(_build_gfdl_template, ("1.2", "1.3")),
    _build_notice_template("CC0-1.0", "CC0 1.0", "CC0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    # Verbatim copies of licenses that are usually distributed in full.
    *load_templates(resources.files(__package__) / "license_texts"),
)
