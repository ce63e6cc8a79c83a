"""Notice and passage templates used to detect common public licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a license. The optional ``verbatim`` phrase must match word for word."""

    license: str
    text: str
    verbatim: str = ""


# Prefixes and license names used to build one-line notices. Names are keyed by SPDX identifier.
_LEAD_INS = ("licensed under", "released under", "distributed under")
_LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}

# License name and version to substitute into the standard GNU header.
_GNU_HEADERS = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# Published grant and header text of the other licenses.
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
_PASSAGES = (
    Template(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        verbatim="Apache License",
    ),
    Template("BSD-2-Clause", _BSD_GRANT),
    Template(
        "BSD-3-Clause",
        f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
        verbatim="endorse or promote",
    ),
    Template(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        verbatim="Mozilla Public License",
    ),
    Template(
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "All rights reserved"
    ),
)


def _build_gnu_header(spdx_id: str, name: str, version: str) -> Template:
    terms = f"the {name} as published by the Free Software Foundation, either version {version} of"
    text = f"""is free software: you can redistribute it and/or modify it under the terms of {terms}
        the License, or (at your option) any later version."""
    return Template(spdx_id, text, verbatim=terms)


TEMPLATES = (
    *(
        Template(spdx_id, f"{lead_in} {name}", verbatim=name)
        for spdx_id, name in _LICENSE_NAMES.items()
        for lead_in in _LEAD_INS
    ),
    *(
        _build_gnu_header(spdx_id, *header_args)
        for spdx_id, header_args in _GNU_HEADERS.items()
    ),
    *_PASSAGES,
)
