"""Default notice templates for the license scan, with their SPDX identifiers.

Double braces mark required phrases, which distinguish a license from similar ones.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# The name and version of each GNU license.
_GNU_LICENSES = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Lesser General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-1.0": ("Affero General", "1"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Abbreviations and full names of the Creative Commons license terms.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_LICENSES = {
    f"CC-{short_name}-{version}": (
        f"CC {short_name} {version}",
        f"Creative Commons {terms} {version}",
    )
    for short_name, full_name in _CC_TERMS.items()
    for version, terms in [
        ("3.0", full_name.replace("Derivatives", "Derivs")),
        ("4.0", full_name),
    ]
}

# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "MIT-0": "the MIT No Attribution License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    **{
        license_id: f"the GNU {name} Public License, version {version}"
        for license_id, (name, version) in _GNU_LICENSES.items()
    },
    "CC0-1.0": "CC0 1.0",
    **{license_id: short_name for license_id, (short_name, _) in _CC_LICENSES.items()},
}


def _mark_required(phrase: str) -> str:
    return "{{" + phrase + "}}"


# The grant and the two conditions that the BSD licenses share.
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# The standard file headers recommended by these licenses.
_LICENSE_HEADERS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "Apache-2.0",
        'Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, {{provided that the}} above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("BSD-2-Clause", _BSD_TEXT),
    (
        "BSD-3-Clause",
        f"{_BSD_TEXT} 3. Neither the name of the copyright holder nor the names of its contributors may "
        "be used to {{endorse or promote}} products derived from this software without specific "
        "prior written permission.",
    ),
    *(
        (
            license_id,
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {_mark_required(f'GNU {name} Public License')} as published by the Free "
            f"Software Foundation, either {_mark_required(f'version {version} of')} the License, or (at "
            "your option) any later version.",
        )
        for license_id, (name, version) in _GNU_LICENSES.items()
    ),
]

TEMPLATES: tuple[tuple[str, str], ...] = (
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    *(
        (license_id, f"{verb} under {_mark_required(name)}.")
        for license_id, name in _LICENSE_NAMES.items()
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *(
        (license_id, _mark_required(full_name))
        for license_id, (_, full_name) in _CC_LICENSES.items()
    ),
    *_LICENSE_HEADERS,
    *(
        (name, _mark_required(f"SPDX-License-Identifier: {name}"))
        for name in _LICENSE_NAMES | dict(_LICENSE_HEADERS)
    ),
)
