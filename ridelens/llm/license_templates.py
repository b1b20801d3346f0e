"""License notice templates, using the standard wording of each license."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice with required key phrases in braces, and the confidence of a full match."""

    label: str
    text: str
    confidence: float = 1.0


# License family names only. A mention is weaker evidence than a full notice.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "{MIT License}", 0.5),
    LicenseTemplate("apache", "{Apache License}", 0.5),
    LicenseTemplate("gpl", "{General Public License}", 0.5),
)

_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICES = (
    "licensed under the {%s}, {version %s}",
    "under the terms of the {%s} as published by the Free Software Foundation, either {version %s}",
)
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

NOTICE_TEMPLATES = (
    LicenseTemplate("mit", "released {under the MIT License}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate("epl-2.0", "under the terms of the {Eclipse Public License} {2.0}"),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the {Boost Software License}, Version {1.0}"
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0-1.0", "{CC0 1.0} Universal"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    *(
        LicenseTemplate(label, notice % name_and_version)
        for label, name_and_version in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"cc-{code}-4.0", "licensed under {%s 4.0}" % name)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
    ),
    *(
        LicenseTemplate(label, "{SPDX-License-Identifier: %s}" % label)
        for label in ("mit", "apache-2.0", "mpl-2.0", "bsd", "isc", *_GNU_LICENSES)
    ),
)
