"""Text templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for the licence `label`, with the key phrases that must match word for word.

    If `key_phrases` is empty, the whole text must match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Minimal phrases that identify three common licences.
BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version"
)
# (label, name, version) of each licence that uses the notice above.
_GNU_LICENSES = (
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
)

# Titles, standard notices and opening sentences of public licences.
NOTICES = (
    *(
        Template(label, f"{name}, version {version}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            label,
            _GNU_NOTICE.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
        ("apache license", "except in compliance with the license"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("in source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee is hereby granted",),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Template("mpl-2", "Mozilla Public License Version 2.0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
