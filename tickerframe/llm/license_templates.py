"""Default licence names and notices for the licence scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text that identifies ``label``. A match must contain all ``key_phrases`` (default: the full text)."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Licence family names, matched anywhere in a document.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Excerpts from the published texts and standard notices of common licences.
NOTICES = (
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("affero general public license",),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache", "version 2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Template(
        "cc-by-4.0",
        "Creative Commons Attribution 4.0 International License",
        ("commons attribution 4.0",),
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal", ("cc0",)),
    Template(
        "epl",
        "under the terms of the Eclipse Public License",
        ("eclipse public license",),
    ),
    Template(
        "gpl-2.0",
        "the GNU General Public License, version 2",
        ("gnu general public", "version 2"),
    ),
    Template(
        "gpl-2.0",
        "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("gnu general public", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "the GNU General Public License, version 3",
        ("gnu general public", "version 3"),
    ),
    Template(
        "gpl-3.0",
        "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("gnu general public", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("lesser general public license",),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    Template(
        "mpl",
        "subject to the terms of the Mozilla Public License",
        ("mozilla public license",),
    ),
    Template("rights-reserved", "All rights reserved"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
