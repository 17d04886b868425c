"""Text templates for detecting common licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its label. Blocks containing any word in ``unless`` do not match."""

    label: str
    text: str
    unless: str = ""


# Phrases that match wherever their words appear consecutively.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Short declarations, and the opening sentences of the licences' standard notices.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    Template("bsd", "SPDX-License-Identifier: BSD Clause"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template("gpl-2", "GNU General Public License, version 2", "lesser library affero"),
    Template("gpl-3", "GNU General Public License, version 3", "lesser library affero"),
    Template(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
        "lesser affero",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "Mozilla Public License 2.0"),
    Template("epl", "under the terms of the Eclipse Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "CC BY 4.0", "nc nd sa"),
    Template(
        "cc-by",
        "Creative Commons Attribution License",
        "non noncommercial noderivatives noderivs sharealike alike",
    ),
    Template("cc-by-sa", "CC BY-SA", "nc"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", "noncommercial"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
)
