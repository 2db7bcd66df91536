"""Licence notice templates. Braces mark key phrases, which must match word for word."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its label. A ``base`` template is just a licence name, whose mentions are also counted."""

    label: str
    text: str
    base: bool = False


# Licence names first, followed by the standard wording of their notices.
TEMPLATES = (
    Template("gpl", "{GNU General Public License}", base=True),
    Template("apache", "{Apache License}", base=True),
    Template("cc-by", "{CC BY}", base=True),
    Template("mit", "{MIT License}", base=True),
    Template("gpl-2.0", "under the {GNU General Public License}, {version 2}"),
    Template("gpl-3.0", "under the {GNU General Public License}, {version 3}"),
    Template(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; {version 2}",
    ),
    Template(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, {version 3}",
    ),
    Template("lgpl", "the {GNU Lesser General Public License}"),
    Template("agpl", "the {GNU Affero General Public License}"),
    Template("gfdl", "the {GNU Free Documentation License}"),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template("mpl-2.0", "the {Mozilla Public License}, v. {2.0}"),
    Template("epl", "the {Eclipse Public License}"),
    Template(
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Template(
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc-by", "{Creative Commons Attribution}"),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("all-rights-reserved", "{All rights reserved}"),
)
