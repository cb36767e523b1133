"""Signature rules of software and content licences.

Rules match normalised text: lower-case words with single spaces. Each licence has its names and,
where it has any, versions; the forms in which texts cite a licence make one rule each, so a form
or a licence is added in one place.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str      # the rule's regex is tried only on texts that contain it
    pattern: str
    priority: int     # a detection inside one of higher priority, or a longer one of equal, is dropped
    confidence: float


#: Label, keyword, pattern of the licence's name, versions.
LICENCES = [
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?", ("1 0", "1 1", "2 0")),
    ("gpl", "gpl", r"(?:gnu )?gpl", ("1", "2", "3")),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ("1", "2", "3")),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ("2", "2 1", "3")),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e", ("2", "2 1", "3")),
    ("agpl", "agpl", r"(?:gnu )?agpl", ("1", "3")),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("1", "3")),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("mit", "licen", r"(?:the )?mit(?: x11)?(?: licen[cs]e)?", ()),
    ("isc", "licen", r"isc(?: licen[cs]e)?", ()),
    ("bsd", "bsd", r"(?:new |modified |simplified )?bsd(?: licen[cs]e)?", ("2 clause", "3 clause", "4 clause")),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ("1 0", "2 0")),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("eupl", "european union", r"european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("osl", "open software", r"open software licen[cs]e", ("2 0", "2 1", "3 0")),
    ("afl", "academic free", r"academic free licen[cs]e", ("2 0", "2 1", "3 0")),
    ("artistic", "artistic", r"artistic licen[cs]e", ("1 0", "2 0")),
    ("boost", "boost", r"boost software licen[cs]e", ("1 0",)),
    ("zlib", "zlib", r"zlib(?: libpng)?(?: licen[cs]e)?", ()),
    ("python", "python software", r"python software foundation licen[cs]e", ("2",)),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ()),
    ("wtfpl", "wtfpl", r"wtfpl", ("1", "2")),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", ("1 0", "1 1")),
    ("odbl", "open database", r"(?:odc )?open database licen[cs]e", ("1 0",)),
    ("odc-by", "odc", r"(?:odc )attribution licen[cs]e", ("1 0",)),
    ("cc0", "cc0", r"cc0", ("1 0",)),
    ("cc-by", "cc by", r"cc by", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc by sa", r"cc by sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc by nd", r"cc by nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc by nc", r"cc by nc", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "creative commons", r"creative commons attribution", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "share", r"creative commons attribution share ?alike", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "commercial", r"creative commons attribution non ?commercial", ("2 0", "2 5", "3 0", "4 0")),
]

#: Sentences that grant or withhold rights without a licence's usual name.
SENTENCES = [
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "source and binary", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "endorse", r"neither the name of .{1,80}? may be used to endorse or promote products"),
    ("zlib", "as is", r"this software is provided as is without any express or implied warranty"),
    ("unlicense", "public domain", r"free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in|in) the public domain"),
    ("gpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("proprietary", "confidential", r"proprietary and confidential"),
    ("proprietary", "unauthori", r"unauthori[sz]ed (?:copying|reproduction|distribution)"),
    ("proprietary", "not for", r"not for (?:redistribution|resale)"),
    ("reserved", "rights reserved", r"(?:all|some) rights reserved"),
    ("public-domain", "rights reserved", r"no rights reserved"),
]


def build_rules() -> list[Rule]:
    """Every licence in every form: identifier tag, grant, versioned name, plain name."""
    rules = [Rule(label, key, pattern, 3, 1.0) for label, key, pattern in SENTENCES]
    for label, key, name, versions in LICENCES:
        for version in versions:
            named = f"{label}-{version.replace(' clause', '-clause').replace(' ', '.')}"
            full = rf"{name}(?: version | ?v ?| ?){version}"
            rules.append(Rule(named, key, rf"(?:licensed|released|distributed) under (?:the |a )?{full}", 4, 1.0))
            rules.append(Rule(named, key, full, 3, 0.9))
        rules.append(Rule(label, key, rf"(?:licensed|released|distributed) under (?:the |a )?{name}", 3, 0.9))
        rules.append(Rule(label, key, rf"spdx licen[cs]e identifier {name}", 4, 1.0))
        if label not in ("mit", "isc", "artistic"):  # words that mean other things without a context
            rules.append(Rule(label, key, name, 1, 0.6))
        elif label != "artistic":
            rules.append(Rule(label, key, rf"{label}(?: x11)? licen[cs]e", 1, 0.8))
    return rules
