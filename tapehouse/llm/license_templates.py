"""Default templates for license scanning."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

Template = tuple[str, str, str]

# (family, label, text) for phrases that unambiguously identify a license when matched exactly.
BASE_PHRASES = (
    ("mit", "mit", "under the mit license"),
    ("apache", "apache-2", "apache license version 2"),
    ("cc", "cc-by-nc", "cc by nc"),
)

# (family, label, text) for the standard notices and opening sentences of common licenses.
NOTICES = (
    (
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("apache", "apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    (
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("gnu", "gpl-2", "GNU General Public License, version 2"),
    ("gnu", "gpl-3", "GNU General Public License, version 3"),
    ("gnu", "lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
    ("gnu", "lgpl-3", "GNU Lesser General Public License, version 3"),
    ("gnu", "agpl-3", "GNU Affero General Public License, version 3"),
    ("mpl", "mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc", "cc-by", "Creative Commons Attribution 4.0 International License"),
    (
        "cc",
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    (
        "cc",
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    (
        "cc",
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "unlicense",
        "unlicense",
        "free and unencumbered software released into the public domain",
    ),
    ("proprietary", "all-rights-reserved", "All rights reserved"),
)


def build_template_table(
    spark: SparkSession,
    phrases: Iterable[Template] = BASE_PHRASES,
    notices: Iterable[Template] = NOTICES,
) -> DataFrame:
    """Build a DataFrame of scan templates with ``family``, ``label``, ``text`` and ``is_base``."""
    entries = [(*phrase, True) for phrase in phrases] + [
        (*notice, False) for notice in notices
    ]
    rows = array(*[struct(*map(lit, entry)) for entry in entries])
    schema = "family: string, label: string, text: string, is_base: boolean"
    return spark.range(0, 1, 1, 1).select(inline(rows.cast(f"array<struct<{schema}>>")))
