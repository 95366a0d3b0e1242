"""Licence notices in documents, found by MinHash and verified word by word.

Texts are cut into overlapping windows of words. Each window has a MinHash
per band: the smallest hash of its two-word shingles under the band's own hash
function. A window retrieves the templates that share one of its band values,
and is then checked exactly: a notice is reported if the windows that
retrieved it hold enough of its shingles.

With one value per band, a notice that makes up the share s of a window's
shingles is retrieved with probability 1 - (1 - s) ** BANDS. The shortest
notice below has 2 shingles of 16, which gives 0.986 for each of the two windows
that it lies in; 4 of 16 give 0.9999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.staging import stage

WINDOW_SHINGLES = 16
STEP = 8
BANDS = 32
MIN_CONTAINMENT = 0.8

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)

# Usual notices by SPDX licence identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    # How source files name their licence.
    ("GPL-1.0-or-later", "free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1, or (at your option) any later version."),
    ("GPL-2.0-or-later", "free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.0-or-later", "free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    # How whole licence texts begin.
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    # Licences that stand in files as a whole, by the grant that sets them apart.
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    # No licence at all, but a reason not to use a text.
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

_SEPARATORS = "\t\n\x0b\f\r.,;:!?()[]{}<>\"'`*#/\\|_=+-"


def notice_templates(spark: SparkSession) -> DataFrame:
    """The usual notices as (license_id, text)."""
    return spark.createDataFrame(NOTICES, "license_id string, text string")


def _words(text: str) -> Column:
    spaced = F.translate(F.lower(text), _SEPARATORS, " " * len(_SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def _windows(texts: DataFrame, id_columns: list[str], shingles: int) -> DataFrame:
    """(ids, window, shingle_0, ...): the shingle hashes of each window of a text.

    A window begins every ``STEP`` words. Places beyond the end are null.
    """
    worded = texts.select(*id_columns, _words("text").alias("words"))
    starts = F.sequence(F.lit(0), F.greatest((F.size("words") - 2), F.lit(0)), F.lit(STEP))
    cut = (
        worded.where(F.size("words") >= 2)
        .select(*id_columns, "words", F.explode(starts).alias("start"))
        .select(*id_columns, "start", F.slice("words", F.col("start") + 1, shingles + 1).alias("own"))
    )
    hashes = [
        F.when(F.get("own", F.lit(i + 1)).isNotNull(), F.xxhash64(F.get("own", F.lit(i)), F.get("own", F.lit(i + 1)))) for i in range(shingles)
    ]
    return cut.select(*id_columns, F.col("start").alias("window"), *[h.alias(f"shingle_{i}") for i, h in enumerate(hashes)])


def _banded(windows: DataFrame, shingles: int) -> DataFrame:
    """``windows`` once per band, with the band's MinHash."""
    bands = windows.select("*", F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band"))
    columns = [F.col(f"shingle_{i}") for i in range(shingles)]
    smallest = F.least(*[F.when(c.isNotNull(), F.xxhash64(c, F.col("band"))) for c in columns])
    return bands.withColumn("min_hash", smallest)


def scan_licenses(docs: DataFrame, templates: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, license_id, containment, first_word) of the notices in each whole text.

    ``templates`` has (license_id, text), a small table of notices of two
    words or more. ``containment`` is the share of a notice's two-word
    shingles found, ``min_containment`` at least, and ``first_word`` is where the
    first window with any of it begins. Notices of different licences can be
    nearly the same, or one can begin like another; one does not count if all
    that was found of it belongs to another of which more, or a larger share,
    was found. Case and punctuation make no difference. Null and empty texts have no notices. Rows that share
    a doc_id are reported together, also those without one.
    """
    numbered = stage(templates.distinct().select("license_id", "text", F.xxhash64("license_id", "text").alias("template")), "templates")
    pieces = _windows(numbered, ["template"], STEP)
    values = F.array_compact(F.array(*[f"shingle_{i}" for i in range(STEP)]))
    wholes = stage(
        numbered.join(pieces.select("template", F.explode(values).alias("shingle")).distinct(), "template")
        .groupBy("license_id", "template")
        .agg(F.collect_list("shingle").alias("template_shingles")),
        "template-shingles",
    )
    wanted = stage(_banded(pieces, STEP).select("template", "band", "min_hash").distinct(), "template-bands")
    own = F.array_compact(F.array(*[f"shingle_{i}" for i in range(WINDOW_SHINGLES)]))
    # Many texts share a few common word pairs with a long notice. Each pair of a real one also lies in a
    # window with eight of its pairs, or all of a shorter one; three or half of them are asked for.
    telling = F.least(F.lit(3), F.size("template_shingles") / 2)
    # Every window is looked up once per band. The templates go to the windows, so that only what was found is ever dealt out.
    retrieved = stage(
        _banded(_windows(docs, ["doc_id"], WINDOW_SHINGLES), WINDOW_SHINGLES)
        .join(F.broadcast(wanted), ["band", "min_hash"])
        .join(F.broadcast(wholes.drop("license_id")), "template")
        .select("doc_id", "window", "template", F.array_intersect(own, "template_shingles").alias("found"), telling.alias("telling"))
        .where(F.size("found") >= F.col("telling"))
        .drop("telling")
        .distinct(),
        "retrieved-windows",
    )
    # Words of a notice stand together: each stretch is twice as long as the notice, and overlaps the next by half.
    length = F.size("template_shingles") * 5 / 4 + WINDOW_SHINGLES + STEP
    stretch = F.floor(F.col("window") / length)
    hits = retrieved.join(F.broadcast(wholes), "template").select("*", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    verified = (
        hits.groupBy("doc_id", "license_id", "template", "stretch")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"),
            F.first("template_shingles").alias("template_shingles"),
            F.min("window").alias("first_word"),
        )
        .withColumn("containment", F.size("found") / F.size("template_shingles"))
        .where(F.col("containment") >= min_containment)
        .groupBy("doc_id", "license_id", "template")
        .agg(F.max(F.struct("containment", "found")).alias("best"), F.min("first_word").alias("first_word"))
        .select("doc_id", "license_id", "best.*", "first_word")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("license_id", "containment", "first_word", "found")).alias("notices"))
    )

    def is_part_of(notice: Column, other: Column) -> Column:
        less = (notice["containment"] < other["containment"]) | (F.size(notice["found"]) < F.size(other["found"]))
        return less & (F.size(F.array_except(notice["found"], other["found"])) == 0)

    own = F.filter("notices", lambda n: ~F.exists("notices", lambda other: is_part_of(n, other)))
    return (
        verified.select("doc_id", F.inline(own))
        .groupBy("doc_id", "license_id")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )
