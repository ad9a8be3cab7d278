"""Licence recognition by sentences.

Known licence sentences are found in the normalised text (lower case, anything but
letters and digits as one space) and named. The sequence of names is matched
against ordered rules; a rule takes the sentences it matches, so that a shorter
notice isn't reported again where a longer one was found.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.tables import texts

# Normalised sentences by name.
SENTENCES = {
    "permission-mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "notice-kept": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind",
    "released-mit": "released under the mit license",
    "licensed-mit": "licensed under the mit license",
    "licensed-apache-2": "licensed under the apache license version 2 0",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-basis": "distributed under the license is distributed on an as is basis",
    "licensed-agpl-3": "licensed under the gnu affero general public license version 3",
    "agpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu affero general public license",
    "licensed-lgpl-3": "licensed under the gnu lesser general public license version 3",
    "licensed-lgpl-2-1": "licensed under the gnu lesser general public license version 2 1",
    "lgpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu lesser general public license",
    "licensed-gpl-3": "licensed under the gnu general public license version 3",
    "licensed-gpl-2": "licensed under the gnu general public license version 2",
    "gpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license",
    "subject-mpl-2": "subject to the terms of the mozilla public license v 2 0",
    "licensed-mpl-2": "licensed under the mozilla public license version 2 0",
    "permission-isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "licensed-isc": "licensed under the isc license",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "dedicated-cc0": "dedicated to the public domain under cc0 1 0",
    "licensed-cc0": "licensed under cc0 1 0",
    "rights-reserved": "all rights reserved",
    "redistribution": "redistribution and use in source and binary forms with or without modification are permitted",
    "no-endorsement": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "licensed-cc-by-nc-4": "licensed under cc by nc 4 0",
    "licensed-cc-by-sa-4": "licensed under cc by sa 4 0",
    "licensed-cc-by-4": "licensed under cc by 4 0",
    "licensed-attribution-nc-4": "licensed under a creative commons attribution noncommercial 4 0 international license",
    "licensed-attribution-sa-4": "licensed under a creative commons attribution sharealike 4 0 international license",
    "licensed-attribution-4": "licensed under a creative commons attribution 4 0 international license",
}
# Licences that source files name in a line "SPDX-License-Identifier: ...".
SPDX = ["MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
        *[f"{name}{more}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for more in ("", "-only", "-or-later")]]
SENTENCES |= {f"spdx-{name}": "spdx license identifier " + re.sub("[^a-z0-9]+", " ", name.lower()) for name in SPDX}
# Licence and the sentences that tell it, in this order; earlier rules win.
RULES = [
    ("MIT", ["permission-mit", "notice-kept", "as-is"]),
    ("BSD-3-Clause", ["rights-reserved", "redistribution", "no-endorsement"]),
    ("BSD-3-Clause", ["redistribution", "no-endorsement"]),
    ("Apache-2.0", ["licensed-apache-2", "apache-copy", "apache-basis"]),
    ("Apache-2.0", ["licensed-apache-2"]),
    ("AGPL-3.0", ["licensed-agpl-3"]),
    ("AGPL", ["agpl-redistribute"]),
    ("LGPL-3.0", ["licensed-lgpl-3"]),
    ("LGPL-2.1", ["licensed-lgpl-2-1"]),
    ("LGPL", ["lgpl-redistribute"]),
    ("GPL-3.0", ["licensed-gpl-3"]),
    ("GPL-2.0", ["licensed-gpl-2"]),
    ("GPL", ["gpl-redistribute"]),
    ("MPL-2.0", ["subject-mpl-2"]),
    ("MPL-2.0", ["licensed-mpl-2"]),
    ("BSD-2-Clause", ["rights-reserved", "redistribution"]),
    ("BSD-2-Clause", ["redistribution"]),
    ("ISC", ["permission-isc"]),
    ("ISC", ["licensed-isc"]),
    ("Unlicense", ["unencumbered"]),
    ("CC0-1.0", ["dedicated-cc0"]),
    ("CC0-1.0", ["licensed-cc0"]),
    ("MIT", ["permission-mit"]),
    ("MIT", ["released-mit"]),
    ("MIT", ["licensed-mit"]),
    ("CC-BY-NC-4.0", ["licensed-cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["licensed-cc-by-sa-4"]),
    ("CC-BY-4.0", ["licensed-cc-by-4"]),
    ("CC-BY-NC-4.0", ["licensed-attribution-nc-4"]),
    ("CC-BY-SA-4.0", ["licensed-attribution-sa-4"]),
    ("CC-BY-4.0", ["licensed-attribution-4"]),
    *[(name, [f"spdx-{name}"]) for name in SPDX],
    ("All rights reserved", ["rights-reserved"]),
]
# Each sentence's longest word; a text without any of them holds no known sentence.
_CUE = "(?i)" + "|".join(sorted({max(sentence.split(), key=len) for sentence in SENTENCES.values()}))


def licence_sentences(text: Column) -> Column:
    """Names of the known sentences in ``text``, in order."""
    plain = F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")
    known = "|".join(sorted(SENTENCES.values(), key=len, reverse=True))
    names = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])
    found = F.transform(F.regexp_extract_all(plain, F.lit(rf"\b(?:{known})\b"), F.lit(0)), lambda s: names[s])
    return F.when(text.rlike(_CUE), found).otherwise(F.array().cast("array<string>"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` (names of known sentences, in order), ``licences``
    (by rule, each once) and ``unmatched`` (sentences that no rule took).

    Null and empty texts have none.
    """
    named = texts(docs).select("doc_id", licence_sentences(F.col("text")).alias("sentences"))
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"<{n}>" for n in names)).alias("names")) for licence, names in RULES])
    state = F.struct(F.array_join(F.transform("sentences", lambda n: F.concat(F.lit("<"), n, F.lit(">"))), "").alias("left"),
                     F.array().cast("array<string>").alias("licences"))
    apply = lambda s, r: F.when(F.contains(s["left"], r["names"]), F.struct(
        F.replace(s["left"], r["names"], F.lit("<>")).alias("left"), F.array_append(s["licences"], r["licence"]).alias("licences"))).otherwise(s)
    done = named.withColumn("r", F.when(F.size("sentences") > 0, F.aggregate(rules, state, apply)))
    return done.select("doc_id", "sentences", F.coalesce(F.array_distinct("r.licences"), F.array().cast("array<string>")).alias("licences"),
                       F.coalesce(F.regexp_extract_all("r.left", F.lit("<([^>]+)>"), F.lit(1)), F.array().cast("array<string>")).alias("unmatched"))
