"""Licence scan with a positional index of rare words.

Each licence has a notice (the words it usually stands in) and a key phrase
inside it that must be present. Document frequencies over the whole corpus say
which two words of every key phrase are rarest. They make up the index, a list
of postings: word, licence, and the word's place in the phrase. A licence more
is two postings more; the query stays as it is. Every word of a text that is in
the index is looked up there, and tells where in the text a phrase would start.
Where both words of a licence agree on a start, the whole phrase is compared.
Every place of a phrase holds its two rarest words, so none is missed, while
common words such as "the" are never looked up.

Texts are read whole. A null or empty text has no words and no licence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of digits, ASCII letters and any character beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Licence:
    label: str
    notice: str
    phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.phrase.split()

    @property
    def lead(self) -> int:
        """Words of the notice before the key phrase."""
        return len(self.notice.partition(self.phrase)[0].split())


# Standard licence notices and the phrase that each must contain, in lower case without punctuation.
LICENCES = [
    Licence("mit", "released under the mit license", "under the mit license", base=True),
    Licence("apache-2", "licensed under the apache license version 2 0", "apache license version 2", base=True),
    Licence("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", base=True),
    Licence("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Licence("apache-2", "licensed under the apache 2 0 license", "apache 2 0 license"),
    Licence("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Licence("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Licence("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Licence("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Licence("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2"),
    Licence("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Licence("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify and or distribute this software"),
    Licence("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Licence("cc0", "released under the cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
    Licence("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
]


def text_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case, in order."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def rarity(documents: DataFrame, licences: list[Licence] = LICENCES, text: str = "text") -> dict[str, float]:
    """Inverse document frequency of every notice word, from all documents.

    The result has one entry for each word of the notices, so its size does not
    depend on the corpus.
    """
    words = sorted({w for x in licences for w in x.notice.split()})
    found = F.filter(text_words(F.col(text)), lambda w: w.isin(words))
    counts = documents.select(F.explode_outer(F.array_distinct(found)).alias("word")).groupBy("word").count().dropna().collect()
    seen = {r["word"]: r["count"] for r in counts}
    most = max(seen.values(), default=0) + 1
    return {w: math.log(most / (seen.get(w, 0) + 1)) + 0.1 for w in words}


def postings(licences: list[Licence], idf: dict[str, float], rank: int) -> list[tuple[str, int, int]]:
    """Each licence's word of a rank by rarity: the word, the licence's number and the word's place in the key phrase."""
    found = []
    for number, x in enumerate(licences):
        by_rarity = sorted(range(len(x.words)), key=lambda i: (-idf[x.words[i]], i))
        place = by_rarity[min(rank, len(by_rarity) - 1)]
        found.append((x.words[place], number, place))
    return found


def table(rows: list[tuple], *names: str) -> Column:
    """A constant list of structs."""
    value = lambda v: v if isinstance(v, Column) else F.lit(v)
    return F.array(*[F.struct(*[value(v).alias(name) for v, name in zip(row, names)]) for row in rows])


def scan_licences(documents: DataFrame, licences: list[Licence] = LICENCES, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``matches``, ``labels``, ``base_labels`` and ``score`` to every document.

    ``matches`` has a struct for each place of a key phrase: ``licence`` (its
    number in ``licences``), ``start`` (the phrase's first word, from 0) and
    ``share`` (how much of the notice, weighted by rarity, stands around it).
    ``score`` is the highest share, 0 without a match. Columns that the
    documents have under these names are replaced.
    """
    idf = rarity(documents, licences, text)
    index = [postings(licences, idf, rank) for rank in (0, 1)]
    weight = lambda x: sum(idf[w] for w in x.notice.split())
    notices = [[(w, i - x.lead, idf[w] / weight(x)) for i, w in enumerate(x.notice.split())] for x in licences]
    templates = table([(x.label, x.base, x.words, table(n, "word", "offset", "weight")) for x, n in zip(licences, notices)], "label", "base", "phrase", "notice")
    words, template = F.col("_words"), lambda match: F.get(templates, match["licence"])

    def starts(rank: int) -> Column:
        """Where the phrases would start by their word of this rank."""
        entries = table(index[rank], "word", "licence", "place")
        found = lambda at: F.filter(entries, lambda e: e["word"] == F.get(words, at))
        start = lambda at: F.transform(found(at), lambda e: F.struct(e["licence"].alias("licence"), (at - e["place"]).alias("start")))
        return F.flatten(F.transform("_rare", start))

    def share(match: Column) -> Column:
        present = F.transform(template(match)["notice"], lambda n: F.when(F.get(words, match["start"] + n["offset"]) == n["word"], n["weight"]).otherwise(0.0))
        return F.least(F.lit(1.0), F.aggregate(present, F.lit(0.0), lambda a, b: a + b))

    def whole(match: Column) -> Column:
        phrase = template(match)["phrase"]
        return F.when(match["start"] >= 0, F.slice(words, F.greatest(match["start"], F.lit(0)) + 1, F.size(phrase)) == phrase).otherwise(False)

    def labels(chosen: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(chosen, lambda m: template(m)["label"]))), ",")

    indexed = sorted({word for entries in index for word, *_ in entries})
    rare = F.filter(F.transform(words, lambda w, i: F.when(w.isin(indexed), i)), lambda i: i.isNotNull())
    described = lambda m: F.struct(m["licence"].alias("licence"), m["start"].cast("long").alias("start"), share(m).alias("share"))
    return (
        documents.withColumn("_words", text_words(F.col(text)))
        .withColumn("_rare", rare)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_starts", F.when(F.size("_rare") > 0, F.array_intersect(starts(0), starts(1))))
        .withColumn("matches", F.coalesce(F.transform(F.filter("_starts", whole), described), F.array()))
        .drop("_words", "_rare", "_starts")
        .withColumn("base_labels", labels(F.filter("matches", lambda m: template(m)["base"])))
        .withColumn("labels", labels(F.col("matches")))
        .withColumn("score", F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)))
    )
