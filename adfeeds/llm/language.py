"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed with every language's
dictionary, and the one that makes it smallest names the language. Where the best two are
nearly equal the text is marked as rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 1000  # documents at most that a language's dictionary is cut from
SAMPLE_CHARS = 300  # characters of each of them
BLOCK = 1 << 14  # characters compressed at once, so that long texts keep to the dictionary
LEVEL = 6
MARGIN = 0.02  # least share by which the second-best size must exceed the best
UNKNOWN = "und"
LETTER = r"\p{L}"


def learn_dictionaries(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Dictionary text per language from ``labelled`` (text, lang).

    Each language gives at most ``docs`` different texts, chosen by a hash of the text, and
    ``chars`` characters from the middle of each. Rows with a null language, a null text or
    no letter teach nothing. A table without usable rows gives no dictionaries.
    """
    known = labelled.filter(F.col("text").rlike(LETTER) & F.col("lang").isNotNull()).withColumn("pick", F.xxhash64("text"))
    picks = known.groupBy("lang", F.pmod("pick", F.lit(docs))).agg(F.min("pick").alias("pick")).collect()
    middle = F.substr("text", F.greatest(F.lit(1), F.floor((F.length("text") - chars) / 2)).cast("int"), F.lit(chars))
    parts = known.filter(F.col("pick").isin([r["pick"] for r in picks])).groupBy("lang", "pick").agg(F.min(middle).alias("part"))
    found: dict[str, list[str]] = {}
    for row in sorted(parts.collect()):
        found.setdefault(row["lang"], []).append(row["part"])
    return {lang: "\n".join(parts).lower().encode() for lang, parts in found.items()}


def identify_language(text: Column, dictionaries: dict[str, bytes], margin: float = MARGIN) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0, and rejected. Ties go to
    the first language in alphabetical order, and are rejected. Whole texts are compressed,
    in lower case.
    """
    languages = sorted(dictionaries)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def smallest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packers = []
        for lang in languages:
            words = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False))

        def judge(value: str | None) -> tuple[str, float, bool]:
            if value is None or not packers:
                return UNKNOWN, 0.0, True
            value = value.lower()
            blocks = [value[i : i + BLOCK].encode() for i in range(0, len(value), BLOCK)]
            sizes = [sum(len(p.compress(b)) for b in blocks) for p in packers]
            best = min(sizes)
            others = sorted(sizes)[1:2] or [math.inf]
            score = 1 / sum(math.exp((best - s) / (1 + 0.01 * best)) for s in sizes)
            return languages[sizes.index(best)], score, others[0] - best < margin * others[0]

        for texts in batches:
            yield pd.DataFrame([judge(v) for v in texts], columns=["lang", "score", "rejected"])

    return smallest(F.when(text.rlike(LETTER), text))
