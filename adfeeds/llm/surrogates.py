"""Replacement of personal data in texts by surrogates of the same kind and format.

Every distinct value that a detector finds gets one surrogate, derived from a secret key, so
mentions of the same person or address stay connected while the original is gone. Digits
become digits and letters letters of the same case, phone numbers keep their country, IP
addresses stay valid, and names keep their title's gender and their script. Surrogates are checked against each other and
against all values found: one that is taken is drawn again. Only documents with a finding
are shuffled; all of it runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ADDRESS = r"[\p{L}\p{N}._%+-]"
_MALE, _FEMALE = r"(?:Mr|Herr|Señor|Monsieur|Господин)", r"(?:Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа)"
_GAP = r"[ ./\u00A0\u202F\u2011-]"
_PHONES = (
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    # With a country code, in any grouping: +44 (0)20 7946 0958, 0049 30 1234567.
    rf"(?:\+|(?<![0-9][./:,-])00(?=[1-9][0-9]{{0,2}}{_GAP}))[1-9](?:{_GAP}?\(?[0-9]\)?){{7,14}}",
    # With a leading zero, 9 to 11 digits, but no date and time, and no book number: 06 12 34 56 78.
    rf"(?=\(?0[1-9])(?<![0-9][./:,-])(?<!ISBN.{{0,5}})(?![0-9]{{2}}[./-][0-9]{{2}}[./-][0-9]{{4}}(?![0-9]))\(?0[1-9](?:{_GAP}?[0-9]\)?){{7,9}}",
    # With an area code in brackets that is no year: (11) 91234-5678.
    rf"(?:[78]{_GAP}?)?\((?!(?:1[89]|20)[0-9]{{2}}\))(?=(?:[^0-9]{{0,2}}[0-9]){{9}})[0-9]{{2,5}}\){_GAP}?[0-9]{{2,5}}(?:{_GAP}[0-9]{{2,5}}){{1,3}}",
    # Groupings that tables of numbers seldom have: 8 495 123 45 67, 495 123-45-67, 912 34 56 78, 138 1234 5678.
    rf"[78]{_GAP}[0-9]{{3}}{_GAP}[0-9]{{3}}{_GAP}[0-9]{{2}}{_GAP}[0-9]{{2}}",
    rf"[0-9]{{3}}{_GAP}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}",
    rf"[6-9][0-9]{{2}}(?:{_GAP}[0-9]{{2}}){{3}}",
    rf"1[3-9][0-9]{_GAP}[0-9]{{4}}{_GAP}[0-9]{{4}}",
)
# Country codes have one to three digits, and none is the beginning of another.
_COUNTRY = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})[ .-]?)?"
DETECTORS = {
    "email": rf"(?<!{_ADDRESS}){_ADDRESS}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++)++",
    "ip": r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[\p{N}])",
    "phone": rf"(?=[+(0-9])(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_PHONES)})(?![\p{{L}}\p{{N}}])",
    "card": r"(?<![\p{L}\p{N}])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\p{L}\p{N}])",
    "key": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])",
    "man": rf"(?<!\p{{L}}){_MALE}\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
    "woman": rf"(?<!\p{{L}}){_FEMALE}\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(DETECTORS.values())
SYLLABLES = {"latin": "ba de fi go lu ma ne pi ro su ta ve ki mo la re".split(), "cyrillic": "ба де фи го лу ма не пи ро су та ве ки мо ла ре".split()}
# Endings of given names and of surnames, for men and for women.
ENDINGS = {"latin": (("n", "na"), ("ner", "ner")), "cyrillic": (("н", "на"), ("ов", "ова"))}
DRAWS = 40


def _digest(key: str, *parts: Column) -> Column:
    """64 hex digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *(p.cast("string") for p in parts)), 256)


def _same_format(value: Column, digest: Column) -> Column:
    """``value`` with other letters and digits, in the same places and of the same case."""
    plain = F.translate(digest, "abcdef", "012345")
    letters = F.translate(digest, "0123456789", "ghijklmnop")

    def replaced(c: Column, i: Column) -> Column:
        at = (i % 64 + 1).cast("int")
        return (
            F.when(c.rlike("[0-9]"), F.substr(plain, at, F.lit(1)))
            .when(c.rlike(r"\p{Lu}"), F.upper(F.substr(letters, at, F.lit(1))))
            .when(c.rlike(r"\p{L}"), F.substr(letters, at, F.lit(1))).otherwise(c)
        )

    # Only letters and digits count as places, so spacing does not change the outcome.
    marks = F.split(value, "")
    place = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
    return F.array_join(F.transform(marks, lambda c, i: replaced(c, place(i))), "")


def _byte(digest: Column, i: Column | int) -> Column:
    start = F.lit(2 * i + 1) if isinstance(i, int) else (2 * i + 1).cast("int")
    return F.conv(F.substr(digest, start, F.lit(2)), 16, 10).cast("int")


def _name(value: Column, key: str, draw: int, woman: int) -> Column:
    """A title followed by made-up names in the script of the original ones, longer with each draw."""
    words, syllables = F.split(value, " "), min(4 + draw, 16)

    def made(word: Column, i: Column) -> Column:
        def written(script: str) -> Column:
            digest, table = _digest(key, F.lower(word), F.lit(draw)), F.array(*map(F.lit, SYLLABLES[script]))
            given, surname = (pair[woman] for pair in ENDINGS[script])
            parts = [F.element_at(table, _byte(digest, k) % 16 + 1) for k in range(syllables)]
            return F.initcap(F.concat(*parts, F.when(i == F.size(words) - 1, surname).otherwise(given)))

        return F.when(i == 0, word).when(word.rlike(r"\p{IsCyrillic}"), written("cyrillic")).otherwise(written("latin"))

    return F.array_join(F.transform(words, made), " ")


def _canonical(kind: Column, value: Column) -> Column:
    """What different spellings of one value have in common."""
    return F.when(kind == "phone", F.regexp_replace(value, "[^0-9]", "")).when(kind == "card", F.regexp_replace(value, "[^0-9]", "")).otherwise(F.lower(value))


def _drawn(key: str, kind: Column, value: Column, draw: int) -> Column:
    digest = _digest(key, kind, _canonical(kind, value), F.lit(draw))
    # Short addresses have few surrogates of their length, so each draw adds a letter.
    more = F.translate(F.substr(digest, F.lit(65 - draw), F.lit(draw)), "0123456789", "ghijklmnop")
    # Phone numbers keep their length unless most numbers of that length are taken.
    digits = F.translate(F.substr(digest, F.lit(1), F.lit(max(0, draw - 9))), "abcdef", "012345")
    same_length = F.substr(digest, F.lit(1), F.length(value))
    country = F.regexp_extract(value, _COUNTRY, 0)
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    octets = [F.when(F.lit(i == 0), _byte(digest, i) % 223 + 1).otherwise(_byte(digest, i)).cast("string") for i in range(4)]
    return (
        F.when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "phone", F.concat(country, _same_format(F.substr(value, F.length(country) + 1), digest), digits))
        # Addresses longer than any that mail accepts get one of ordinary length.
        .when((kind == "email") & (F.length(value) > 320), F.concat(F.substr(letters, F.lit(1), F.lit(24)), F.lit("@"), F.substr(letters, F.lit(25), F.lit(16)), F.lit(".example")))
        # A top-level domain that is reserved, so that no address belongs to anybody.
        .when(kind == "email", F.concat(more, F.regexp_replace(_same_format(value, digest), r"\.[^.]+$", ".example")))
        .when(kind == "key", F.when(value.rlike("[A-F]"), F.upper(same_length)).otherwise(same_length))
        .when(kind == "man", _name(value, key, draw, 0)).when(kind == "woman", _name(value, key, draw, 1))
        .otherwise(_same_format(value, digest))
    )


def choose_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``surrogate`` for distinct ``values`` (value), all surrogates different.

    Spellings of one phone or card number, or of one e-mail address, get the same surrogate
    in their own spelling. A surrogate that another value has taken, or that is itself among
    the values found, is drawn again, names and e-mail addresses with more letters each time.
    If that does not end, the format has too few values for so many originals, and an error
    says so.
    """
    kind = reduce(lambda found, k: found.when(F.col("value").rlike(f"^(?:{DETECTORS[k]})$"), k), DETECTORS, F).otherwise("key")
    known = values.select("value", kind.alias("kind")).withColumn("canonical", _canonical(F.col("kind"), F.col("value"))).checkpoint()
    real = known.select("kind", F.col("canonical").alias("drawn")).distinct()
    left, done = known, None
    for draw in range(DRAWS):
        tried = left.withColumn("surrogate", _drawn(key, F.col("kind"), F.col("value"), draw))
        tried = tried.withColumn("drawn", _canonical(F.col("kind"), F.col("surrogate")))
        taken = real if done is None else real.unionByName(done.select("kind", "drawn").distinct())
        first = tried.groupBy("kind", "drawn").agg(F.min("canonical").alias("canonical")).join(taken, ["kind", "drawn"], "left_anti")
        good = tried.join(first, ["kind", "drawn", "canonical"], "left_semi")
        done = (good if done is None else done.unionByName(good)).select(*tried.columns).checkpoint()
        left = left.join(done.select("value"), "value", "left_anti").checkpoint()
        if left.isEmpty():
            return done.select("value", "surrogate")
    raise ValueError("more distinct values than surrogates of their format")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text and any others) with personal data in ``text`` replaced.

    E-mail addresses, IPv4 addresses, phone and card numbers, hexadecimal keys and names
    after a title are found in whole texts. Phone numbers need a country code, a leading zero,
    an area code in brackets or a usual grouping: 5551234567, 98765 43210 or 612 345 678 can
    be any number. Texts without any finding, null and empty ones stay as they are. Repeated
    rows and an empty table give as many rows as they had; doc_id only
    has to tell different texts apart. ``key`` is part of the query plan, so keep event logs
    as private as the key.
    """
    has_any = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    whole = F.lit(f"({ANY})")
    touched = docs.filter(has_any).select("doc_id", "text", F.struct("*").alias("all"), F.xxhash64("text").alias("_text"))
    found = touched.select("doc_id", "_text", F.posexplode(F.regexp_extract_all("text", whole)).alias("_at", "value")).distinct().checkpoint()
    chosen = choose_surrogates(found.select("value").distinct(), key)
    lists = found.join(chosen, "value").groupBy("doc_id", "_text").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_at", "surrogate"))), lambda x: x["surrogate"]).alias("_new")
    )
    mended = touched.alias("d").join(
        lists.alias("l"), F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("d._text") == F.col("l._text"))
    )
    text = F.array_join(F.zip_with(F.split("d.text", ANY), "l._new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    columns = [text.alias(c) if c == "text" else F.col(f"d.all.`{c}`") for c in docs.columns]
    return docs.filter(~has_any).unionByName(mended.select(*columns))
