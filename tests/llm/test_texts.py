"""Language, benchmark passages, personal data and preference examples on small tables."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from adfeeds.llm import decontamination, language, preferences, surrogates


def test_languages_of_held_out_texts(spark, docs_of):
    words = {"aa": "tir sol mak ren dup".split(), "bb": "ouve ielo aqua unia eore".split()}
    text = lambda lang, i: " ".join(words[lang][(i * k + k * k + i) % 5] for k in range(1, 40))
    rows = [(text(lang, i), lang) for lang in words for i in range(30)] + [(None, "aa"), ("tir", None), ("123", "cc")]
    known = language.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(known) == ["aa", "bb"]
    texts = [text("aa", 50), text("bb", 51).upper(), None, "", "12 !?", f"{text('bb', 52)} " * 200]
    found = {r["doc_id"]: r["x"] for r in docs_of(texts).select("doc_id", language.identify_language(F.col("text"), known).alias("x")).collect()}
    assert [found[i]["lang"] for i in range(6)] == ["aa", "bb", "und", "und", "und", "bb"]
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[2]["rejected"] and not found[5]["rejected"]
    assert language.learn_dictionaries(spark.createDataFrame([], "text string, lang string")) == {}


def test_any_thirteen_words_with_two_replaced_share_a_seed():
    for other in itertools.combinations(range(13), 2):
        assert any(
            all(p + k not in other for k in places)
            for places in decontamination.masked_places() for p in range(13 - int(places[-1]))
        )


def test_overlaps_tolerate_replaced_words(spark, docs_of, prose):
    item = prose(11, 30)
    ws = item.split()
    changed = " ".join("zzz" if i in (6, 13, 20) else w for i, w in enumerate(ws)).upper()
    half = " ".join("zzz" if i % 2 else w for i, w in enumerate(ws))
    texts = [None, "", prose(1), f"{prose(2)} {item} {prose(3)}", f"{prose(4)} {changed}", " ".join(ws[:13]), half, " ".join(ws[:9])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, item)], "item_id long, text string")
    marked = {r["doc_id"]: r["overlaps"] for r in decontamination.mark_overlaps(docs_of(texts), benchmark).collect()}
    assert {i for i, found in marked.items() if found} == {3, 4, 5}
    assert [tuple(x) for x in marked[3]] == [(7, 80, 30, 30), (10, 80, 30, 30)] and marked[4][0]["n_same"] == 27
    assert decontamination.mark_overlaps(docs_of(texts), benchmark.limit(0)).filter("size(overlaps) > 0").count() == 0


# Invented people and addresses.
PERSONAL = [
    "Mail jo.99@mail.test.org or JO.99@mail.test.org, call +1 (017) 555-7713.", "Host 10.20.30.40 and 10.20.30.41, card 4556737586899855.",
    "Call +1 017 555 7713 today, or jo.99@mail.test.org.", "Mrs Ada Berg met Mr Berg. Госпожа Иванова.", "key 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567.",
    None, "", "Version 1.2.3 of 2024-01-02 costs 1,234,567.", "Host 10.20.30.40 and 10.20.30.41, card 4556737586899855.",
]


def test_surrogates_are_consistent_and_leave_the_rest_alone(docs_of):
    docs = docs_of(PERSONAL)
    result = surrogates.replace_personal_data(docs, "k")
    new = {r["doc_id"]: r["text"] for r in result.collect()}
    assert result.columns == docs.columns and len(new) == len(PERSONAL)
    assert [new[i] for i in (5, 6, 7)] == PERSONAL[5:8] and new[1] == new[8]
    for gone in ("jo.99", "JO.99", "555", "10.20.30", "4556737586899855", "Ada", "Berg", "Иванова", "0a1b2c"):
        assert not any(gone in (t or "") for t in new.values())
    low, high = re.findall(r"\S+@[\w.]*\w", new[0])
    assert low.lower() == high.lower() and low in new[2] and high != low
    assert re.sub(r"\D", "", new[0].split("call ")[1]) == re.sub(r"\D", "", new[2].split(" today")[0])
    assert re.fullmatch(r"Mrs \w+na \w+ner met Mr \w+ner\. Госпожа [А-Я][а-я]+ова\.", new[3])
    assert {r["text"] for r in surrogates.replace_personal_data(docs, "other").collect()} != set(new.values())
    assert surrogates.replace_personal_data(docs.limit(0), "k").count() == 0


# Made-up numbers.
PHONES = [
    "+44 20 7946 0958", "+44 (0)20 7946 0958", "+49 30 1234567", "+49 30/1234567", "06 12 34 56 78", "0612345678", "+34 612 345 678", "+15551234567",
    "(017) 555-7713", "020 7946 0958", "(020) 7946 0958", "03-1234-5678", "(11) 91234-5678", "8 (495) 123-45-67", "912 34 56 78", "138 1234 5678", "0049 30 1234567", "8 495 123 45 67",
    "495 123-45-67", "06\u00a012\u00a034\u00a056\u00a078",
]
NO_PHONES = [
    "01.02.2020 12:30", "2020-01-02 12.30.45", "01/02/2020 1030", "population 612 345 678", "1,234,567", "+1,000,000", "0.0612345678", "3.0612345678",
    "ISBN 0306406152", "Smith (2003) 423 1234-1240", "1999-2000", "+5 points", "id 5551234567", "x0612345678", "10 000 000", "12:30:45", "salary 70000-80000", "120 80 10 20", "(10) 20 30",
]


def test_phone_numbers_of_many_countries_are_replaced(docs_of):
    texts = [f"Call {p}, or write." for p in PHONES] + NO_PHONES + ["Card 4556 7375 8689 9855."]
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs_of(texts), "k").collect()}
    form = lambda text: re.sub("[0-9]", "0", text)
    for i, phone in enumerate(PHONES):
        assert phone not in new[i] and form(new[i]) == form(texts[i]), phone
    assert [new[len(PHONES) + i] for i in range(len(NO_PHONES))] == NO_PHONES
    assert form(new[len(texts) - 1]) == form(texts[-1]) and not re.search("4556|7375|8689|9855", new[len(texts) - 1])
    assert new[0].startswith("Call +44 ") and new[7].startswith("Call +1")


def test_surrogates_stay_distinct_or_fail(spark, monkeypatch):
    values = spark.createDataFrame([(f"{i}@a.b",) for i in range(10)], "value string")
    chosen = surrogates.choose_surrogates(values.filter("value < '6'"), "k").collect()
    assert len({r["surrogate"] for r in chosen}) == 6
    monkeypatch.setattr(surrogates, "DRAWS", 3)
    monkeypatch.setattr(surrogates, "_drawn", lambda key, kind, value, draw: F.lit("same@a.example"))
    with pytest.raises(ValueError, match="more distinct values"):
        surrogates.choose_surrogates(values, "k").collect()


def test_surrogates_do_not_run_out(spark):
    # Made-up surnames and addresses, more than there are surrogates of the shortest form.
    letter = lambda k: F.char(97 + F.floor(F.col("id") / 26**k) % 26)
    names = spark.range(70_000).select(F.concat(F.lit("Mr X"), *map(letter, range(4))).alias("value"))
    mails = spark.range(26 * 26).select(F.concat(letter(0), F.lit("@"), letter(1), F.lit(".cc")).alias("value"))
    chosen = surrogates.choose_surrogates(names.unionByName(mails), "k")
    assert chosen.select("surrogate").distinct().count() == 70_000 + 26 * 26 == chosen.count()


def test_preferences_write_the_shared_turns_once(spark):
    # Invented chat turns.
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 1, "user", "Hi")]
    good = [*start, (1, 2, "assistant", "Hello!"), (2, 0, "user", "Same"), (3, 0, None, None), (None, 0, "user", "x"), (4, 0, "user", "alone")]
    bad = [*start, (1, 2, "assistant", "Go."), (1, 3, "user", "Oh"), (2, 0, "user", "Same"), (3, 0, "user", "")]
    rows = {r["conv_id"]: r for r in preferences.format_preferences(*(spark.createDataFrame(x, schema) for x in (good, bad))).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["prompt"] == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    assert [tuple(s) for s in rows[1]["chosen"]] == [("<|im_start|>assistant\n", False), ("Hello!<|im_end|>\n", True)]
    assert [s["text"] for s in rows[1]["rejected"] if s["learned"]] == ["Go.<|im_end|>\n"] and len(rows[1]["rejected"]) == 4
    assert rows[2]["n_shared"] == 1 and rows[2]["chosen"] == [] == rows[2]["rejected"]
    assert rows[3]["n_shared"] == 0 and rows[3]["prompt"] == ""


def test_very_long_addresses_and_clashing_columns(spark):
    """Made-up addresses of a megabyte, in a table whose columns have the names used inside."""
    long = "ada@" + "berg." * 200_000 + "example"
    rows = [(1, f"Write to {long} or a@b.example.", "x", 1, "y"), (2, "nothing", "x", 2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _text string, _new int, `all` string")
    found = sorted(surrogates.replace_personal_data(table, "made-up key").collect())
    assert found[1] == rows[1] and tuple(found[0])[2:] == rows[0][2:]
    assert found[0]["text"].startswith("Write to ") and "berg.berg" not in found[0]["text"] and "a@b" not in found[0]["text"]
