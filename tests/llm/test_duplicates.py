"""Near-duplicate groups and repeated passages against searches of all pairs and windows."""

import numpy as np
import xxhash

from adfeeds.llm import simhash
from adfeeds.llm.repeated_passages import remove_repeated_passages


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_a_comparison_of_all_pairs(docs_of, prose):
    long = prose(1, 400).split()
    near = [" ".join([*long[:i], "other", *long[i + 1 :]]) for i in range(0, 400, 20)]
    texts = [None, "", "A b", "a B", *near, *(prose(i) for i in range(40)), prose(3), " \t\n "]
    prints = [brute_fingerprint(t) for t in texts]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(texts)).collect()}
    assert [int(rows[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    assert [rows[i]["component_id"] for i in range(len(texts))] == brute_groups(prints, 4)
    kept = simhash.keep_first_of_group(docs_of(texts))
    assert {r["doc_id"] for r in kept.collect()} == set(brute_groups(prints, 4)) and kept.columns == docs_of([]).columns


def test_one_row_of_each_group_stays_whatever_the_ids(spark, prose):
    a, b, c, d = (prose(i) for i in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (5, a), (5, c), (None, d), (7, d), (8, d)]
    kept = simhash.keep_first_of_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (5, c), (7, d)], key=str)


def test_large_files_of_close_fingerprints_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    bits = np.random.default_rng(1).integers(0, 12, (300, 3))
    prints = sorted({int(sum(1 << int(b) for b in set(row))) for row in bits} | {(1 << 60) - 1, (1 << 60) + 7})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    group = {p: p for p in prints}
    links = [(r["src"], r["dst"]) for r in simhash.near_links(table, 2).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {k: new if g == old else g for k, g in group.items()}
    assert [prints.index(group[p]) for p in prints] == brute_groups(prints, 2)


def test_no_documents(docs_of, staging):
    assert simhash.near_duplicates(docs_of([])).count() == 0
    assert remove_repeated_passages(docs_of([]), staging).count() == 0


def test_removed_words_equal_a_count_of_all_windows(docs_of, prose, staging):
    shared, window = prose(5, 14), 10
    texts = [
        None, "", "short text", prose(1), prose(1), f"{prose(2)} {shared} {prose(3)}", f"{shared}\n{prose(4)}",
        "la " * 30, "la " * 10, "la " * 9, f"{prose(6, 20)} {prose(6, 20)}", prose(7, 9), prose(7, 9),
    ]
    words = [(t or "").split() for t in texts]
    places = {}
    for i, ws in enumerate(words):
        for k in range(len(ws) - window + 1):
            places.setdefault(tuple(ws[k : k + window]), []).append((i, k))
    gone = {(i, k + j) for at in places.values() if len(at) > 1 for i, k in at for j in range(window)}
    rows = {r["doc_id"]: r for r in remove_repeated_passages(docs_of(texts), staging, window).collect()}
    assert gone and len(rows) == len(texts)
    for i, ws in enumerate(words):
        left = [w for k, w in enumerate(ws) if (i, k) not in gone]
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["kept"]) == (len(ws), len(ws) - len(left), " ".join(left))


def test_passages_go_from_rows_with_null_or_repeated_ids(spark, prose, staging):
    shared = prose(5, 14)
    rows = [(None, f"{shared} {prose(1, 9)}"), (None, prose(2, 9)), (None, None), (3, f"{prose(3, 9)} {shared}"), (3, prose(4)), (4, prose(6)), (4, prose(6))]
    left = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), staging, 14).collect()
    expected = [(None, prose(1, 9)), (None, prose(2, 9)), (None, ""), (3, prose(3, 9)), (3, prose(4)), (4, ""), (4, "")]
    assert sorted(((r["doc_id"], r["kept"]) for r in left), key=str) == sorted(expected, key=str)
