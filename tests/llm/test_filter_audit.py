"""The audit of filters against filters applied one after the other to invented documents."""

import random
import re
from itertools import permutations

from meterlens.llm.filter_audit import audit, masks

FAILS = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
    "D": lambda text, words: re.search(r"[#$%&*|]", text) is not None,
}


def test_audit_matches_filters_applied_in_turn(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([None, "", "a", "b"]), None, "x") for i in range(8)]
    for i in range(8, 150):
        words = [rng.choice(["w", "W", "é"]) + str(rng.randrange(rng.choice([40, 4000]))) for _ in range(rng.choice([3, 199, 200, 260]))]
        rows.append((i, rng.choice([None, "a", "b"]), "\t".join(words) + rng.choice(["", "", " #", " |"]), "x"))
    rows += [(i + 200, "b", rows[i][2], "y") for i in range(0, 150, 3)] + rows[20:30] + [(None, "a", rows[30][2], "z")]
    labels = [(i, rng.choice([0.0, 1.0, None]), rng.choice([0.0, 1.0])) for i in range(0, 300, 2)] + [(None, 1.0, 1.0), (4, 1.0, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mask string")
    known = spark.createDataFrame(labels, "doc_id long, quality double, toxic double")
    found = {(r.part, r.filter_order, r.step): r for r in audit(masks(docs, known)).collect()}

    first = {}
    for i, _, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({x[0] for x in labels if x[0] is not None and x[at] == 1} for at in (1, 2))
    parts = {}
    for i, source, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed = {name for name, fails in FAILS.items() if fails(text or "", words)}
        if i is not None and first[text or ""] < i:
            failed.add("E")
        parts.setdefault(source or "", []).append((failed, i in good, i in toxic))
    assert len(found) == 600 * len(parts)
    for part, documents in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = documents
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing, alone = (sum(test(d[0]) for d in documents) for test in (lambda f: name in f, lambda f: f == {name}))
                expected = (len(left), len(gone), failing - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone))
                assert found[part, "".join(order), step][3:9] == expected
                removed_by[name] += len(gone)
        assert all(r.shapley == removed_by[r.filter_order[r.step - 1]] for r in found.values() if r.part == part)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality double, toxic double")
    assert audit(masks(docs, labels)).count() == 0
