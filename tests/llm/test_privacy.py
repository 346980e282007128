"""Personal data in made-up texts; every address, number and name here is invented."""

from __future__ import annotations

import math
import random
import re
import time
from hashlib import sha256

from salesmart.llm import privacy

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "é mail a.b+c@x-y.example.com_d@e.fr, a@b and @@ x@y.z.", "at 1.2.3.4.5.6.7.8 or 300.1.1.1 or 0255.1.2.3",
    "card 4111 1111-1111 1111 and 4111111111111112 or 5500000000000004", "call +1 (743) 555-3824 now +12 3 or +49.30.1234567-",
    "9" * 30_000 + " x@" + "a." * 9_000 + "b", "1 " * 20_000, "a" * 100_000, "😀 8.8.8.8 😀 c@d.ee",
]


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(digits[::-1])) % 10 == 0


def _expected(text):
    out = []
    for kind, pattern in PLAIN.items():
        if kind == "email" and "@" not in text:
            continue  # the plain pattern is slow on long words
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in privacy.span_digests(docs).collect()}
    for i, text in enumerate(TEXTS):
        want = _expected(text or "")
        assert found[i].spans == want, text[:40]
        assert found[i].base_sha256 == sha256(want.encode()).hexdigest()
    assert found[4].n_card == 2 and found[5].n_phone == 2
    assert privacy.span_digests(docs.limit(0)).count() == 0


def test_terms_that_give_an_entity_away(spark):
    said = ["please ask Quillfeather via {} today", "the office of Quillfeather answers {} daily", "write to {} for Quillfeather please"]
    rows = [(i, t.format("q@office.example")) for i, t in enumerate(said)]
    rows += [(10 + i, f"please write the office today number {i}") for i in range(60)]
    rows += [(100 + i, "a copy with Onceword of r@office.example here") for i in range(5)]  # copies are one context
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert found[0] == "please ask [term] via [email] today"
    assert found[2] == "write to [email] for [term] please"
    assert found[100] == "a copy with Onceword of [email] here"
    assert found[15] == dict(rows)[15]


def test_terms_of_rare_entities(spark):
    rows = [(0, "ask Quillfeather via q1@office.example tonight"), (1, "letters for Quillfeather reach q1@office.example daily"),
            (2, "Brindlewick reads mail to brindlewick@office.example sometimes")]
    far = "please write the office today " * 9
    rows += [(3, f"Dear Larkspurton {far} q2@office.example"), (4, f"q2@office.example {far} yours Larkspurton or LARKSPURTON")]
    rows += [(10 + i, f"please write the office today number {i}") for i in range(400)]
    found = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == "ask [term] via [email] tonight"
    assert found[1] == "letters for [term] reach [email] daily"
    assert found[2] == "[term] reads mail to [email] sometimes"
    assert found[3] == f"Dear [term] {far} [email]"
    assert found[4] == f"[email] {far} yours [term] or [term]"


def test_copies_count_once(spark):
    said = ["ask Quillfeather via {} tonight", "letters for Quillfeather reach {} daily", "mail to {} is read by Quillfeather"]
    rows = [(100 * i + k, t.format("q@office.example")) for i, t in enumerate(said) for k in range(60)]
    rows += [(1000 + i, f"please write the office today number {i}") for i in range(400)]
    found = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {found[k] for k in range(60)} == {"ask [term] via [email] tonight"}


def test_terms_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"word{chr(97 + i)}" for i in range(26)] + ["rarebird", "oddfellow", "lonewolf"]
    people = {"rarebird": "rarebird@one.example", "oddfellow": "x1@two.example", "lonewolf": "+1 743 555 3824"}
    texts = {i: " ".join(rng.sample(words[:26], 6)) for i in range(300)}
    for i in range(0, 40):
        name, value = rng.choice(list(people.items()))
        texts[i] += f" {name} {value}" if i % 5 else f" {value}"
    texts |= {300 + i: texts[i] for i in range(0, 60, 2)}
    distinct = set(texts.values())
    terms = {t: set(re.findall(r"[a-z]\w+", re.sub(r"\S+@\S+", " ", t))) for t in distinct}
    want = {}
    for value in people.values():
        holding = [t for t in distinct if value in t]
        for term in set().union(*(terms[t] for t in holding)):
            named = int(term in re.findall(r"[a-z]\w+", value))
            both, mentions = sum(term in terms[t] for t in holding) + named, len(holding) + named
            n = len(distinct) + named
            # A term counts wherever it stands, also inside an address.
            seen = sum(term in re.findall(r"[a-z]\w+", t) for t in distinct) + named
            score = math.log2(both * n / (mentions * (max(seen, both) + len(distinct) ** 0.2))) / math.log2((n + 1) / mentions)
            if both > 1 and score >= 0.8:
                want.setdefault(value, set()).add(term)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = privacy.find_personal(docs).collect()
    assert want and len(rows) == len(texts)
    for r in rows:
        text = texts[r.id]
        expected = {t for v, ts in want.items() if v in text for t in ts & terms[text]}
        assert {text[t.start:t.end] for t in r.terms or []} == expected


def test_time_is_linear_in_the_matches(spark):
    text = " ".join(f"é name{i} n{i}@office.example" for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, "n5@office.example and name5")], "doc_id long, text string")
    begin = time.monotonic()
    found = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert time.monotonic() - begin < 100  # many minutes if each match copies those before it
    assert found[1].count("[email]") == 100_000 and "@" not in found[1]
    assert found[1].startswith("é name0 [email] é name1 [email]")
