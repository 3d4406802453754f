import re

from roadpulse.llm.secrets import find_secrets, mask_secrets, spans_text

# All credentials here are made up for the test.
HEX = "0123456789abcdef" * 2
TEXTS = [
    f'é\U0001f600 token = "{HEX}ab" then PASSWORD: short and Secret=longenough1', "api_key:abc password: token: abcdefgh12",
    "AKIA" + "A1" * 8 + " AKIAAKIA" + "B" * 8 + " AKIA123", HEX + HEX + " " + HEX[:-1] + "g" + HEX,
    "", None, "nothing here", "passwd='" + "x" * 9 + "'" * 3 + "token==" + "y" * 8, (f"token={HEX} " + "word " * 20) * 200,
]
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
}


def expected(text):
    spans = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        flags = re.IGNORECASE | re.ASCII if kind == "assign" else 0
        spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "", flags)
                  if len(m[group]) >= least]
    return ",".join(s for *_, s in sorted(spans))


def test_base_spans_match_a_plain_search(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, base string")
    rows = find_secrets(documents).select("document", spans_text("base").alias("spans")).collect()
    assert {r.document.doc_id: r.spans for r in rows} == {i: expected(t) for i, t in enumerate(TEXTS)}
    assert find_secrets(documents.limit(0)).count() == 0


def test_weak_parts_need_each_other(spark):
    key, far = "aB3" * 8, "word " * 80
    texts = [f"login: anna {key} https://db.example.com/x", f"login: anna {far} {key}", key, "login: anna",
             f"AKIA{'Z9' * 8} {key}", f"https://db.example.com/x {key}"]
    rows = find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert [[s.kind for s in r.linked] for r in sorted(rows, key=lambda r: r.document.doc_id)] == [
        ["user", "key", "endpoint"], [], [], [], ["key"], ["endpoint", "key"]]


def test_endpoints_complete_keys_and_hold_logins(spark):
    key = "aB3" * 8  # made up, like the passwords
    texts = [f"https://api.example.com/v1 Authorization: Bearer {key}", "to postgres://app:Pa55@word@host/db now",
             "redis://:Pa55word@host", f"see https://example.com/{key} only", "http://host:8080/a@b"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_secrets(documents).select("document.doc_id", spans_text("linked").alias("spans")).collect()
    assert [r.spans for r in sorted(rows)] == [
        "endpoint:0:26,key:49:73", "endpoint:3:35,user:14:17,password:18:27", "endpoint:0:22,password:9:17", "", ""]
    assert [r.text for r in sorted(mask_secrets(documents).collect())] == [
        "https://api.example.com/v1 Authorization: Bearer [SECRET]", "to postgres://[SECRET]:[SECRET]@host/db now",
        "redis://:[SECRET]@host", *texts[3:]]


def test_masking_takes_secrets_and_nothing_else(spark):
    key = "aB3" * 8
    texts = TEXTS + [f"login: anna {key} ok", f"plain {key}"]
    documents = spark.createDataFrame([(i, t, len(t or ""), "s") for i, t in enumerate(texts)],
                                      "doc_id long, text string, n_chars long, base string")
    masked = mask_secrets(documents)
    assert masked.dtypes == documents.dtypes
    rows = {r.doc_id: r for r in masked.collect()}
    assert len(rows) == len(texts)
    assert all(expected(r.text) == "" and r.n_chars == len(r.text or "") for r in rows.values())
    assert rows[0].text == 'é\U0001f600 token = "[SECRET]" then PASSWORD: short and Secret=[SECRET]'
    assert rows[len(TEXTS)].text == "login: anna [SECRET] ok"
    for i in (4, 5, 6, len(TEXTS) + 1):
        assert rows[i].text == texts[i]


def test_long_texts_full_of_secrets(spark):
    # A made-up log; its time must not grow with the square of the secrets.
    lines = [f"login: anna token={i:032x} aB3{i:021d} https://db.example.com/{i}\n" for i in range(10_000)]
    documents = spark.createDataFrame([(1, "".join(lines))], "doc_id long, text string")
    row = find_secrets(documents).select(spans_text("base").alias("spans"), "linked").first()
    assert row.spans == expected("".join(lines))
    kinds = [s.kind for s in row.linked]
    assert {k: kinds.count(k) for k in set(kinds)} == dict.fromkeys(("user", "key", "endpoint"), 10_000)
    masked = mask_secrets(documents).first().text
    assert masked == "".join(f"login: anna token=[SECRET] [SECRET] https://db.example.com/{i}\n" for i in range(10_000))


def test_copies_of_a_key_in_a_path_are_masked(spark):
    key, far = "aB3" * 8, "word " * 80  # made up
    documents = spark.createDataFrame([(1, f"login: anna {key} {far}https://example.com/{key}/x")], "doc_id long, text string")
    assert mask_secrets(documents).first().text == f"login: anna [SECRET] {far}https://example.com/[SECRET]/x"
