import re

from riskloom.llm import personal_data

# All names, numbers and keys here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def plain(text):
    return {kind: [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
            for kind, pattern in PATTERNS.items()}


TEXTS = [
    None, "", "nothing here", "é🙂 mail a.b@c.example.org, x@y and a@b.c_d@e.f@g.h", "1.2.3.4.5.6.7.8 and 256.1.1.1 or 01.002.0.255",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111", "+1 (555) 010-9999 and +49 30 1234 5678 90123456 +1-2",
    "0" * 3000 + "." + "1.2.3.4", "a@b" + ".c" * 3000 + " " + "9 " * 4000, " ".join(f"10.0.{i % 300}.1" for i in range(400)), "x" * 50_000 + "@",
]


def test_fixed_shapes_equal_plain_matching(spark):
    docs = spark.createDataFrame([(i, t, "e") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, email string")
    for r in personal_data.find_personal_data(docs).collect():
        assert {k: [(x.start, x.end) for x in r[k]] for k in PATTERNS} == plain(TEXTS[r.doc_id]), r.doc_id


def test_contexts_of_known_keys_find_other_identifiers(spark):
    keys = [f"{i:032x}" for i in range(9)] + ["ZX-889123", "QQ1290001"]
    texts = [f'Some text, access key = "{k}" and more' for k in keys] + ["In the year 12345 nothing happened", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: [x.value for x in r.other] for r in personal_data.find_personal_data(docs).collect()}
    assert rows == {i: [k] for i, k in enumerate(keys)} | {11: [], 12: []}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {i: 'Some text, access key = "[ID]" and more' for i in range(11)} | {11: texts[11], 12: None}


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "to a@b.example from 10.0.0.1!", 4), (1, "to a@b.example from 10.0.0.1!", 4), (None, None, None)],
                                 "doc_id bigint, text string, _text int")
    rows = sorted((tuple(r) for r in personal_data.mask_personal_data(docs).collect()), key=str)
    assert rows == [(1, "to [EMAIL] from [IP]!", 4)] * 2 + [(None, None, None)]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_every_fixed_shape_teaches_contexts(spark):
    known = {"write me at": [f"user.{c}@mail.example" for c in "abcd"], "my host is": [f"10.0.0.{i}" for i in range(4)],
             "please call me": [f"+1 (555) 010-999{i}" for i in range(4)], "paid by card": ["4111 1111 1111 1111", "5500 0000 0000 0004", "4012888888881881"]}
    texts = [f"You can {context} {value} today" for context, values in known.items() for value in [*values, "MEMBER-8891234"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: [x.value for x in r.other] for r in personal_data.find_personal_data(docs).collect()}
    assert rows == {i: ["MEMBER-8891234"] if "MEMBER" in t else [] for i, t in enumerate(texts)}


def test_identifiers_in_lists_at_the_start_and_after_numbers(spark):
    texts = [f"Your customer ID: {i:032x} is new" for i in range(30)]
    more = {"ID: 12345678 is yours": ["12345678"], "user 7 ID: 88812345": ["88812345"], "Population: 12345678": [],
            "The customer ID: AAAA11111, BBBB22222, CCCC33333; then 55555 people": ["AAAA11111", "BBBB22222", "CCCC33333"],
            f"{'x' * 90} ID: 77712345": ["77712345"]}
    docs = spark.createDataFrame(list(enumerate([*texts, *more])), "doc_id bigint, text string")
    rows = {r.doc_id: [x.value for x in r.other] for r in personal_data.find_personal_data(docs).collect()}
    assert {t: rows[i] for i, t in enumerate(more, len(texts))} == more
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[30] == "ID: [ID] is yours" and masked[33] == "The customer ID: [ID], [ID], [ID]; then 55555 people"
