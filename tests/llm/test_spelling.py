import random

from riskloom.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, ratio=5):
    rows = {}
    for w, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(w, o))
        form = others[0][1] if others and -others[0][0] >= ratio * n else None
        rows[w] = [form, None, n, len(others), counts.get(form)]
    for w, row in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {w: tuple(r) for w, r in rows.items()}


def test_same_neighbours_as_comparing_all_words(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choices("abÀ", k=rng.randrange(1, 7))): rng.choice([1, 1, 2, 6, 30, 160, 900]) for _ in range(500)}
    counts |= {"x" * 3000: 5, "x" * 2999: 40, "x" * 1500 + "y" + "x" * 1499: 200, "alone": 3}
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n bigint, id int").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(words).collect()}
    assert got == brute_force(counts)


def test_words_of_documents(spark):
    texts = ["Colour colour, COLOUR\ncolour_colour 7 colour", "color colr ÉTÉS étés Étés", None, "", "1 2 3", "colour colour", "colour colour"]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {
        "colour": 10, "color": 1, "colr": 1, "ÉtÉs": 1, "étés": 1, "Étés": 1}
    rows = spelling.spelling_variants(docs, least_letters=4, least_count=1).collect()
    by_word = {r.word: (r.form, r.root, r.n_near) for r in rows}
    assert by_word["color"] == ("colour", "colour", 2) and by_word["colr"] == (None, "colr", 1)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
