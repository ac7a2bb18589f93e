"""Learned operators on held-out text, and page extraction on pages written for the test."""

import random
import time

import pyarrow as pa

from tillroll.llm import html_text, language_id, toxicity

SYLLABLES = {"aa": ["tha", "ing", "er", "on", "ly"], "bb": ["ción", "ado", "que", "os", "ñe"]}


def invented(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


def test_language_of_held_out_and_mixed_text():
    rng = random.Random(2)
    names = ["aa", "bb"] * 60
    model = language_id.fit([invented(rng, n, 80) for n in names], names)
    texts = [invented(rng, n, 30) for n in names] + [None, "", "12 !?", invented(rng, "aa", 200) + " " + invented(rng, "bb", 20), "ñ"]
    got = [x for found, _ in model.predict(pa.array(texts)) for x in found]
    assert got == [*names, "und", "und", "und", "aa", "bb"]
    assert language_id.fit([], []).predict(pa.array(["a"])).__next__() == (["und"], [0.0])


def test_toxicity_of_held_out_text():
    """The rude word is invented for the test."""
    rng = random.Random(4)
    rows = [(invented(rng, "aa", 60).split(), i % 4 == 0) for i in range(400)]
    for words, toxic in rows:
        if toxic:
            for _ in range(4):
                words[rng.randrange(60)] = "grumblefritz"
    texts, labels = [" ".join(w) for w, _ in rows], [int(t) for _, t in rows]
    model = toxicity.fit(texts[:300], labels[:300], 0.25)
    right = sum((model.score(t.encode()) >= 0.7) == bool(y) for t, y in zip(texts[300:], labels[300:], strict=True))
    assert right >= 95
    assert 0 <= model.score(b"") <= 1 and 0 <= toxicity.fit([], [], 0.0).score(b"a") <= 1


def test_toxicity_by_words_that_only_toxic_texts_repeat():
    """The rude word is invented for the test; every eighth ordinary text holds it once."""
    rng = random.Random(6)
    rows = [(invented(rng, "aa", 60).split(), i % 4 == 0) for i in range(800)]
    for i, (words, toxic) in enumerate(rows):
        for place in rng.sample(range(60), 5 if toxic else i % 8 == 1):
            words[place] = "grumblefritz"
    texts, labels = [" ".join(w) for w, _ in rows], [int(t) for _, t in rows]
    model = toxicity.fit(texts[:600], labels[:600], 0.25)
    right = sum((model.score(t.encode()) >= 0.7) == bool(y) for t, y in zip(texts[600:], labels[600:], strict=True))
    assert right >= 190


def test_more_labels_find_more_toxic_texts():
    """Rude words are invented for the test; each toxic text holds two of sixty."""
    rng = random.Random(9)
    rude = [f"grum{a}{b}" for a in ("blef", "pelk", "dort", "zwim", "quon", "hask") for b in ("a", "itz", "olo", "urr", "en", "ask", "iff", "ops", "ym", "elk")]
    rows = [(invented(rng, "aa", rng.randrange(5, 120)).split(), i % 4 == 0) for i in range(2400)]
    for words, toxic in rows:
        for word in rng.sample(rude, 2 if toxic else 0):
            words[rng.randrange(len(words))] = word
    texts, labels = [" ".join(w) for w, _ in rows], [int(t) for _, t in rows]
    held = [t.encode() for t, y in zip(texts[1600:], labels[1600:], strict=True) if y]
    clean = [t.encode() for t, y in zip(texts[1600:], labels[1600:], strict=True) if not y]
    found, wrong = zip(*((sum(m.score(t) >= 0.7 for t in held) / len(held), sum(m.score(t) >= 0.7 for t in clean) / len(clean))
                         for m in (toxicity.fit(texts[:n], labels[:n], 0.25) for n in (200, 600, 1600))), strict=True)
    assert found[0] <= found[1] + 0.02 and found[1] <= found[2] + 0.02 and found[2] > 0.95 and max(wrong) < 0.02


def test_toxicity_of_tables(spark):
    """Labels for rows that are missing, null, or without text are no obstacle; no label at all scores near 0."""
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "twice the id", "y"), (None, "no id", "z"), (3, "a" * 40000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (9, 1), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_on_tables(docs, labels)
    rows = toxicity.toxicity_scores(docs, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    untrained = toxicity.fit_on_tables(docs, labels.limit(0))
    assert toxicity.without_toxic(docs, untrained).count() == 5 and toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies, sorry.</div><main><h1>A &amp; B</h1><div class=post><p>First, with <b>bold</b>
    text.<p>Second one; it is longer, and it ends.</div><form>Mail <input></form><div id="comments"><p>I disagree, strongly.</p></div></main>
    <script>var a = "<p>no</p>";</script><aside>More, and more.</aside><footer>(c)</footer>"""
    assert html_text.main_text(page) == "A & B\n\nFirst, with bold text.\n\nSecond one; it is longer, and it ends."
    assert [html_text.main_text(x) for x in ("", "<", "<p", "<nav>a</nav>", "plain  text")] == ["", "<", "", "", "plain text"]


def test_names_of_wrappers_do_not_hide_the_article():
    article = "<h1>Title</h1><p>First, with some text; and more of it.</p><p>Second one, which is longer, and it ends.</p>"
    around = '<div class="sidebar"><p>Other news, in short.</p></div>'
    remarks = f'<div id="comments">{"<article class=comment><p>I disagree, strongly, and at length; really.</p></article>" * 9}</div>'
    text = "Title\n\nFirst, with some text; and more of it.\n\nSecond one, which is longer, and it ends."
    for tag, names in (("div", "class='content has-sidebar'"), ("div", "id='main-no-sidebar'"), ("article", "class='post social'"), ("div", "class=post")):
        assert html_text.main_text(f"<body><{tag} {names}>{article}{around}</{tag}>{remarks}</body>") == text
        assert html_text.main_text(f"<body><{tag} {names}>{article}{around}{remarks}</{tag}></body>") == text


def test_quotes_inside_unquoted_values_lose_no_text():
    article = "<p title=it's>First, with some text; and more of it.</p><p alt = 'a>b' lang=\"x>y\">Second one, it's longer, and it ends.</p>"
    assert html_text.main_text(f"<div class=post>{article}</div>") == "First, with some text; and more of it.\n\nSecond one, it's longer, and it ends."
    assert html_text.main_text("<p class=\"open>One, two.</p><p>Three.</p>").endswith("Three.")


def test_deep_pages_take_time_in_proportion():
    def seconds(depth):
        begin = time.process_time()
        text = html_text.main_text("<div class=sidebar>" + "<div>a, b." * depth)
        assert text.count("a, b.") == depth
        return time.process_time() - begin

    seconds(100)
    assert seconds(50_000) < 30 * max(seconds(5_000), 0.05)


def test_pages_with_nulls_and_malformed_markup(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<<p>>< a"), (None, "u", "</div></p><li>x, y."), (3, "u", "<table><td>One, two.<td>Three, four.")]
    rows = html_text.extract_main_text(spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, text int")).collect()
    assert [(r.page_id, r.url) for r in rows] == [p[:2] for p in pages] and all(r.n_chars == len(r.text) for r in rows)
    assert [r.text for r in rows[:2]] == ["", ""] and rows[3].text == "x, y." and rows[4].text == "One, two.\n\nThree, four."
