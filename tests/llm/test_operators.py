"""Text operators on small made-up texts: direct readings of the definitions, round trips and held-out accuracy."""

import os
import random
import re

import numpy as np
import pytest

from flowscope.llm import decontamination, html_extraction, language_id, pii, quality_rules, sentencepiece_sampling, toxicity


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    """The odd texts with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 7) for i, t in odd_texts] + [(1, None, None, None), (None, "again", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, score int").repartition(3)


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_sampled_pieces_decode_to_the_text_and_repeat(spark, docs, pieces):
    first = {(r.doc_id, r.text): r for r in sentencepiece_sampling.encode(docs, pieces).collect()}
    assert all(r.decoded == (t or "") and r.n_pieces == len(r.piece_ids) for (_, t), r in first.items())
    again = {(r.doc_id, r.text): r.piece_ids for r in sentencepiece_sampling.encode(docs.repartition(1), pieces).collect()}
    assert again == {k: r.piece_ids for k, r in first.items()}
    other = {(r.doc_id, r.text): r.piece_ids for r in sentencepiece_sampling.encode(docs, pieces, seed=1).collect()}
    assert other != again


def test_pieces_are_drawn_by_their_weights(pieces):
    lattice = sentencepiece_sampling.PieceLattice(open(pieces, "rb").read())
    index = {p: i for i, p in enumerate(lattice.pieces)}
    word, ways = "▁then", {}

    def cut(at, done, weight):
        if at == len(word):
            ways[done] = weight
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in index:
                cut(end, (*done, index[word[at:end]]), weight * lattice.weight[index[word[at:end]]])
    cut(0, (), 1.0)
    n = 40_000
    drawn = [tuple(x.tolist()) for x in lattice.sample(["then"] * n, np.arange(n, dtype=np.uint64))]
    for way, weight in ways.items():
        share = weight / sum(ways.values())
        assert abs(drawn.count(way) / n - share) < 0.012


def plain_leaks(text, items, window=13):
    def split(t):
        return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        item_words = split(item_text)
        size = min(window, len(item_words))
        for k in range(len(item_words) - size + 1) if size else ():
            for s in range(len(words) - size + 1):
                if words[s:s + size] == item_words[k:k + size]:
                    hit.update(range(s, s + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [1_000_000, 30])
def test_benchmark_leaks(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    rng = random.Random(3)

    def say(n):
        return " ".join(rng.choice("the of a and to in is it été 7x".split()) for _ in range(n))
    items = [(1, say(40)), (2, say(13)), (3, "short Item, here"), (4, ""), (5, None), (6, say(12)), (1, "it is")]
    items.append((7, items[0][1][30:]))
    texts = [None, "", say(200), items[0][1].upper(), f"x {items[1][1]} y", "a short ITEM here!", f"{say(30)} {items[0][1][10:90]} {say(400)}", items[5][1]]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    for r in found:
        n, hit, names = plain_leaks(r.text, items)
        assert (r.n_words, sum(b - a for a, b in r.leak_spans), r.leak_items) == (n, hit, names)
        assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_cutting_leaks_leaves_other_words():
    assert decontamination.cut_spans("One, two three. Four!", [[1, 3]]) == "One, . Four!"


def test_language_models_tell_languages_apart(spark):
    rng = random.Random(4)
    stems = {"xx": ["ka", "lo", "mir", "tas"], "yy": ["bre", "un", "oche", "vil"]}

    def say(lang, n):
        return " ".join("".join(rng.choice(stems[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    train = spark.createDataFrame([(lang, say(lang, 60)) for lang in stems for _ in range(20)] + [(None, "x"), ("xx", None)], "lang string, text string")
    model = language_id.fit(train)
    rows = [(lang, say(lang, 8)) for lang in stems for _ in range(50)] + [("und", None), ("und", ""), ("und", "12 !?")]
    found = language_id.identify(spark.createDataFrame(rows, "want string, text string"), model).collect()
    assert all(r.want == r.lang_pred and r.rejected == (r.want == "und") and 0 <= r.score <= 1 for r in found)
    strange = language_id.identify(spark.createDataFrame([("qzxw jjqg zzpw qqkx " * 10,)], "text string"), model).first()
    assert strange.rejected and strange.lang_pred in stems


def test_kneser_ney_probabilities_sum_to_one(spark):
    model = language_id.fit(spark.createDataFrame([("xx", "abracadabra banana")], "lang string, text string"))
    assert np.allclose(np.exp(model.lower[0]).reshape(-1, 64).sum(axis=1), 1, atol=1e-4)
    for context in {int(c) // 64 for c in model.codes}:
        codes = context * 64 + np.arange(64)
        worth = model.context[0][context] + model.lower[0][codes % 64**3]
        seen = np.isin(codes, model.codes)
        worth[seen] = model.seen[0][np.searchsorted(model.codes, codes[seen])]
        assert abs(np.exp(worth).sum() - 1) < 1e-4


def test_patterns_of_personal_data():
    # Addresses and numbers are made up for the test.
    text = "a.b@x-y.example.org 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-2000 +12 34 @x"
    found = [(k, text[a:b]) for k, a, b in pii.pattern_spans(text)]
    assert found == [("email", "a.b@x-y.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2000")]
    assert pii.mask(text[:30], pii.pattern_spans(text)[:1]) == "<email>" + text[19:30]


def test_tagger_learns_spans_that_patterns_miss(spark):
    # Numbers are made up for the test.
    rng = random.Random(8)

    def number():
        return f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(f"please call me at {number()} before {rng.choice(['noon', 'lunch', 'ten'])} or room {rng.randint(1, 99)} will close",) for _ in range(300)]
    tagger = pii.train(spark.createDataFrame(rows, "text string"))
    texts = [(f"please call me at ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)} before noon",) for _ in range(20)]
    clean = [("room 12 will close at 10",), (None,), ("",)]
    chars, tags = pii.training_windows([r[0] for r in rows])
    assert len(chars) >= 300 and tagger.gradients(chars.T, tags.T)[0] < 0.5, "the tagger hasn't learned its own training windows"
    tagged = pii.tagged_spans([t for t, in texts], tagger)
    assert sum(len(x) == 1 for x in tagged) >= 15, f"the tagger is sure of too little: {tagged}"
    found = pii.find_personal_data(spark.createDataFrame(texts + clean, "text string"), tagger).collect()
    assert sum(len(r.spans) == 1 and not r.pattern_spans for r in found[:20]) >= 15
    assert not any(r.spans for r in found[20:])
    assert pii.train(spark.createDataFrame([("no data",)], "text string")) is None


def test_tagger_finds_rewritten_data_in_long_texts(spark):
    # Names, addresses and numbers are made up for the test.
    rng = random.Random(5)
    words = "the report of our meeting was sent to all partners who had asked for it in spring".split()

    def text(datum, n):
        return " ".join([*rng.choices(words, k=n), datum, *rng.choices(words, k=n), f"on day {rng.randint(1, 28)}"])

    def address():
        return f"{rng.choice(['anna', 'bo', 'carla'])}.{rng.choice(['lindqvist', 'moreau'])}.{rng.choice(['accounting', 'sales'])}@mail{rng.randint(1, 9)}.example.org"
    # One very long text, as often as all others together, must neither be left out nor crowd them out.
    long = " ".join(text(address(), 200) for _ in range(150))
    tagger = pii.train(spark.createDataFrame([(long,)] * 50 + [(text(address(), 20),) for _ in range(50)], "text string"))
    data = [address().replace("@", " @ ") for _ in range(20)]
    texts = [text(x, 3000) for x in data]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), tagger).collect()
    assert sum([texts[r.id][s.start:s.end] for s in r.spans] == [data[r.id]] for r in found) >= 15
    assert not any(pii.tagged_spans([text("nothing", 500) for _ in range(20)], tagger))


def test_stretches_reach_the_ends_of_words():
    for text in ("", "no data", "1", "a" * 300 + "1" + "b" * 300, "firstname.lastname.of.the.whole.department @ host " + "x " * 90 + "7"):
        wanted = set()
        for at in (i for i, c in enumerate(text) if c in "0123456789@"):
            low, high = max(0, at - pii.CONTEXT), min(len(text), at + 1 + pii.CONTEXT)
            while low > max(0, at - pii.CONTEXT - pii.WORD) and not text[low - 1].isspace():
                low -= 1
            while high < min(len(text), at + 1 + pii.CONTEXT + pii.WORD) and not text[high].isspace():
                high += 1
            wanted |= set(range(low, high))
        assert {i for a, b in pii.stretches_to_read(pii._classes(text)) for i in range(a, b)} == wanted


def test_text_statistics(spark, odd_texts):
    found = quality_rules.with_statistics(spark.createDataFrame(odd_texts, "doc_id long, text string")).collect()
    texts = dict(odd_texts)
    for r in found:
        text = texts[r.doc_id] or ""
        words = re.findall("[^\\x20\\x09-\\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 1000 else None
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert repeated is None or r.n_repeat_words == len(repeated)


def test_decision_list_is_one_spark_expression(spark):
    rng = np.random.default_rng(0)
    n = 3000
    values = {k: rng.random(n) for k in quality_rules.FEATURES}
    bad = (values["symbols_per_word"] > 0.8) | (values["upper_case_share"] > 0.7) & (values["digit_share"] < 0.3)
    rules = quality_rules.learn_rules(values, bad)
    covered = np.any([quality_rules._covers(r, values) for r in rules], axis=0)
    assert (covered == bad).mean() > 0.97
    counts = dict.fromkeys(quality_rules._COUNTS, 20) | {"n_symbols": 40}
    row = spark.createDataFrame([counts])
    assert quality_rules.judge(row, [[("symbols_per_word", ">=", 2.0)]]).select("rule").first()[0] == 1
    assert quality_rules.judge(row, []).select("rule").first()[0] is None


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(6)
    # Invented words stand for insults.
    bad, good = ["grobnak", "grobnish", "vilzot", "smurch"], [f"{a}{b}" for a in ("ta", "re", "mo", "li", "su") for b in ("ner", "pas", "lin", "dor", "vek")]

    def say(toxic):
        return " ".join([rng.choice(good) for _ in range(30)] + ([rng.choice(bad) for _ in range(2)] if toxic else []))
    train = [(say(i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(None, 1), ("x", None)]
    weights = toxicity.fit(spark.createDataFrame(train, "text string, toxic int"))
    rows = [(say(i % 2), i % 2) for i in range(100)] + [(None, 0), ("", 0)]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "text string, want int"), weights).collect()
    assert sum(r.predicted == r.want for r in found) >= 100
    assert toxicity.fit(spark.createDataFrame([], "text string, toxic int"))[""] < 0


def test_few_labels_dont_turn_chance_words_against_clean_texts(spark):
    rng = random.Random(7)
    # Invented words; one stands for an insult. Long texts share many rare words by chance.
    words = ["".join(rng.choice("abdeglmnoprstu") for _ in range(7)) for _ in range(1500)]

    def say(toxic):
        return " ".join(rng.choices(words, k=150) + ["grobnak"] * toxic)
    copied = say(1)
    train = [(say(i % 7 == 0), int(i % 7 == 0)) for i in range(300)] + [(copied, 1)] * 20
    weights = toxicity.fit(spark.createDataFrame(train, "text string, toxic int"))
    rows = [(say(i % 2), i % 2) for i in range(100)] + [(copied.replace("grobnak", ""), 0)]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "text string, want int"), weights).collect()
    assert [r.predicted for r in found] == [r.want for r in found]


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body class="home"><nav><ul><li><a href="/a">Menu</a></ul></nav>
    <div class="cookie-notice">We use <b>cookies</b></div><article><h1>Head &amp; tail</h1><p>One<br>two  &lt;three&gt;<script>var x = "</p>";</script>
    <div class=ad>Buy</div><form><input name="q">Search</form><p>Four<!-- <p>no</p> --></p><ul><li>Five</li></ul></article>
    <section id="comments"><p>I disagree</p></section><aside>More</aside><footer>&copy; us</footer>"""
    want = "Head & tail\n\nOne two <three>\n\nFour\n\nFive"
    rows = [(1, page, "own"), (2, None, None), (3, "", None), (4, "<nav>Menu</nav>", None), (5, "<p>Plain text", None)]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [(r.text, r.n_chars) for r in found] == [(x, len(x)) for x in (want, "", "", "", "Plain text")]


STORY = "A sentence of the story that goes on for quite a while. " * 5


def test_main_text_outside_marked_articles():
    page = f'<div class="post">{STORY}</div><article class="card">Teaser</article>'
    assert html_extraction.main_text(page) == f"{STORY.strip()}\n\nTeaser"


@pytest.mark.parametrize("page", [
    "<p class=notice>Cookies<p>Text", "<ul><li class=ad>Buy<li>Text</ul>", "<dl><dt class=ad>Buy<dd>Text</dl>",
    "<table><tr><td class=ad>Buy<td>Text</table>", "<table><tr class=ad><td>Buy<tr><td>Text</table>", "<div><p class=ad>Buy</div>Text",
    "<div><span class=ad>Buy</div>Text", "<head><title>T</title><body>Text", "<head><meta charset=utf-8>Text", "<svg/>Text",
    "<div class=ad><div>Buy</div><p>Now</div>Text", "<div class=has-sidebar>Text</div>", "<a class=ad><h3>Buy</h3></a>Text"])
def test_furniture_ends_where_html_ends_it(page):
    assert html_extraction.main_text(page) == "Text"


def test_names_inside_articles():
    page = """<article><h2 id="related-work">Related work</h2><section id="social-impact"><p>Impact</p></section><p class="search-tree">Trees</p>
    <div class="related-posts">More</div><div class="share">Share</div><section id="comments">No!</section></article><div id="site-footer">Us</div>"""
    assert html_extraction.main_text(page) == "Related work\n\nImpact\n\nTrees"


@pytest.mark.parametrize("title", ["h1", "div"])
def test_short_lines_beside_furniture_stay(title):
    page = f"""<{title}>Short title</{title}><div class="share">Share</div><p>{STORY}</p><div class="ad">Buy</div><p>One.</p><p>Two.</p>
    <div class="ad">Buy</div><p>The end.</p>"""
    want = "\n\n".join(["Short title", STORY.strip(), "One.", "Two.", "The end."])
    assert html_extraction.main_text(page) == want
    if title == "h1":  # a heading shows where the text begins
        assert html_extraction.main_text(f"<div>Log in</div><nav>Menu</nav>{page}") == want


@pytest.mark.parametrize("text", [f"<div>{STORY}</div>", f"<article><p>{STORY}</p></article>", f"<h1>{STORY}</h1>", f"<p>{STORY}</p><p>{STORY}</p><p>The end.</p>"])
def test_menus_and_footers_without_names_go(text):
    want = html_extraction.main_text(text)
    assert want.startswith(STORY.strip())
    menu = "<div>Home</div><div>Login</div><div>News and more</div>"
    links = "<h3>Read on</h3><ul><li><a href=/1>A story about something else entirely, which is long.</a><li><a href=/2>Another.</a></ul>"
    footer = "<div>Copyright 2024 by Example</div><div>Terms</div><div>Privacy</div>"
    for page in (menu + text, text + footer, menu + text + footer, text + links, menu + text + links + footer, text + "<div>&copy; Example</div>"):
        assert html_extraction.main_text(page) == want


def test_links_within_text_and_named_anchors_stay():
    page = f"<a name=top><p>{STORY}</p><p><a href=/x>See there.</a></p><p>Red apples</p><p>{STORY}"
    assert html_extraction.main_text(page) == "\n\n".join([STORY.strip(), "See there.", "Red apples", STORY.strip()])
    assert html_extraction.main_text("<p>Red apples</p><p>Green pears</p>") == "Red apples\n\nGreen pears"


def test_empty_tables(spark, docs, pieces):
    none = docs.limit(0)
    assert sentencepiece_sampling.encode(none, pieces).count() == 0
    assert language_id.identify(none, language_id.fit(none.withColumn("lang", none.text))).count() == 0
    assert pii.find_personal_data(none, None).count() == 0
    assert decontamination.find_leaks(none, none, item_col="doc_id").count() == 0
    assert decontamination.find_leaks(docs, none, item_col="doc_id").where("contaminated").count() == 0
    assert quality_rules.judge(quality_rules.with_statistics(none), []).count() == 0
