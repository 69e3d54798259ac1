import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, sentence
from tripyard.llm import language, neighbours
from tripyard.llm.main_text import extract_main_text, main_text

LONG = "This paragraph is long enough to count, has commas, and tells a story about rivers. "


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
      <header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><script>var t = "</p>";</script>
      <div class="ad">Buy now, cheap, good, and so on.</div>
      <article class="post"><h1>Rivers &amp; stones</h1><p>{LONG * 3}&eacute;<br>x <a href="a>b">link</a>
      <p>Short.<ul><li>one<li>two</ul><aside>Aside</aside><div id="notice-1">Notice</div><form>Name <input></form></article>
      <section id="comments"><p>{LONG * 5}</p></section><div class="sidebar"><p>{LONG}</p></div><footer>&copy; me</footer>"""
    assert main_text(page).split("\n") == ["Rivers & stones", LONG * 3 + "é x link", "Short.", "one", "two"]


def test_best_block_without_an_article_element():
    page = f"""<div id=top><a href=1>One link</a> <a href=2>Another link, with words</a></div><div><h2>Title</h2>
      <div class=text><p>{LONG * 2}</p><p>{LONG}</p><p>End.</p></div><div><a href=3>{LONG * 4}</a></div></div>"""
    assert main_text(page).split("\n") == ["Title", (LONG * 2).strip(), LONG.strip(), "End."]


@pytest.mark.parametrize("icon", [
    '<svg class="a>b" />', "<svg/>", "<math />", '<svg-icon name="x"></svg-icon>', "<title-bar>", "<object-list/>",
    "<svg><path d='M0'>", "<svg><title>Icon</title><foreignObject><div>Label</div></foreignObject></svg>"])
def test_icons_do_not_swallow_the_article(icon):
    page = f"<body><div>{icon}<p>{LONG}</p><p>{LONG * 2}</p><svg><text>Axis</text></svg><p>End.</p></div>"
    assert main_text(page).split("\n") == [LONG.strip(), (LONG * 2).strip(), "End."]


@pytest.mark.parametrize("attributes, kept", [
    ('data-title="Hidden treasures of Rome"', True), ('title="a hidden valley"', True), ("title='the class=ad story'", True),
    ("data-hidden x-class=ad", True), ("title=hidden", True), ("hidden", False), ('title="a" HIDDEN=""', False),
    ("title = 'b'class = ad", False), ('style="display: none"', False), ("aria-hidden=true", False)])
def test_only_whole_attribute_names_count(attributes, kept):
    page = f"<body><div><p>{LONG}</p><p {attributes}>{LONG * 2}</p></div>"
    assert main_text(page).split("\n") == [LONG.strip()] + [(LONG * 2).strip()] * kept


def test_names_do_not_drop_the_article():
    widget = '<div class="elementor-widget elementor-widget-{}"><div class="elementor-widget-container">{}</div></div>'
    page = "<body><div>" + widget.format("heading", "<h2>Title</h2>") + widget.format("text", f"<p>{LONG * 3}<p>{LONG}") + \
        widget.format("sidebar", f"<p>{LONG}") + f'</div><div id="comments"><p>{LONG * 6}</p></div>'
    assert main_text(page).split("\n") == ["Title", (LONG * 3).strip(), LONG.strip()]
    page = f"""<article class="post category-social"><p>{LONG * 2}</p><div class="share">Share this, with friends, today</div>
      </article><ol class="comment-list"><li class="comment"><article class="comment-body"><p>{LONG * 9}</p></article></ol>"""
    assert main_text(page) == (LONG * 2).strip()


def test_article_in_several_containers():
    page = f"""<body><div class=menu><a href=1>{LONG}</a></div><h1>Title</h1><div>{f"<p>{LONG * 3}</p>" * 6}</div>
      <div class=ad>Buy now, cheap, good, and so on.</div><h2>Then</h2><div><p>{LONG * 3}</p></div><p>Short end.</p>
      <div><ul><li><a href=2>One more page to read</a><li><a href=3>Another</a></ul></div>"""
    part = (LONG * 3).strip()
    assert main_text(page).split("\n") == ["Title", *[part] * 6, "Then", part, "Short end."]


def test_plain_footers_and_notices_go():
    article = f"<h1>Title</h1><div>By Ann</div>{f'<p>{LONG * 3}</p>' * 4}<div>A short part.</div><p>End.</p>"
    page = f"""<body><div>Free delivery, this week only, on all orders.</div><div>{article}</div>
      <div><h3>Opening hours</h3><p>Monday to Friday, 9 to 5</p></div><div><p>Copyright 2024 The Bakery, all rights reserved.</p></div>"""
    expected = ["Title", "By Ann", *[(LONG * 3).strip()] * 4, "A short part.", "End."]
    assert main_text(page).split("\n") == expected
    wrapped = "".join(f"<div><p>{text}</p></div>" for text in (LONG * 2, LONG, LONG * 2, "The end."))
    assert main_text(f"<body>{wrapped}").split("\n")[-1] == "The end."


@pytest.mark.parametrize("unit", ["<div>", "<svg ", '<a "', '<a">"', "<div></p>", "<li><ul><div>", '<svg a">"</p ">"', '<p a">"'])
def test_broken_pages_take_time_in_proportion(unit):
    started = time.process_time()
    assert main_text(f"<p>{LONG}</p>" + unit * (300_000 // len(unit))).startswith(LONG.strip())
    assert time.process_time() - started < 10  # quadratic work would take minutes


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>x < y<p>z", "<!-- only a comment", "<nav>menu</nav>", "<p>" * 3000 + "deep",
             "<div>" * 3000 + "deep"]
    rows = extract_main_text(spark.createDataFrame(
        [(i, h, "old") for i, h in enumerate(pages)], "page_id int, html string, text string")).orderBy("page_id").collect()
    assert [r["text"] for r in rows] == ["", "", "plain text", "x < y\nz", "", "", "deep", "deep"]
    assert [r["n_chars"] for r in rows] == [len(r["text"]) for r in rows]


# Two made-up languages that share an alphabet.
SYLLABLES = {"aa": "ka lo mi ren tu".split(), "bb": "sko var ent ild dan".split()}


def speech(lang: str, seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rows = [(i, speech(lang, i, 30), lang) for i in range(400) for lang in ("aa", "bb")]
    rows = [(n, text, lang) for n, (_, text, lang) in enumerate(rows)] + [(9000, None, "aa"), (9001, "x", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(speech("aa", 5000, 5), "aa"), (speech("bb", 5001, 5), "bb"), (speech("aa", 5002, 30_000), "aa"),
           (speech("bb", 5003, 40).upper() + " 12!", "bb"), (None, "und"), ("", "und"), ("12 % !", "und"), ("\u0301 \u0300", "und")]
    asked = spark.createDataFrame([(*row, "old") for row in new], "text string, truth string, score string")
    found = language.identify_languages(asked, model).collect()
    assert [r["lang_pred"] for r in found] == [r["truth"] for r in found]
    assert [r["rejected"] for r in found] == [False] * 4 + [True] * 4
    assert all(0 <= r["score"] <= 1 for r in found)
    foreign = spark.createDataFrame([("щу".join("ъыэ" * 30),)], "text string")
    assert language.identify_languages(foreign, model).first()["rejected"]


@pytest.mark.parametrize("texts", [20, 200])
def test_unlearned_languages_are_rejected_at_any_length(spark, texts):
    rows = [(speech(lang, i, 30), lang) for i in range(texts) for lang in ("aa", "bb")]
    rows[7] = ("щу".join("ъыэ" * 30), "bb")  # made up: a text with the wrong label
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.learn_languages(labelled)
    other = "".join(speech("aa", 1, 20_000)[::-1])  # made up: the letters of a known language in another order
    asked = spark.createDataFrame([(t,) for t in (other, other[:300], speech("aa", 9000, 20_000), speech("bb", 9001, 40))],
                                  "text string")
    assert [r["rejected"] for r in language.identify_languages(asked, model).collect()] == [True, True, False, False]


def test_no_labelled_text_means_unknown(spark):
    model = language.learn_languages(documents(spark, [None]))
    assert language.identify_languages(documents(spark, ["abc"]), model).first()["lang_pred"] == "und"


def test_character_probabilities_sum_to_one():
    codes = language.padded(language.letters(speech("aa", 1, 500)))
    rows, times = np.unique(language.sequences(codes, language.ORDER), axis=0, return_counts=True)
    model = language.LanguageModel({"aa": (rows, times)})
    seen = np.unique(codes)
    context = codes[100:100 + language.ORDER]
    total = sum(2 ** model._block(np.append(context, c).astype(np.uint32))[0, 0] for c in seen)
    assert 0.99 < total < 1.001


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.normal(size=(900, 12)), np.repeat(draw.normal(size=(1, 12)), 300, 0),
                              draw.integers(-1, 2, (60, 12)).astype(float)])
    vectors[(vectors == 0).all(1)] = 1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 12), (5040, [math.nan] * 12), (5060, [None] * 12), (5080, [1.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).collect():
        found.setdefault(r["query_id"], []).append(r)
    assert set(found) == set(range(0, len(vectors), 20))
    hits = 0
    for query, answer in found.items():
        scores = vectors @ vectors[query]
        ids = [i for i in np.lexsort((np.arange(len(vectors)), -scores.round(9))) if i != query][:10]
        answer.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in answer] == list(range(1, 11))
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in answer)
        hits += len({r["vec_id"] for r in answer} & set(ids))
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest_vectors(table.where("vec_id > 4999"), F.lit(True)).where("query_id != 5080").count() == 0


def test_pipeline_stages_keep_clean_documents(spark):
    texts = [sentence(i, 80) for i in range(60)] + [sentence(3, 80), None, "", "12 !"]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text").cast("bigint"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == [*documents(spark, []).columns, "n_chars"]
    assert sorted(r["doc_id"] for r in docs.select("doc_id").collect()) == list(range(60))
    packed = corpus_pipeline.STAGES[3][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == 60


def test_pipeline_keeps_columns_named_like_its_own(spark):
    texts = [sentence(i, 60) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), i / 7, f"pred {i}", -i) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                 "Score double, lang_pred string, n_dropped bigint")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
    rows = docs.collect()
    assert len(rows) > 30 and docs.columns[5:] == ["Score", "lang_pred", "n_dropped"]
    assert all((r.Score, r.lang_pred, r.n_dropped) == (r.doc_id / 7, f"pred {r.doc_id}", -r.doc_id) for r in rows)
