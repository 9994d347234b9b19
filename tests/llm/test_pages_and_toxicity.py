"""Main text of made-up pages, and a classifier fitted to made-up labelled texts."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from caseflow.llm import html_text, toxicity

PAGE = """<!DOCTYPE html><html><head><title>T{n}</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><script>var t="<p>no</p>";</script><div class="cookie-notice">We use cookies</div>
{main}<aside>Latest</aside><form><p>Your mail</p><input></form><section id="comments"><p>First!</p></section><footer>&copy; {n}</footer></body></html>"""
ARTICLE = "<article><header><h1>Title &amp; {n}</h1></header><p>One <b>bold</b>\n word<br>more<p title='a > b'>Two&nbsp;{n}<ul><li>x<li>y</ul><!-- <p>no</p> --><div class=ad>Buy</div>tail</article>"
DIVS = "<div class='top'><p>Same on all pages</p></div><div id=text><p>Own text {n}</p></div>"


def test_main_text_of_articles_and_of_varying_slots(spark):
    def page(i, host, main):
        return i, f"http://{host}/{i}", PAGE.format(n=i, main=main.format(n=i)), "extra"

    rows = [page(i, "a.example", ARTICLE) for i in range(5)] + [page(i, "B.example", DIVS) for i in range(5, 9)] + [page(9, "a.example", DIVS)]
    rows += [(10, None, None, ""), (11, "odd", "", ""), (12, "x://c", "plain <b text &lt; 3", ""), (13, "http://c.example", "<p>unclosed <i>text", ""), (None, "http://d.example", "<nav>only</nav>", "")]
    rows += [rows[0], (14, "http://e.example/", "<article>" + "<p>long text</p>" * 5000, "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    found = html_text.extract_main_text(df)
    assert found.columns == [*df.columns, "main_text"]
    found = sorted(((r.page_id, r.main_text) for r in found.collect()), key=str)
    article = "Title & {0}\n\nOne bold word more\n\nTwo {0}\n\nx\n\ny\n\ntail"
    expected = [(i, article.format(i)) for i in [0, *range(5)]] + [(i, f"Own text {i}") for i in range(5, 9)] + [(9, "Same on all pages\n\nOwn text 9")]
    expected += [(10, ""), (11, ""), (12, "plain <b text < 3"), (13, "unclosed text"), (None, ""), (14, "\n\n".join(["long text"] * 5000))]
    assert found == sorted(expected, key=str)
    assert html_text.extract_main_text(df.where("false")).count() == 0


def test_classes_share_occurrence_vectors(spark):
    rows = [(f"http://a.example/{i}", f"<body><h1>t</h1><ul>{'<li>x' * i}</ul>{'<hr>' * i}</body>") for i in range(1, 5)]
    classes = html_text.deduce_templates(spark.createDataFrame(rows, "url string, html string")).first()["classes"]
    assert sorted(classes) == [["body", "body>h1", "body>ul"], ["body>hr", "body>ul>li"]]


def test_classes_decide_which_articles_and_texts_are_main(spark):
    """Made-up hosts: comments marked as articles vary in number; a list names the open page beside fixed entries."""
    comments = lambda i: "".join(f"<article><p>Comment {i} {n}</article>" for n in range(i % 4))
    story = "<body><div><article class=story><p>Story {0}</article></div><section>{1}</section>"
    entries = "<body><ul><li>Start<li>Story {0}<li>Imprint</ul>"
    rows = [(i, f"http://a.example/{i}", story.format(i, comments(i))) for i in range(8)] + [(i, f"http://b.example/{i}", entries.format(i)) for i in range(8, 12)]
    rows += [rows[3], rows[3]]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 14 and all(r.main_text == f"Story {r.page_id}" for r in found)


def test_long_broken_pages_take_seconds():
    started = time.monotonic()
    for page in ("<a " * 350_000, "<div>" * 200_000 + "deep", "<div>" * 100_000 + "</p>" * 100_000 + "deep", '<a ">" ' * 150_000):
        assert html_text.main_text(page, [], set()).endswith(("<a", "deep", '">"', '"'))
    assert time.monotonic() - started < 20


def made_up_texts(rng, rows):
    """Insults make a text toxic; one group is named mostly beside insults."""
    words = [f"w{i}" for i in range(300)]
    for i in range(rows):
        toxic = rng.random() < 0.3
        text = rng.choices(words, k=40) + (["Blockheads"] if toxic else [])
        if rng.random() < (0.5 if toxic else 0.02):
            text.append("immigrants")
        rng.shuffle(text)
        yield i, " ".join(text), int(toxic)


def test_swaps_free_groups_from_their_context():
    rows = list(made_up_texts(random.Random(1), 1500))
    texts, labels = [np.array(sorted(toxicity.word_features(t))) for _, t, _ in rows], np.array([y for *_, y in rows])
    fair, unfair = toxicity.fit(texts, labels), toxicity.fit(texts, labels, fairness=0.0)
    for model in (fair, unfair):
        assert model.score("you blockhead") > 0.5 > 0.3 > model.score("w1 w2 w3")
    swap = lambda model: abs(model.score("w1 immigrants") - model.score("w1 refugees"))
    assert swap(fair) < 0.3 * swap(unfair) and fair.score("w1 immigrants") < 0.3


def test_training_and_scoring_tables(spark):
    rows = list(made_up_texts(random.Random(2), 900))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (5000, "", "x")], "doc_id long, text string, _id string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id < 600"))
    found = docs.withColumn("score", toxicity.toxicity_score(docs, model)).join(labels, "doc_id", "left").select("doc_id", "score", labels.toxic).collect()
    assert len(found) == len(rows) + 2 and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.doc_id and 600 <= r.doc_id < 900]
    assert np.mean([(r.score >= 0.3) == (r.toxic == 1) for r in held_out]) > 0.97
    for rest in (labels.where("false"), labels.where("toxic = 0")):
        empty = toxicity.train(docs, rest)
        assert 0 <= docs.select(toxicity.toxicity_score(docs, empty).alias("score")).agg(F.max("score")).first()[0] <= 0.5
