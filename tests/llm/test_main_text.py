"""Blocks of lenient HTML, and main text found by a model trained on pages built here."""

import time
from itertools import product

import numpy as np

from dimweave.llm import main_text
from dimweave.llm.html_blocks import read_blocks


def texts(page):
    return [block.text for block in read_blocks(page)]


def test_blocks():
    page = """<!DOCTYPE html><title>No</title><style>p{}</style><body class="x>y">
    <p>One &amp; <b>two<br>three</b>\n four<p>Five&nbsp;6 &lt;b&gt;
    <script>var t = "</p><p>no";</script><!-- <p>no</p> --><ul><li>a<li>b 1 < 2</ul>
    <textarea><p>no</textarea><div>c<span>d</span></div>&copy; e"""
    assert texts(page) == ["One & two three four", "Five 6 <b>", "a", "b 1 < 2", "cd", "© e"]


def test_only_elements_with_an_end_tag_hide_text():
    # The broken markup is made up for this test.
    for tag in ("svg", "object", "select", "noscript", "template"):
        assert texts(f"<p>a<{tag} x='1'>no</{tag}> b<p>c") == ["a b", "c"]
        assert texts(f"<p>a<{tag}><p>b<p>c") == ["a", "b", "c"]
        assert texts(f"<p>a<{tag}><p>b<{tag}>no</{tag}><p>c") == ["a", "b", "c"]
    for tag in ("svg", "object", "template"):
        assert texts(f"<p>a<{tag}>no<{tag}>no</{tag}>no</{tag}> b") == ["a b"]
    assert texts('<p>a<svg class="x" /> b<p>c<svg/><p>d<svg>no</svg>') == ["a b", "c", "d"]
    assert texts("<p>a<svg><script/>no</svg><p>b<noscript><iframe></noscript><p>c") == ["a", "b", "c"]
    assert texts("<p>a<object><p>b<script>'</object>'</script><p>c") == ["a", "b", "c"]
    for tag in ("script", "style", "title", "textarea", "iframe"):
        assert texts(f"<p>a<{tag}><p>no") == ["a"]


def test_formulas_are_part_of_their_line():
    formula = "<math><mrow><msup><mi>x</mi><mn>2</mn></msup> <mo>=</mo> <mn>4</mn><mspace/></mrow></math>"
    assert texts(f"<p>If {formula}, then<math/> stop.<p>b<math><mi>c<p>d") == ["If x2 = 4, then stop.", "bc", "d"]


def test_elements_around_a_block():
    page = '<nav id="topMenu"><a href=x>a</a></nav><article><b>b<p>c<p>d</article><p>e'
    found = [(b.text, "part:article" in b.features, b.linked) for b in read_blocks(page)]
    assert found == [("a", False, 1), ("b", True, 0), ("c", True, 0), ("d", True, 0), ("e", False, 0)]
    assert {"name:top", "name:menu", "tag:nav", "in:nav"} <= set(read_blocks(page)[0].features)


def test_broken_and_deep_pages_take_linear_time():
    start = time.time()
    assert texts("") == texts("<p") == texts('<a href="' + "<b>" * 100_000) == []
    assert len(texts("<div>x" * 100_000)) == 100_000
    assert len(texts("<p>x</b></i></ul>" * 50_000)) == 50_000
    assert len(texts("<p>x<svg><select><object></template>" * 50_000)) == 50_000
    assert time.time() - start < 30


def labelled(k):
    wrap = ["article", "main", "div class=content"][k % 3]
    story = [
        f"<p>This is sentence {j} of a longer story, told on page {k}.</p>" for j in range(2 + k % 4)
    ]
    story.insert(k % 3, f'<div class=ad data-label="other">{"Buy this now. " * (1 + k % 4)}</div>')
    return (
        '<body><nav data-label="other"><a href=/>Home</a><li><a href=/n>News</a></nav>'
        f'<{wrap} data-label="main"><h1>Story {k}</h1>{"".join(story)}</{wrap.split()[0]}>'
        f'<footer data-label="other">&copy; Site {k}</footer>'
    )


def test_main_text_of_unseen_pages(spark):
    pages = spark.createDataFrame([(labelled(k),) for k in range(60)], "html string")
    model = main_text.train(pages)
    unseen = (
        "<body><nav><a href=/>Start</a></nav><article><h1>A title</h1>"
        "<p>It was a dark night, and it rained.<div class=ad>Buy more.</div>"
        "<p>Nobody came, so the story ends.</article><footer>&copy; Me</footer>"
    )
    rows = [(1, unseen, "x"), (1, unseen, "x"), (2, None, "x"), (3, "", None), (4, "<p></p>", "x")]
    got = main_text.extract(spark.createDataFrame(rows, "page_id int, html string, text string"), model)
    want = "A title\nIt was a dark night, and it rained.\nNobody came, so the story ends."
    assert [tuple(r) for r in got.collect()] == [
        (1, want, len(want)), (1, want, len(want)), (2, "", 0), (3, "", 0), (4, "", 0)
    ]
    assert main_text.extract(pages.limit(0), model).count() == 0
    assert main_text.main_text(main_text.train(pages.limit(0)), "<p>all") == "all"


def test_labels_and_marginals_equal_a_walk_over_all_label_sequences():
    draw = np.random.default_rng(4)
    for n in range(1, 8):
        scores, change = draw.normal(0, 2, n), draw.normal(0, 2, (2, 2))
        model = main_text.BlockModel({f"b{k}": score - 0.5 for k, score in enumerate(scores.tolist())}, 0.5, change)
        sequences = np.array(list(product([0, 1], repeat=n)))
        values = sequences @ scores + change[sequences[:, :-1], sequences[:, 1:]].sum(1)
        assert model.main_blocks([[f"b{k}"] for k in range(n)]) == sequences[values.argmax()].tolist()
        # A second, shorter page and padding stand beside the page.
        padded = np.stack([np.append(scores, 9.0), np.append(scores, 9.0)])
        likely, pairs = main_text._marginals(padded, np.array([n, 1]), change)
        chance = np.exp(values) / np.exp(values).sum()
        want = np.zeros((2, 2))
        for own, share in zip(sequences, chance):
            np.add.at(want, (own[:-1], own[1:]), share)
        assert np.allclose(likely[0], [*(chance @ sequences), 0]) and np.allclose(pairs, want)
        assert np.allclose(likely[1], [1 / (1 + np.exp(-scores[0])), *[0] * n])
