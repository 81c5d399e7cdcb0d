"""Main texts of pages made up for the tests; exact messages against summing over all labellings."""

import math
import time
from itertools import product

import pytest

from rental_warehouse.llm import html_text


@pytest.fixture(scope="module")
def model():
    return html_text.trained_model()


def test_messages_give_exact_probabilities(model):
    page = html_text.PageTree("<div class=menu><a>Home</a></div><article><h1>Rain</h1><ul><li>one<li>two</ul></article>")
    scores = [sum(model.weights.get(f, 0.0) for f in page.features(i)) for i in range(len(page.tags))]
    mass = [0.0] * len(scores)
    whole = 0.0
    for labels in product((0, 1), repeat=len(scores)):
        p = math.exp(sum(s * x for s, x in zip(scores, labels)) + sum(model.pair[labels[page.parents[i]]][labels[i]] for i in range(1, len(labels))))
        whole += p
        mass = [m + p * x for m, x in zip(mass, labels)]
    assert [1 / (1 + math.exp(-t)) for t in model.messages(page)[1]] == pytest.approx([m / whole for m in mass])


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Start</a></nav>
<div class="cookie-banner"><p>This site stores cookies for a year on your machine.</p></div>
<article><h1>A &amp; B</h1><p><b>First   line<br>goes on.<p>Second &eacute;t&eacute;.</p><script>var t="</p>";</script><p>End.</article>
<div class="comments"><p>I was there and it was not like that at all, believe me.</p></div><footer>&copy; us</footer></body></html>"""


def test_pages(spark, model):
    long = "<article><h1>Long</h1>" + "<p>A sentence that goes on for quite a few more words.</p>" * 20_000 + "</article>"
    rows = [(1, "u", PAGE, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<nav><a>x</a></nav>", 0), (5, "u", long, 0), (1, "u", PAGE, 0),
            (None, "u", "<p><<>&#x0;</div></b><li", 0)]
    got = html_text.extract_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int"), model).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert texts[1] == "A & B\n\nFirst line goes on.\n\nSecond été.\n\nEnd."
    assert texts[2] == texts[3] == texts[4] == ""
    assert texts[5].count("\n\n") == 20_000


@pytest.mark.parametrize("left_out", [["</head>"], ["</head>", "<body>"], ["</head>", "<body>", "</body>", "</html>"], ["<head>", "</head>"]])
def test_pages_without_optional_tags(model, left_out):
    page = PAGE
    for tag in left_out:
        page = page.replace(tag, "")
    assert model.text(page) == model.text(PAGE) != ""


def test_what_stays_in_a_head():
    head = "<head> <meta name=a><noscript><img src=a>no</noscript><template><p>no</template><link rel=a><title>no</title> "
    assert ["".join(parts).strip() for _, parts in html_text.PageTree(head + "yes").pieces] == ["yes"]
    assert ["".join(parts).strip() for _, parts in html_text.PageTree(head + "<head><body>yes").pieces] == ["yes"]


def test_a_page_left_out_of_the_training(model):
    pages = html_text.labelled_pages()
    right = total = 0
    for i in range(0, len(pages), 3):
        other = html_text.trained_model(pages[:i] + pages[i + 1:])
        odds = other.messages(pages[i])[1]
        right += sum(w for o, label, w in zip(odds, pages[i].labels, pages[i].words) if (o >= 0) == bool(label))
        total += sum(pages[i].words)
    assert right >= 0.9 * total


def test_empty_table(spark, model):
    assert html_text.extract_texts(spark.createDataFrame([], "page_id bigint, url string, html string"), model).collect() == []


@pytest.mark.parametrize("odd", ["<![foo bar]>", "<![ foo]>", "<![CDATA[x]]>", "<![if !IE]>", "<!foo>", "<![>"])
def test_odd_declarations_are_passed_over(odd):
    plain = [p for p in html_text.PageTree("<p>one</p><p>two</p>").pieces]
    assert [words for _, words in html_text.PageTree(f"<p>one</p>{odd}<p>two</p>").pieces if "".join(words).strip("]> ")] == [w for _, w in plain]
    html_text.PageTree(f"<p>one</p>{odd[:-1]}")


def test_time_grows_with_the_page():
    def seconds(n):
        start = time.process_time()
        html_text.PageTree("<div>" * n + "text" + "</div>" * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 8 * max(seconds(10_000), 0.02)
