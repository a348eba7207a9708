"""URL rules, page texts and near-duplicate vectors against plain Python. All input is made up."""

import numpy as np
import pytest

from tickstream.llm import page_examples, pages, urls, vectors


@pytest.fixture(scope="module")
def model():
    return pages.example_model()


def test_url_rules(spark):
    rows = {
        1: ("http://a.com/x", "com/", "allow"), 2: ("http://Example.COM/en/1?q=/", "example.com/en/", "block"), 3: ("https://www.example.com/en/", "www.example.com/en/", "allow"),
        4: ("http://x.net/es/1", "net/es/", "block"), 5: ("http://x.net/de/1", None, "allow"), 6: (None, None, "allow"), 7: ("x.com/en/", None, "allow"), 8: ("http://a.com?x=/", None, "allow"),
        9: ("http://notexample.com/en/", "com/", "allow"), 10: ("", None, "allow"),
    }
    table = spark.createDataFrame([(i, u, 1) for i, (u, _, _) in rows.items()] * 2, "page_id long, url string, rule int")
    got = urls.judge(table, urls.rule_table(spark, urls.RULES)).collect()
    assert len(got) == 20 and all((r.rule, r.verdict) == rows[r.page_id][1:] for r in got)
    assert next(r for r in got if r.page_id == 2)[1:3] == ("example.com", "/en/1")
    assert urls.judge(table.limit(0), urls.rule_table(spark, urls.RULES)).count() == 0


def test_main_text(spark, model):
    held_out = page_examples.labelled_pages(4, seed=99)
    trees = [pages.PageTree(page) for page in held_out]
    want = ["\n\n".join(t for t, mark in zip(tree.texts, tree.marks) if t and mark == 1) for tree in trees]
    right = sum(a == b for a, b in zip(want, pages.main_texts(model, held_out)))
    assert right >= 0.9 * len(want)
    html = "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a href=/>Menu</a></nav><article><h1>A &amp; B</h1><p>One <b>two\n three,<br>four.<p>Five, six seven.</article><footer>&copy; z</footer>"
    table = spark.createDataFrame([(1, "u", html, 0), (2, None, None, 0), (3, "u", "", 0), (None, "u", "<p", 0)], "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in pages.extract(table, model).collect()}
    assert got[1] == "A & B\n\nOne two three, four.\n\nFive, six seven." and got[2] == got[3] == ""


@pytest.mark.parametrize("tag", ["<svg/>", "<svg width='1' />", "<button>", "<select>", "<object data='x'>", "<iframe src='x'>", "<button>Share</button>", "<svg><title>t</title></svg>", "<noscript><p>Turn on scripts</p></noscript>"])
@pytest.mark.parametrize("later", ["", "<button>More</button><svg></svg><select><option>1</select><object></object><iframe></iframe>"])
def test_unclosed_elements_hide_no_article(model, tag, later):
    paragraphs = [f"This is paragraph {i}, which has a few words, and then it ends." for i in range(5)]
    page = "<html><body><nav><a href='/'>Home</a></nav><article><h1>A title</h1>{}</article><footer>" + later + "&copy; z</footer></body></html>"
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    want = next(pages.main_texts(model, [page.format(body)]))
    assert want == "\n\n".join(["A title", *paragraphs])
    assert next(pages.main_texts(model, [page.format(body.replace("</p>", f"{tag}</p>", 1))])) == want


def test_long_and_missing_pages(spark, model):
    body = "".join(f"<p>Paragraph {i} of a very long page, which goes on.</p>" for i in range(20_000))
    table = spark.createDataFrame([(1, "u", f"<article>{body}</article>")], "page_id long, url string, html string")
    assert pages.extract(table, model).first()["text"].count("\n\n") == 19_999
    assert pages.extract(table.limit(0), model).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 20))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 20)) * 0.15, np.tile(base[0], (30, 1)) + rng.normal(size=(30, 20)) * 0.1, base[:3]])
    labels = [int(i % 2) for i in range(len(x))]
    rows = [(i, v.tolist(), label, 0) for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(900, None, 1, 0), (901, [0.0] * 20, 1, 0), (902, [float("nan")] * 20, 1, 0), (903, [1.0, None], 1, 0), (904, x[0].tolist(), None, 0), (905, [], 1, 0), (906, [1.0, 2.0], 1, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, id int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    component = np.arange(len(x))
    for _ in range(len(x)):
        component = np.where(linked, component, 10**6).min(axis=1)
    got = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].n_links == linked[i].sum() - 1 and got[i].component_id == component[i] for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)
    assert vectors.near_vectors(table.limit(0)).count() == 0
