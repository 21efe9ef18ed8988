import time

import numpy as np
import pytest

from monthline.llm import page_text, vector_search

# A made-up page with every kind of boilerplate around and inside its article.
PAGE = """<!DOCTYPE html><title>T</title><header><a href=/>Home</a></header><nav><ul><li><a href=a>Menu</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to give you the best experience on all of our many pages.</p></div>
<article><h1>Big &lt;news&gt;</h1><p><b>Lead&nbsp;text <br> goes on<p>Second   one.</p><div class=ad>Buy a lot of it now</div>
<script>var x = "</p>";</script><p>Short.</p><section id="comments"><p>I loved reading this, thank you very much.</p></section></article>
<aside>More</aside><form><p>Sign up <input></form><footer>&copy; me</footer>"""


def test_main_text():
    assert page_text.main_text(PAGE) == "Big <news>\nLead text goes on\nSecond one.\nShort."
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<nav>only menus</nav>") == ""


@pytest.mark.parametrize("markup", [
    '<svg class="i"/>', "<!-->", "<!--->", "<svg><path d='M0'>", '<p class="x"">', "<img alt=don't>", "<select><option>no</select>", "<noscript><p>no</noscript>"])
def test_odd_markup_loses_no_text_and_stays_out_of_it(markup):
    page = f"<article><p>Text before the odd markup.</p>{markup}<p>Text after it, which must stay.</p></article>"
    assert page_text.main_text(page) == "Text before the odd markup.\nText after it, which must stay."


def test_names_of_subjects_are_no_boilerplate():
    page = "<div class='{}'><p>The price of a share rose by a tenth in a single day.</p></div>"
    assert page_text.main_text(page.format("share-price")) and page_text.main_text(page.format("legal-history"))
    assert not page_text.main_text(page.format("share-buttons")) and not page_text.main_text(page.format("site_header"))


@pytest.mark.parametrize("block", [
    "<p>Some words of an article.</p>", "<nav>menu</nav><p>Some words of an article.</p>", "<div>Some words of an article.", "<b>Some words</i><p>of an article.",
    "<div><p>Some words of an article.</x></div><aside>no</aside>", "<a =' <svg", "<td>one"])
def test_long_pages_take_time_in_proportion(block):
    began = time.process_time()
    page_text.main_text(block * 50_000)
    assert time.process_time() - began < 20


def test_cut_is_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(20):
        scores = rng.normal(0, 2, 8)
        edges = [{} for _ in scores]
        for i in range(7):
            edges[i][i + 1] = edges[i + 1][i] = float(rng.random() * 2)

        def cost(keep):
            return (sum(abs(s) for s, k in zip(scores, keep) if (s > 0) != k)
                    + sum(w for i, e in enumerate(edges) for j, w in e.items() if i < j and keep[i] != keep[j]))

        least = min(cost([n >> i & 1 == 1 for i in range(8)]) for n in range(256))
        assert abs(cost(page_text.content_side(list(scores), edges)) - least) < 1e-9


def test_top_k_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = {i: np.round(rng.normal(0, 0.1, 6), 2).tolist() for i in range(200)}
    odd = [(900, None), (901, []), (902, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = vector_search.top_k(rows, rows.where("vec_id % 20 = 0"), 5).collect()
    ints = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 200, 20):
        best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want
