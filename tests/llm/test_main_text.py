import html
import os
import random
import re

import pytest

from eventmart.llm.main_text import USUAL_COSTS, best_run, blocks, extract_main_text, learn_tag_costs

# A page made up for this test, without an element that marks the main text.
PAGE = """<html><body><header><h1>Site</h1></header><nav><a href=x>Home</a><nav>x</nav></nav>
<div id="cookie-notice">We use cookies</div><div class=content><h2>Title&nbsp;here</h2>
<p>First <b>bold</b> part &amp; more words in it to read</p><form><p>mail</p><input></form>
<p class="advert-x">buy</p><script>if (a < b) "</p>"</script>
<p>Last paragraph of the text, with <a href=y>a link</a>.</p></div>
<section class="comments"><article>me too</article></section><ul><li><a>x</a><li><a>y</a></ul><footer>f</footer></body></html>"""


def test_page_without_mark():
    assert best_run(blocks(PAGE), USUAL_COSTS) == [
        "Title here", "First bold part & more words in it to read", "Last paragraph of the text, with a link."]


@pytest.mark.parametrize("mark", ["has-sidebar", "no-sidebar", "no-banner", "menu-open", "comments-closed", "search-results"])
@pytest.mark.parametrize("main", ["article", "div"])
def test_class_of_the_whole_page_drops_nothing(mark, main):
    """Made-up pages whose outermost element names something that they show or hide."""
    text = "".join(f"<p>Paragraph {k} has several words to read.</p>" for k in range(5))
    page = (f'<body><header><h1>Site</h1></header><form><div class="{mark}"><{main}><h2>Title</h2>{text}</{main}>'
            '<div class="sidebar"><h3>More</h3><p>other pages</p></div></div></form><footer>end</footer></body>')
    assert best_run(blocks(page), USUAL_COSTS) == ["Title"] + [f"Paragraph {k} has several words to read." for k in range(5)]


def test_all_marked_parts_and_formulas_stay():
    between = "<p>" + "word " * 200 + "</p>"
    page = f"<article>One <math><mi>x</mi><mo>=</mo><mn>2</mn></math></article>{between}<article>Two</article>"
    assert best_run(blocks(page), USUAL_COSTS) == ["One x=2", "Two"]


def every_run(parts, costs):
    """The best run from the scores of all runs."""
    score = lambda run: sum(len(text.split()) - sum(costs.get(t, 0) for t in tags) for text, tags, _ in run)
    runs = [parts[a:b] for a in range(len(parts)) for b in range(len(parts), a, -1)]
    best = max(runs, key=score, default=[])
    return [text for text, _, _ in best] if best and score(best) > 0 else []


def test_scan_matches_every_run():
    rng = random.Random(3)
    for _ in range(300):
        parts = [("w " * rng.randint(0, 6) + "w", rng.choices(["a", "li", "p"], k=rng.randint(0, 3)), False) for _ in range(rng.randint(0, 9))]
        assert best_run(parts, {"a": 3.5, "li": 2.25}) == every_run(parts, {"a": 3.5, "li": 2.25})


def test_marked_pages_give_their_article_without_the_mark(spark, data_root):
    """Scores alone find what the pages mark."""
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    costs = USUAL_COSTS | learn_tag_costs(pages)
    rows = [r.html for r in pages.filter("html is not null").collect()]
    same = [best_run(blocks(re.sub("</?article>", "", page)), costs) == best_run(blocks(page), costs) for page in rows]
    assert sum(same) >= 0.97 * len(same)


def test_attributes_that_only_look_like_marks():
    """Text stays unless an element is hidden or marked as something else."""
    shown = ['p style="overflow:hidden"', 'p aria-hidden="false"', 'p class="hidden-xs"', 'a href="/hidden-valley"', "p hidden=until-found",
             'section id="related-work"', 'h2 id="search-results"', 'a id="share"', 'div class="section level2" id="notice"',
             'p data-id="search"', 'p title="display:none"']
    left_out = ["p hidden", 'p hidden=""', "p aria-hidden=true", 'p style="color:red; display: none"', 'div id="related-posts"',
                'section class="comments"', 'div role="search"']
    page = "".join(f"<{tag}>{k}</{tag.split()[0]}><br>" for k, tag in enumerate(shown + left_out))
    assert " ".join(text for text, _, _ in blocks(f"<main>{page}</main>")).split() == [str(k) for k in range(len(shown))]
    assert [text for text, _, _ in blocks('<h2 id="search-results">Found</h2><section id="comments">me too</section>')] == ["Found"]


def test_marked_pages_give_their_article(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "pages.parquet"))
    found = {r.page_id: r.text for r in extract_main_text(pages, learn_tag_costs(pages)).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", row.html or "", re.DOTALL)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        texts = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", p)).split()) for p in parts]
        assert found[row.page_id] == "\n".join(t for t in texts if t)


def test_odd_pages(spark):
    texts = [None, "", "plain words", "<p>a<p>b<br>c", "<nav>menu<article>text that counts</article>", "<div" * 5000,
             "<!-- open", "<p>" + "word " * 50_000]
    pages = spark.createDataFrame([(k, None, t, "x") for k, t in enumerate(texts)], "page_id long, url string, html string, text string")
    costs = learn_tag_costs(pages)
    found = [r.text for r in extract_main_text(pages, costs).orderBy("page_id").collect()]
    assert found[:5] == ["", "", "plain words", "a\nb c", "text that counts"]
    assert len(found[7]) == 5 * 50_000 - 1
    assert extract_main_text(pages.limit(0), learn_tag_costs(pages.limit(0))).count() == 0
