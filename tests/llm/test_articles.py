"""Parts of articles that look like page furniture; all pages are made up."""

from geoweave.llm import style_tree

ARTICLE = (
    '<article><h2 id="related-work">Related work</h2><p id="social-impact">It is {0}.</p><h3>Summary</h3>'
    '<p>So <math><mi>x</mi><mo>=</mo><mn>{0}</mn></math> holds.</p><div class="share">Share</div></article>'
)
TEXT = "Related work\nIt is {0}.\nSummary\nSo x={0} holds."


def _texts(spark, template):
    rows = [(i, "http://h.example.org/", template.format(i)) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["id"]: r["text"] for r in style_tree.extract_articles(pages, "page_id", "url", "html").collect()}


def test_headings_formulas_and_recurring_parts_stay(spark):
    assert _texts(spark, f"<nav>menu</nav>{ARTICLE}<footer>end</footer>") == {i: TEXT.format(i) for i in range(30)}


def test_a_form_around_the_page(spark):
    page = f'<form id="page"><nav>menu</nav><input value="x"><button>Go</button>{ARTICLE}</form><form>Subscribe</form>'
    assert _texts(spark, page) == {i: TEXT.format(i) for i in range(30)}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert style_tree.extract_articles(pages, "page_id", "url", "html").isEmpty()
