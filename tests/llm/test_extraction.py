"""Tests for main-text extraction. The pages are synthetic and do not overlap with the training data."""

import html
import random
import re

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.llm.corpus import to_sorted_tuples, documents, generate_text
from vintagelake.llm import extraction
from vintagelake.llm.html_blocks import text_blocks
from vintagelake.llm.queries import read_table

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def tree(spark):
    return extraction.train_block_tree(extraction.load_labelled_blocks(spark))


def extract_texts(spark, tree, pages):
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    result = extraction.extract_main_text(documents(spark, rows, PAGES_SCHEMA), tree)
    return [row.text for row in result.orderBy("page_id").collect()]


def make_menu_html(seed):
    return (
        "<ul>"
        + "".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in generate_text(seed, 5).split()
        )
        + "</ul>"
    )


def test_blocks_are_decoded_and_normalised():
    page = """<title>t</title><script>if (a < b) x = "</p>"</script><style>p {}</style><!-- <p>no -->
        <P>Fish &amp;\n chi<b>ps</b>&nbsp;&#8364;<br>5<p hidden>no<p>see <a href=x>two words</a><![endif]><![ x>"""
    assert text_blocks(page) == [
        ("Fish & chips € 5", 5, 0, "unmarked"),
        ("see two words", 3, 2, "unmarked"),
    ]


def test_removes_boilerplate_around_article_element(spark, tree):
    body = ["Title", generate_text(1, 80), "Yes.", generate_text(2, 30)]
    page = f"""<body class="has-sidebar"><header><h1>{generate_text(3, 4)}</h1>{make_menu_html(4)}</header>
        <div id="cookie-banner">{generate_text(5, 40)}</div><div>{generate_text(6, 25)}</div>
        <main><article><header><h1>{body[0]}</h1></header><p>{body[1]}<div class="ad top">{generate_text(7, 30)}</div>
        <p>{body[2]}<p><a href="/">{generate_text(8, 6)}</a><p>{body[3]}</article>
        <section class="comments"><article><p>{generate_text(9, 90)}</p></article></section>
        <form><label>{generate_text(10, 20)}</label><textarea>{generate_text(11, 30)}</textarea></form></main>
        <aside><p>{generate_text(12, 70)}</aside><footer>{generate_text(13, 30)}</footer>"""
    assert extract_texts(spark, tree, [page]) == ["\n\n".join(body)]


def test_unmarked_blocks_are_classified_by_word_count_and_link_density(spark, tree):
    rng = random.Random(0)
    pages = []
    ground_truth = []
    for seed in range(0, 4000, 100):
        word_counts = [
            rng.randint(25, 90),
            *(rng.choice([3, 8, 30, 60, 150]) for _ in range(6)),
            rng.randint(25, 90),
        ]
        ground_truth.append(
            [generate_text(seed + i, n_words) for i, n_words in enumerate(word_counts)]
        )
        article = "".join(f"<div>{text}</div>" for text in ground_truth[-1])
        pages.append(
            f"<div>{generate_text(seed + 20, 3)}</div>{make_menu_html(seed + 21)}{article}{make_menu_html(seed + 22)}<p>© us"
        )
    actual = {
        block
        for text in extract_texts(spark, tree, pages)
        for block in text.split("\n\n")
    }
    expected = {block for blocks in ground_truth for block in blocks}
    assert len(actual & expected) >= 0.95 * len(expected) and len(
        actual & expected
    ) >= 0.95 * len(actual)


def test_extracts_sample_articles_without_shuffle(spark, tree, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_table(spark, sample_dir, "pages")
    result = extraction.extract_main_text(pages, tree)
    assert to_sorted_tuples(result.select("page_id", "text")) == to_sorted_tuples(
        (row.page_id, extract_article_text(row.html)) for row in pages.collect()
    )
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_tree_expression_matches_model_predictions(spark, tree):
    upper_bounds = [60, 1, 60, 1, 60, 1, 1, 1]
    samples = spark.range(2000).select(
        *(
            (F.rand(seed) * bound).alias(f"f{seed}")
            for seed, bound in enumerate(upper_bounds)
        )
    )
    features = [F.col(name) for name in samples.columns]
    predictions = tree.transform(
        samples.withColumn("features", array_to_vector(F.array(*features)))
    )
    tree_expr = extraction._tree_to_condition(tree._java_obj.rootNode(), features)
    assert predictions.filter(tree_expr != (F.col("prediction") == 1)).isEmpty()
    low_link_article_blocks = predictions.filter("f1 < 0.5 AND f6 > 0.5 AND f7 < 0.5")
    assert to_sorted_tuples(
        low_link_article_blocks.select("prediction").distinct()
    ) == [(1,)]


def test_edge_cases_and_empty_input(spark, tree):
    paragraphs = [generate_text(seed, 12) for seed in range(8000)]
    long_page = "<article>" + "".join(f"<div><b>{text}" for text in paragraphs)
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<main>Hi"),
        (None, "u", "<main>Hi"),
        (3, "u", long_page),
    ]
    result = extraction.extract_main_text(
        documents(spark, rows, PAGES_SCHEMA), tree
    ).select("page_id", "url", "text")
    expected = [
        (1, "u", ""),
        (2, None, ""),
        (None, "u", "Hi"),
        (None, "u", "Hi"),
        (3, "u", "\n\n".join(paragraphs)),
    ]
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)
    assert extract_texts(spark, tree, []) == []


def test_detects_article_despite_form_wrapper_and_topic_classes():
    page = """<body><form id="page"><p>Search</p><aside><article>Teaser</article></aside>
        <article class="post category-social-media tag-cookies"><p>Story</p>
        <div class="comments"><article>Reply</article></div></article></form></body>"""
    regions = {text: region for text, *_, region in text_blocks(page)}
    assert regions == {
        "Search": "furniture",
        "Teaser": "furniture",
        "Story": "article",
        "Reply": "furniture",
    }


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<a b='", "<!--", "<![", "</", "<?", "<script>", "<a b= "]
)
def test_unterminated_markup_consumes_rest_of_page_in_one_pass(unfinished):
    assert text_blocks("<p>1 < 2" + unfinished * 200_000) == [
        ("1 < 2", 3, 0, "unmarked")
    ]


def test_decodes_character_references_of_any_length():
    page = f"<p>&#{'1' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000}; &#{'0' * 5000};"
    assert text_blocks(page) == [("\ufffd A \ufffd \ufffd", 4, 0, "unmarked")]


def test_quotes_and_slashes_inside_tags():
    page = """<p title="a > b" data-x='</p>'>one <svg/><a HREF=/path/>two</a> <script src="x"/><!-->three"""
    assert text_blocks(page) == [("one two three", 3, 1, "unmarked")]


def test_page_wrapper_is_not_classified_as_boilerplate(spark, tree):
    body = [generate_text(1, 7), generate_text(2, 70), generate_text(3, 40)]
    article = f"<h1>{body[0]}</h1><p>{body[1]}<p>{body[2]}</p>"
    sidebar = f'<div class="sidebar"><p>{generate_text(4, 60)}</div>'
    pages = [
        f'<div class="layout sidebar-right">{make_menu_html(5)}<article>{article}</article>{sidebar}</div>',
        f'{make_menu_html(5)}<article class="post comments-open">{article}</article>{sidebar}',
        f'<form id="page"><div class="nav-closed">{make_menu_html(5)}<div>{article}</div>{sidebar}',
        f"<form><h1>Sign in</h1><label>{generate_text(6, 12)}</label></form>",
    ]
    assert extract_texts(spark, tree, pages) == ["\n\n".join(body)] * 3 + [""]


def test_detects_comment_sections_by_heading(spark, tree):
    article = generate_text(1, 70)
    comment = generate_text(2, 50)
    pages = [
        f"{make_menu_html(3)}<div><p>{article}</p><h2>Comments</h2><p>{comment}</p></div>",
        f"<article><p>{article}</p><h3>2 replies</h3><article>{comment}</article></article>",
        f"<article><p>{article}</p><h2>Comments</h2><p>{comment}</p></article>",
    ]
    assert extract_texts(spark, tree, pages) == [
        article,
        article,
        f"{article}\n\nComments\n\n{comment}",
    ]
