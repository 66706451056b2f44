"""Test main-text extraction on synthetic sites with and without semantic markup."""

import math
from html.parser import HTMLParser

import pytest

from barloom.llm.dom import parse_page
from barloom.llm.queries import main_texts
from barloom.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.corpus import with_conflicting_columns, prose, rows
from tests.support import collect_column, settings


def pages(spark, *records):
    return rows(
        spark,
        "page_id long, url string, html string",
        [(i, *page) for i, page in enumerate(records)],
    )


def extract_texts(pages_df, **options):
    return collect_column(extract_main_text(pages_df, **options), "text", "page_id")


def make_article_blocks(seed):
    return [
        prose(5, seed),
        *[prose(30, 100 * seed + i) for i in range(1, 2 + seed % 3)],
    ]


def make_non_semantic_page(blocks, seed):
    """Build a page whose markup does not distinguish the article from the boilerplate."""
    body = f"<h2>{blocks[0]}</h2>" + "".join(f"<p>{block}" for block in blocks[1:])
    teasers = "".join(
        f"<li><a href='/{i}'>{prose(6, seed * i + 7)}</a>" for i in range(3)
    )
    return (
        f"<div><div>Welcome to our site, where all is as ever.</div><div>{body}</div><div><ul>{teasers}</ul></div>"
        f"<div><p>{prose(200, 0)}</p><span>You are visitor {seed * 977}.</span><div>{prose(2, seed)}</div></div></div>"
    )


def test_entropy_alone_removes_template_from_same_host_only(spark):
    site = [
        (
            f"https://user@News.example:8080/{seed}",
            make_non_semantic_page(make_article_blocks(seed), seed),
        )
        for seed in range(1, 13)
    ]
    *articles, other_host_text = extract_texts(
        pages(spark, *site, ("http://other.example/", site[0][1]))
    )
    assert articles == ["\n".join(make_article_blocks(seed)) for seed in range(1, 13)]
    assert other_host_text.startswith("Welcome to our site")

    unseen_df = pages(
        spark,
        (
            "http://news.example/new",
            make_non_semantic_page(make_article_blocks(50), 50),
        ),
    )
    assert extract_texts(
        unseen_df, tree=build_site_style_tree(pages(spark, *site))
    ) == ["\n".join(make_article_blocks(50))]


@pytest.mark.parametrize(("n_others", "n_words"), [(133, 5), (1000, 1000)])
def test_removes_template_and_keeps_articles_in_small_section_of_large_host(
    spark, n_others, n_words
):
    section = [
        make_non_semantic_page(make_article_blocks(seed), seed) for seed in range(1, 13)
    ]
    other_texts = [prose(n_words, 5000 + seed) for seed in range(n_others)]
    site = [
        ("http://a.example/", html)
        for html in (*section, *[f"<section><p>{text}" for text in other_texts])
    ]
    texts = extract_texts(pages(spark, *site))
    assert texts[:12] == ["\n".join(make_article_blocks(seed)) for seed in range(1, 13)]
    assert texts[12:] == other_texts


def test_keeps_article_of_duplicate_pages_with_distinct_layout_in_large_host(spark):
    htmls = [make_non_semantic_page(make_article_blocks(4), 4)] * 9 + [
        f"<section><p>{prose(1000, seed)}" for seed in range(100)
    ]
    texts = extract_texts(
        pages(spark, *[("http://a.example/", html) for html in htmls])
    )
    assert all("\n".join(make_article_blocks(4)) in text for text in texts[:9])


def test_entropies_match_hand_computed_values(spark):
    bodies = [
        f"<p>same</p><div><{tag}>{word}</{tag}></div>"
        for tag, word in zip("bbii", ("one", "two", "six", "ten"))
    ]
    tree = build_site_style_tree(
        pages(spark, *[("http://a.example/", body) for body in bodies])
    )
    constant, varying = (
        tree.filter("parent IS NOT NULL").orderBy("informative").collect()
    )
    assert (constant.n_pages, constant.presentation, constant.chars) == (4, 0, 4)
    assert constant.informative == pytest.approx(4 * (1 - math.log(4, 6)))
    assert (varying.presentation, varying.chars, varying.informative) == pytest.approx(
        (math.log(2, 6), 3, 3)
    )


def test_tree_scores_varying_advert_by_markup_prior(spark):
    site = [
        (
            "http://a.example/",
            f"<div class=ad>{prose(90, seed)}</div><p>{prose(9, -seed)}",
        )
        for seed in (1, 2)
    ]
    tree = build_site_style_tree(pages(spark, *site))
    (advert,) = tree.filter("prior < 0.5").collect()
    assert (advert.informative, advert.prior) == (advert.chars, 0)
    assert extract_texts(pages(spark, *site), tree=tree) == [prose(9, -1), prose(9, -2)]


def test_keeps_repetitive_article_content_and_removes_tree_detected_boilerplate(
    spark, monkeypatch
):
    def make_layout_cases(seed):
        title = prose(5, seed)
        text = prose(80, 100 + seed)
        comments = [prose(25, 1000 * seed + i) for i in range(2 + seed % 5)]
        table = f"<table class=data><tr><th>Year<td>{2000 + seed}<tr><th>Sum<td>{seed * 37}</table>"
        figures = f"Revenue {1000 + seed} million, up {seed % 3}%"
        report = f"<h2 class=section-title>Results</h2><p class=figures>{figures}</p><div class=wide>{table}</div>"
        report_blocks = [
            title,
            text,
            "Results",
            figures,
            "Year",
            str(2000 + seed),
            "Sum",
            str(seed * 37),
        ]
        entries = "".join(
            f"<div class=entry><p>{comment}</p></div>" for comment in comments * 3
        )
        return [
            (
                f"<article><h1>{title}</h1><p>{text}</p>{report}</article>",
                report_blocks,
            ),
            (
                f"<div class=post><h1>{title}</h1><p>{text}</div><div class=discussion>{entries}</div>",
                [title, text],
            ),
            (
                f"<div class=post><p>{text}</div><div class=discussion><p>{'<p>'.join(comments)}</div>",
                [text],
            ),
            (
                f"{'<div>' * 60}<div class=top>The same banner</div><div class=story>{text}</div>",
                [text],
            ),
            (
                f"<div class=a>{text}</div><div class=b>{title}</div><div class=a>{figures}",
                [text, title, figures],
            ),
        ]

    cases = [
        (f"//{i}.example/", *case)
        for seed in range(1, 21)
        for i, case in enumerate(make_layout_cases(seed))
    ]
    recrawled = f"<p class=lead>A short lead.</p><div class=story>{prose(80, 0)}</div>"
    cases += [
        (
            "http://0.example/",
            f"{recrawled}<!-- {i} -->",
            ["A short lead.", prose(80, 0)],
        )
        for i in range(9)
    ]
    monkeypatch.setattr("barloom.llm.style_tree.PAGES_PER_TASK", 7)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert extract_texts(pages(spark, *[case[:2] for case in cases])) == [
            "\n".join(case[2]) for case in cases
        ]


def test_tree_keeps_short_article_with_boilerplate_like_wrapper_class(spark):
    def make_html(headline, body):
        return f"<div class=with-sidebar><h1>{headline}</h1><p>{body}</p></div><footer>{prose(40, 0)}</footer>"

    articles = [
        ("Brief", "Two words"),
        *[(prose(5, seed), prose(150, 50 + seed)) for seed in range(1, 9)],
    ]
    site = [("http://a.example/", make_html(*blocks)) for blocks in articles]
    assert extract_texts(pages(spark, *site)) == [
        "\n".join(blocks) for blocks in articles
    ]


def test_tree_keeps_important_branch_that_per_page_rules_would_drop(spark):
    def make_page(seed, attrs="", tag="div", extra=""):
        html = f"<div class=lead {attrs}>{prose(12, seed)}</div><{tag}>{prose(150, 50 + seed)}</{tag}>{extra}"
        return "http://a.example/", html

    variants = [
        make_page(0, "hidden"),
        make_page(1, "role=banner"),
        make_page(2, tag="article"),
        make_page(3, extra="<aside>Once</aside>"),
    ]
    text_without_lead, *texts = extract_texts(
        pages(spark, *variants, *map(make_page, range(4, 12)))
    )
    assert texts == [
        f"{prose(12, seed)}\n{prose(150, 50 + seed)}" for seed in range(1, 12)
    ]
    assert text_without_lead == prose(150, 50)


def test_removes_explicitly_marked_boilerplate_from_single_page(spark):
    html = f"""<html><head><title>T</title><style>p {{}}</style><script>let a = "</p>";</script></head>
        <body><form><div class="has-sidebar"><header>Site</header><div id=cookieNotice>Accept</div><div>Unmarked</div>
        <article><header><h1>Fish &amp;  chips</h1></header><p>One<b> two<br>three<p>{prose(60, 1)}</p>
        <div class="ad-slot">Buy</div><p hidden>Secret</p>
        <p>Caf&eacute; <button>Share</button>&#8364;5<!-- <p>no --></p>
        <section class=comments><article>First!</article></section></article>
        <aside>More</aside><footer>&copy;</footer></div></form>"""
    (text,) = extract_texts(pages(spark, ("http://a.example", html)))
    assert text == f"Fish & chips\nOne two three\n{prose(60, 1)}\nCafé €5"


def test_handles_edge_case_pages(spark):
    duplicates = [
        ("http://copies.example/", make_non_semantic_page(make_article_blocks(4), 4))
    ] * 9
    long_text = prose(300_000, 1)
    edge_cases = [
        (None, "bare text"),
        ("not a url", None),
        ("http://a.example", ""),
        ("http://a.example", long_text),
    ]
    deeply_nested = ("http://deep.example", "<div>x" * 3000)
    texts = extract_texts(
        with_conflicting_columns(pages(spark, *edge_cases, deeply_nested, *duplicates))
    )
    assert texts[:5] == ["bare text", "", "", long_text, "\n".join("x" * 3000)]
    assert len(set(texts[5:])) == 1 and "\n".join(make_article_blocks(4)) in texts[5]
    assert extract_texts(pages(spark)) == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ('<P title="a > b">x < y</P>z', ["x < y", "z"]),
        ("<ul><li>a<li>b</ul></div><table><tr><td>c<td>d<tr><td>e", list("abcde")),
        ("a<svg><title>icon</title></svg>b<svg/>c<script>never closed", ["abc"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&lt;p&gt; &#" + "9" * 5000 + ";", ["<p> �"]),
        ("<button>" * 20_000 + "x<a href='", ["x"]),
    ],
    ids=range(6),
)
def test_parses_malformed_html(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


class ArticleParser(HTMLParser):
    """Extract the headline and paragraphs of a page's article using the standard library parser."""

    def __init__(self, html):
        super().__init__()
        self.blocks = [""]
        self.feed((html or "").partition("<article>")[2].partition("</article>")[0])
        self.close()
        self.text = "\n".join(
            " ".join(block.split()) for block in self.blocks if block.split()
        )

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.handle_data(" " * (tag == "br"))
        self.blocks += [""] * (tag in ("h1", "p"))

    def handle_data(self, data):
        self.blocks[-1] += data


def test_production_query_extracts_exact_articles_and_depends_on_entropy(
    spark, data_dir
):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    articles = [
        ArticleParser(html).text for html in collect_column(pages_df, "html", "page_id")
    ]
    actual = (
        main_texts(spark, data_dir)
        .orderBy("page_id")
        .select("text", "n_chars")
        .collect()
    )
    assert actual == [(text, len(text)) for text in articles]

    def compute_accuracy(tree):
        return sum(map(str.__eq__, extract_texts(pages_df, tree=tree), articles)) / len(
            articles
        )

    tree = build_site_style_tree(pages_df)
    assert compute_accuracy(tree.limit(0)) == 0
    assert compute_accuracy(tree.selectExpr("* EXCEPT (prior)", "1D AS prior")) > 0.95
