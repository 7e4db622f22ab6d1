"""Main text of pages whose class names mislead, made up for the test."""

from __future__ import annotations

import pytest

from tessera.llm import html_text

PROSE = "The river runs past the old mill, and in spring the water is high. " * 4
ARTICLE = f"<h1>The mill</h1><p>{PROSE}</p><p>Short end.</p>"
COMMENT = "<p>I was there too, lovely.</p>"
MENU = "<nav><a href=/>Home</a></nav>"
PAGES = {
    "body names a sidebar": f"<body class='has-sidebar'>{MENU}<article>{ARTICLE}</article></body>",
    "body names a menu": f"<body class='page with-menu'>{MENU}<div>{ARTICLE}</div><footer>Imprint</footer></body>",
    "wrapper named hidden": f"<body><div class='overflow-hidden'><article>{ARTICLE}</article></div></body>",
    "article named legal": f"<body>{MENU}<article class='post legal'>{ARTICLE}</article></body>",
    "whole page in a form": f"<body><form id=pageForm><article>{ARTICLE}</article></form></body>",
    "comments in a list": f"<body><article>{ARTICLE}<ol class='commentlist'><li>{COMMENT}</li></ol></article></body>",
    "comments named reactions": f"<body><article>{ARTICLE}<section id='reactions'>{COMMENT * 9}</section></article></body>",
    "more comments than article": f"<body><article class='legal post'>{ARTICLE}</article><section class='comments'>{f'<article class=comment-body>{COMMENT}</article>' * 40}</section></body>",
    "hidden parts": f"<body><article>{ARTICLE}<div hidden>{COMMENT}</div><div style='display: none'>{COMMENT}</div></article></body>",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"<body>{MENU}<article><h1>{i}</h1><p>{PROSE}</p><p>{i} ends.</p></article><aside class=related>{COMMENT}</aside></body>",) for i in range(40)]
    return html_text.fit_extractor(spark.createDataFrame(rows, "html string"))


@pytest.mark.parametrize("page", PAGES)
def test_the_article_and_nothing_else(model, page):
    assert html_text.main_texts([PAGES[page]], model) == [f"The mill\n{PROSE.strip()}\nShort end."]


def test_empty_table(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
