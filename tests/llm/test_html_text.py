"""Articles in elements whose class or id speaks of something beside them."""

import pytest

from ticksmith.llm.html_text import main_text

PARAGRAPHS = [f"Paragraph {i} of the article, which is long enough, tells what happened, and when, and why." for i in range(6)]
ARTICLE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
SIDEBAR = '<div class="sidebar"><p>Read our other stories, too.</p></div>'


@pytest.mark.parametrize("wrapper", ['<div class="has-sidebar">', '<div class="has-sidebar"><div class="content-sidebar-wrap">'])
def test_an_article_beside_a_sidebar_is_kept(wrapper):
    page = f"<body><div>Daily news</div>{wrapper}<div>{ARTICLE}</div>{SIDEBAR}</div></body>"
    plain = page.replace(wrapper, "<div>" * wrapper.count("<div"))
    assert main_text(page) == main_text(plain)
    assert main_text(page).split("\n")[-6:] == PARAGRAPHS


def test_headings_are_kept_whatever_their_id():
    page = f'<body><div>{ARTICLE}<h2 id="related-work">Related work</h2>{ARTICLE}</div></body>'
    assert main_text(page).split("\n") == [*PARAGRAPHS, "Related work", *PARAGRAPHS]


def test_comments_longer_than_the_article_are_left_out():
    page = f'<body><div>{ARTICLE}</div><div class="comments">{ARTICLE * 3}</div></body>'
    assert main_text(page).split("\n") == PARAGRAPHS


@pytest.mark.parametrize("attributes", ['data-title="The hidden cost of rent"', 'class="flex hidden md:block"', "title='display: none'"])
def test_only_an_attribute_of_its_own_hides_an_element(attributes):
    assert main_text(f"<body><article {attributes}>{ARTICLE}</article></body>").split("\n") == PARAGRAPHS


@pytest.mark.parametrize("attributes", ["hidden", 'class="x" hidden=""', 'aria-hidden="true"', 'style="color: red; display:none"'])
def test_hidden_elements_are_left_out(attributes):
    assert main_text(f"<body><article>{ARTICLE}<div {attributes}>{ARTICLE}</div></article></body>").split("\n") == PARAGRAPHS


def test_text_directly_in_an_article_comes_alone():
    text = "<br>".join(PARAGRAPHS)
    page = f"<body><div>The Daily News of the Town</div><article>{text}</article><div>Imprint, by law, of the publisher.</div></body>"
    assert main_text(page) == " ".join(PARAGRAPHS)


def test_other_articles_and_text_outside_main_are_left_out():
    teaser = f"<article><p>{PARAGRAPHS[0]}</p></article>"
    asked = f"<div><p>We value your privacy, so we ask, and ask again. {PARAGRAPHS[1]}</p></div>"
    assert main_text(f"<body>{asked}<main><article>{ARTICLE}</article>{teaser}</main></body>").split("\n") == PARAGRAPHS
    assert main_text(f"<body>{asked}<main><div>{ARTICLE}</div></main></body>").split("\n") == PARAGRAPHS
