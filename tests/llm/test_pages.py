"""Main text of hand-written pages in layouts that the training pages do not copy, and of broken ones."""

from __future__ import annotations

import time

import pytest

from cardwatch.llm import html

PARAGRAPHS = [f"Paragraph {i} tells a part of the story, with enough words to look like prose." for i in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
WHOLE = ["The headline of the day", *PARAGRAPHS]


@pytest.fixture(scope="module")
def model():
    return html.train()


def text(page: str, model) -> list[str]:
    return html.main_texts([page], model)[0].split("\n")


@pytest.mark.parametrize("name", ["performance-content", "information", "platform-news", "inside-story", "x", "leadership"])
def test_names_count_as_whole_words(model, name):
    page = f'<body><ul class="menu"><li><a href="/">Home</a></li></ul><div class="{name}"><h1>{WHOLE[0]}</h1>{BODY}</div><div class="footer">About us</div></body>'
    assert text(page, model) == WHOLE


@pytest.mark.parametrize("tag", ["div", "section"])
@pytest.mark.parametrize("name", ["comments", "comment-list", "replies", "discussion"])
def test_comments_inside_the_article_go(model, tag, name):
    remarks = f'<{tag} class="{name}"><h3>2 remarks</h3><p>I like this a lot, thank you.</p><p>So do I, great work.</p></{tag}>'
    assert text(f"<body><header>Our site</header><article><h1>{WHOLE[0]}</h1>{BODY}{remarks}</article></body>", model) == WHOLE


def test_text_without_markup_is_the_article(model):
    assert text("Only a sentence &amp; no   markup.", model) == ["Only a sentence & no markup."]


def test_a_long_article_stays_whole(model):
    many = [f"Line {i} of a very long report about rivers, lakes and seas." for i in range(700)]
    assert text("<body><nav><a href='/'>Home</a></nav><article>" + "".join(f"<p>{p}</p>" for p in many) + "</article></body>", model) == many


@pytest.mark.parametrize("junk", ["<a ", '<a "', "<!", "<script", "<div></p>", "</x>", "<article><div></main>"])
def test_broken_pages_take_linear_time(model, junk):
    started = time.process_time()
    html.main_texts([junk * 20_000], model)
    assert time.process_time() - started < 10
