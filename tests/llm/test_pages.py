"""Main text of pages: which parts of common markup count. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from martlet.llm.html import main_text

TEXT = "A sentence, long enough, that says something of interest to a reader."
OTHER = "Another one, also of some length, which tells how the story went on."


def test_an_icon_does_not_swallow_the_article():
    assert main_text(f"<article><h1>Title</h1><svg/><p>{TEXT}</p></article>") == f"Title\n{TEXT}"
    assert main_text(f"<article><h1>Title</h1><svg><p>{TEXT}</p></article>") == f"Title\n{TEXT}"
    assert main_text(f"<article><h1>Title</h1><svg><title>Icon</title></svg><p>{TEXT}</p></article>") == f"Title\n{TEXT}"


def test_articles_side_by_side_are_all_kept():
    page = f"<body><article><p>{TEXT}</p></article><article><p>{OTHER}</p></article><section><p>{TEXT}</p></section></body>"
    assert main_text(page) == f"{TEXT}\n{OTHER}"


@pytest.mark.parametrize("name", ["share-price", "navigable", "ad-hoc", "social-history", "comment-free", "article-header"])
def test_names_count_only_as_a_whole(name):
    assert main_text(f"<article><p>{TEXT}</p><div class={name}>{OTHER}</div></article>") == f"{TEXT}\n{OTHER}"


@pytest.mark.parametrize("name", ["share", "share-buttons", "shareButtons", "box ad-300x250", "sidebar-left", "comment-list", "cookie-notice", "related-stories"])
def test_what_surrounds_an_article_is_left_out_within_it_too(name):
    assert main_text(f"<article><p>{TEXT}</p><div class='{name}'>{OTHER}</div></article>") == TEXT


def test_headlines_in_the_header_of_an_article():
    assert main_text(f"<header>Site</header><article><div><header><h1>Title</h1></header><p>{TEXT}</p></div></article>") == f"Title\n{TEXT}"
    assert main_text(f"<main><h1>Title</h1><article><p>{TEXT}</p></article></main>") == f"Title\n{TEXT}"
    assert main_text(f"<div class=header>Site, name, and motto</div><article><div class=header>Title</div><p>{TEXT}</p></article>") == f"Title\n{TEXT}"


def test_an_unlikely_name_on_a_container_of_the_page_loses_nothing():
    assert main_text(f"<div class=widget><h1>Title</h1><p>{TEXT}</p><div class=sidebar>Popular</div></div>") == f"Title\n{TEXT}"


def test_a_short_teaser_does_not_replace_the_text():
    text = "".join(f"<p>{TEXT}</p>" for _ in range(5))
    assert main_text(f"<div>{text}</div><div><article><p>Read this, too.</p></article></div>") == "\n".join([TEXT] * 5)


def test_the_end_of_a_phrase_does_not_close_blocks():
    assert main_text(f"<article><b><div><p>{TEXT}</b></p></div><p>{OTHER}</p></article><p>Imprint</p>") == f"{TEXT}\n{OTHER}"


def test_time_grows_with_the_length_of_a_page_only():
    n = 50_000
    start = time.process_time()
    assert main_text("<div>" * n + TEXT + "</div>" * n) == TEXT
    assert main_text("<li>" + "<b>" * n + "<li>x" * n).count("x") == n
    assert main_text("<svg>" * n + TEXT) == TEXT
    assert time.process_time() - start < 20
