"""Main text of made-up hosts, against what each page was built from."""

from __future__ import annotations

import random

import pytest

from slotwise.llm.main_text import extract_main_text

FRAMES = {
    # A frame puts the menu, heading, paragraphs and footer of a page together.
    "plain": "<body><nav>{menu}</nav><article><h1>{head}</h1>{body}</article><footer>{foot}</footer></body>",
    "heading outside the body": "<body><div class=top>{menu}</div><article><h1>{head}</h1><div class=body>{body}</div></article><div class=end>{foot}</div></body>",
    "telling classes": "<body class='single no-sidebar'><div class=top>{menu}</div><article class='post tag-search'><h1>{head}</h1><div>{body}</div></article><p>{foot}</p></body>",
    "two parts": "<body><div class=top>{menu}</div><main><section class=lead><h1>{head}</h1>{lead}</section><section class=rest>{body}</section></main><div class=end>{foot}</div></body>",
    "a lone section": "<body><div class=top>{menu}</div><article><h1>{head}</h1><div class=body>{body}</div>{lone}</article><div class=end>{foot}</div></body>",
}


def page(rng: random.Random, frame: str, lone: bool) -> tuple[str, str]:
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))
    head, lead, body, extra = words(5), [words(60)], [words(rng.randint(30, 60)) for _ in range(3)], words(40)
    html = lambda parts: "".join(f"<p>{p}</p>" for p in parts)
    filled = FRAMES[frame].format(
        menu="<a>Home</a> <a>About us</a>", foot="All texts are ours", head=head, lead=html(lead), body=html(body), lone=f"<section><p>{extra}</p></section>" * lone)
    parts = [head, *(lead if "{lead}" in FRAMES[frame] else []), *body, *([extra] if lone and "{lone}" in FRAMES[frame] else [])]
    return filled, " ".join(parts)


@pytest.mark.parametrize("frame", FRAMES)
def test_text_of_each_page(spark, frame):
    rng = random.Random(frame)
    built = [page(rng, frame, lone=i == 3) for i in range(8)]
    rows = [(i, f"https://host.example/{i}", html) for i, (html, _) in enumerate(built)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert found == {i: text for i, (_, text) in enumerate(built)}
