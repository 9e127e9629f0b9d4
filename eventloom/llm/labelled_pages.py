"""Pages with labelled main text, from which the page model learns.

The pages are made up from common layouts. ``data-main=1`` marks an element and what lies in it as main text,
``data-main=0`` takes an inner element out again.
"""

from __future__ import annotations

import itertools

_SENTENCE = "The council met on Tuesday to discuss the plan for the old harbour and heard from residents for two hours. "


def _paragraphs(n: int) -> str:
    return "".join(f"<p>{_SENTENCE * (1 + k % 3)}</p>" for k in range(n)) + "<p>A short line.</p>"


def _links(n: int) -> str:
    return "".join(f'<li><a href="/{k}">Topic {k}</a></li>' for k in range(n))


#: What stands before and after the main text.
_BEFORE = [
    f"<nav><ul>{_links(6)}</ul></nav><div class=ad>Buy new shoes today.</div>",
    f"<header><h2>Daily News</h2><ul class='menu'>{_links(4)}</ul></header><div class='cookie-notice'>We use cookies. <a href=/c>More</a></div>",
    f"<header class=site-header><div id=logo>Our Site</div><form class=search>Search the site</form></header><div class='breadcrumbs'><a href=/>Home</a></div>",
    f"<div id='top-menu'><ul>{_links(5)}</ul></div><div class='banner promo'><p>{_SENTENCE}</p></div>",
]
_AFTER = [
    "<footer>&copy; 2020 Example. All rights reserved.</footer>",
    f"<aside class=sidebar><h3>Most read</h3><ul>{_links(5)}</ul><p>{_SENTENCE}</p></aside><footer><p>Contact us at the office.</p></footer>",
    f"<section id=comments><h3>Comments</h3><div class=comment><p>{_SENTENCE * 2}</p></div><div class=comment><p>I agree.</p></div></section><footer><ul>{_links(3)}</ul></footer>",
    f"<div class='comments-area'><ol><li><p>{_SENTENCE}</p></li></ol><form><p>Leave a reply</p></form></div><div class=footer>Imprint</div>",
]
#: The main text with what disturbs it inside.
_MAIN = [
    f"<article data-main=1><h1>Harbour plan</h1>{_paragraphs(4)}</article>",
    f"<article data-main=1><h1>Harbour plan</h1><p><b>{_SENTENCE}<br>{_paragraphs(1)}</article>",
    f"<main data-main=1><h1>Harbour</h1>{_paragraphs(2)}<ul><li>First the piers.</li><li>Then the road.</li></ul><div class=share data-main=0><a href=/s>Share this</a></div>{_paragraphs(1)}</main>",
    f"<div class='post-content' data-main=1><h2>Harbour plan</h2>{_paragraphs(3)}<aside data-main=0><p>Related: {_SENTENCE}</p></aside><blockquote>{_SENTENCE}</blockquote></div>",
    f"<article data-main=1><header><h1>Harbour plan</h1></header><section><h2>Costs</h2>{_paragraphs(2)}<table><tr><td>Piers</td><td>20</td></tr></table></section>"
    f"<div class=advertisement data-main=0><p>{_SENTENCE}</p></div><footer data-main=0>Filed under towns</footer></article>",
    f"<div id=main><div class=entry data-main=1>{_paragraphs(2)}<pre>a = 1</pre></div><div class='newsletter' data-main=0><form><p>Sign up for our letter.</p></form></div></div>",
    "<article data-main=1><h1>Note</h1><p>Closed today.</p></article>",
    "<article data-main=1><h1>Closed</h1><p><b>Closed.<br></article>",
    "<main data-main=1><p>Closed today.</p></main>",
    f"<article data-main=1><h1>Harbour plan</h1>{_paragraphs(2)}<form data-main=0>Your e-mail <input></form><section class='comments' data-main=0><h3>Replies</h3>"
    f"<p>{_SENTENCE * 3}</p><p>Thanks.</p></section><p>More on Friday.</p></article>",
    f"<article data-main=1><nav data-main=0><ul>{_links(3)}</ul></nav><h1>Harbour plan</h1>{_paragraphs(1)}<div class='reader-comments' data-main=0><div><p>{_SENTENCE * 2}</p></div></div></article>",
    f"<h1 data-main=1>Harbour plan</h1><p data-main=1>{_SENTENCE * 2}</p><p data-main=1>It opens soon.</p><p data-main=1>{_SENTENCE}</p>",
    f"<div><div data-main=1><h1>Harbour plan</h1>{_paragraphs(3)}</div></div>",
    f"<article data-main=1><h1>Harbour plan</h1>{_paragraphs(2)}<ul>{_links(3)}</ul></article>",
    f"<main data-main=1><h1>Harbour plan</h1>{_paragraphs(1)}<h2>Sources</h2><ol>{_links(2)}</ol><p>More on Friday.</p></main>",
]
#: Pages of nothing but main text.
_PLAIN = [
    "<h1>Harbour plan</h1><p>It opens soon.</p><p>More on Friday.</p>",
    "It opens soon.",
    _SENTENCE * 3,
    "<p>It opens soon.</p>",
    f"<div><h2>Harbour plan</h2>{_paragraphs(2)}</div>",
    "<ul><li>First the piers.</li><li>Then the road.</li></ul>",
    f"<h1>Harbour plan</h1><ul>{_links(3)}</ul><table><tr><td>Piers</td><td>20</td></tr></table>",
]


def labelled_pages() -> list[str]:
    """Every combination of what stands before, in and after the main text, and as many plain pages as one of these has."""
    head = "<!DOCTYPE html><html><head><title>Harbour plan</title></head><body data-main=0>"
    plain = [f"{start}<body data-main=1>{text}</body></html>" for text in _PLAIN for start in ("<html>", "<html><head><title>Harbour plan</title></head>")] * (len(_BEFORE) * len(_AFTER) // 2)
    return [f"{head}{a}{main}{b}</body></html>" for a, main, b in itertools.product(_BEFORE, _MAIN, _AFTER)] + plain
