"""Page layouts labelled by hand, as training examples for the content model.

``data-label="1"`` marks the main text and ``"0"`` parts inside it that are not.
The texts are made up: ``{P}`` stands for a paragraph, ``{S}`` for a short sentence,
``{T}`` for a few words and ``{L}`` for a link.
"""

from __future__ import annotations

import re

LAYOUTS = (
    '<nav>{L}{L}{L}</nav><article data-label="1"><h1>{T}</h1><p>{P}</p><p>{S}</p><p>{P}</p></article><aside><h3>{T}</h3><p>{S}</p>{L}</aside><footer><p>{S}</p>{L}</footer>',
    '<header><div>{T}</div><p>{S}</p></header><main data-label="1"><h1>{T}</h1><p>{P}</p><ul><li>{S}</li><li>{T}</li></ul><p>{P}</p></main><footer>{S}</footer>',
    '<header>{T}<nav><ul><li>{L}</li><li>{L}</li></ul></nav></header><article data-label="1"><header data-label="1"><h1>{T}</h1></header><p>{P}</p><blockquote>{S}</blockquote><p>{P}</p><aside data-label="0"><p>{P}</p></aside><p>{S}</p></article><footer>{S}</footer>',
    '<article data-label="1"><h1>{T}</h1><p>{P}</p><div class="ad" data-label="0">{S}</div><p>{P}</p><p>{T}</p><div class="share" data-label="0">{L}{L}</div></article><section class="comments"><h2>{T}</h2><div><p>{P}</p></div><div><p>{S}</p></div></section>',
    '<article data-label="1"><h1>{T}</h1><p>{S}</p><p>{P}</p><section id="comments" data-label="0"><h2>{T}</h2><article class="comment"><p>{P}</p></article><article class="comment"><p>{S}</p></article></section></article>',
    '<div class="cookie-notice"><p>{P}</p><button>{T}</button></div><div id="content" data-label="1"><h1>{T}</h1><p>{P}</p><p>{S}</p><h2>{T}</h2><p>{P}</p></div><div id="sidebar"><p>{S}</p><ul><li>{L}</li><li>{L}</li></ul></div>',
    '<div class="menu">{L}{L}{L}</div><div class="wrapper"><div class="post-content" data-label="1"><h1>{T}</h1><p>{P}</p><p>{P}</p><form data-label="0"><label>{T}</label><p>{S}</p><button>{T}</button></form><p>{S}</p></div><div class="related"><h3>{T}</h3>{L}{L}</div></div>',
    '<div><ul><li>{L}</li><li>{L}</li><li>{L}</li></ul></div><div data-label="1"><h1>{T}</h1><p>{P}</p><p>{P}</p><p>{S}</p><p>{P}</p></div><div>{L}{L}</div>',
    '<article data-label="1"><h1>{T}</h1><p>{P}</p><table><tr><th>{T}</th><th>{T}</th></tr><tr><td>{T}</td><td>{S}</td></tr></table><pre>{S}</pre><dl><dt>{T}</dt><dd>{S}</dd></dl><p>{L}</p><nav data-label="0">{L}{L}</nav></article><div class="newsletter"><p>{S}</p><form><input><button>{T}</button></form></div>',
    '<div role="banner">{T}</div><div role="alert">{S}</div><div role="main" data-label="1"><h2>{T}</h2><section><p>{P}</p><p>{S}</p></section><section><h3>{T}</h3><p>{P}</p><div class="promo" data-label="0"><p>{P}</p></div></section></div><div role="contentinfo"><p>{S}</p></div>',
    '<aside class="notice"><p>{P}</p></aside><main><div class="breadcrumbs">{L}{L}</div><article data-label="1"><h1>{T}</h1><div><p>{P}</p><figure><figcaption>{S}</figcaption></figure></div><p>{S}</p><footer data-label="0">{S}</footer></article><aside><p>{P}</p></aside></main>',
    '<nav>{L}{L}</nav><div class="ad">{S}</div><article data-label="1"><h1>{T}</h1><p>{T}</p></article><footer>{S}</footer>',
    '<form><p>{S}</p><button>{T}</button></form><article data-label="1"><p>{S}</p></article><div class="sponsored"><p>{P}</p></div><footer><p>{P}</p></footer>',
    '<nav>{L}{L}{L}</nav><div class="banner"><p>{S}</p></div><footer>{S}</footer>',
)
FILL = {"P": "{0} went to the {0}, as it often did. " * 6, "S": "The {0} is here.", "T": "About {0}", "L": '<a href="/{0}">Some {0}</a>'}


def labelled_layouts() -> list[str]:
    """The layouts as pages with text in place of the letters."""
    place = iter(range(10**6))
    fill = lambda m: FILL[m[1]].replace("{0}", f"thing{next(place)}")
    return [f"<html><head><title>thing</title></head><body>{re.sub('{([PSTL])}', fill, layout)}</body></html>" for layout in LAYOUTS]
