"""Hand-written synthetic HTML pages that mimic common site layouts.

``[12]`` expands to twelve words of main content, and ``(12)`` to twelve words of boilerplate.
"""

import re

from streetflux.llm.block_features import extract_block_features
from streetflux.llm.decision_tree import Tree
from streetflux.llm.html_blocks import extract_text_blocks

_LINKS = (
    "<li><a href=/a>(1)</a></li><li><a href=/b>(2)</a></li><li><a href=/c>(1)</a></li>"
)
PAGE_TEMPLATES = {
    "newspaper": f"""<div id=consent-banner><p>(28) <a href=/privacy>(2)</a></p><button>(1)</button></div>
        <header class=site-header><a class=logo href=/>(2)</a><nav><ul>{_LINKS}</ul></nav></header>
        <main><article class=story><header><h1>[9]</h1><p class=standfirst>[24]</p></header>
        <div class=story-body><p>[41]</p><p>[33] <a href=/x>[3]</a> [8]</p><div class="ad ad-inline">(1)</div>
        <p>[52]</p><h2>[3]</h2><p>[38]</p><blockquote><p>[17]</p></blockquote><p>[12]</p></div>
        <div class=share-tools><ul>{_LINKS}</ul></div></article>
        <section class=most-read><h2>(2)</h2><ol><li><a href=/1>(9)</a><li><a href=/2>(11)</a></ol></section></main>
        <footer><ul>{_LINKS}</ul><p>(14)</p></footer>""",
    "blog": f"""<div id=page><div id=header><h1 class=site-title><a href=/>(3)</a></h1><p class=tagline>(6)</p></div>
        <div id=access><ul>{_LINKS}</ul></div><div id=primary><div class="post hentry category-travel">
        <h2 class=entry-title><a href=/p>[7]</a></h2><div class=entry-content><p>[64]</p><p>[5]</p><p>[88]</p>
        <ul><li>[6]</li><li>[11]</li></ul><p>[29]</p></div></div>
        <div id=comments><h3>(4)</h3><ol class=commentlist><li><div class=comment-author>(2)</div><p>(35)</p></li>
        <li><div class=comment-author><a href=/u>(1)</a> (1)</div><p>(12)</p></li></ol></div></div>
        <div id=secondary class=widget-area><h3>(1)</h3><p>(31)</p><h3>(1)</h3><ul>{_LINKS}</ul></div>
        <div id=colophon>(5) <a href=/w>(1)</a></div></div>""",
    "documentation": f"""<nav class=sidebar><form><input name=q></form><p class=caption>(1)</p><ul>{_LINKS}</ul></nav>
        <div class=document><ul class=breadcrumbs>{_LINKS}</ul><div role=main><section id=search-options>
        <h1>[2]<a class=headerlink href=#s>[1]</a></h1><p>[35]</p><pre>[14]</pre><p>[19]</p>
        <section id=related-settings><h2>[2]</h2><p>[27]</p><dl><dt>[1]</dt><dd><p>[15]</p></dd></dl></section>
        </section></div><footer><a href=/prev>(1)</a> <a href=/next>(1)</a><hr><p>(9)</p></footer></div>""",
    "encyclopedia": f"""<div id=top-bar><ul>{_LINKS}</ul></div><div id=content><h1>[2]</h1><div id=body-text>
        <p>[9] <a href=/1>[2]</a> [14] <a href=/2>[1]</a> [21]<sup><a href=#1>[1]</a></sup></p>
        <div id=toc class=toc><h2>(1)</h2><ul>{_LINKS}</ul></div><h2>[1]</h2><p>[30] <a href=/3>[3]</a> [44]</p>
        <h2>[2]</h2><p>[57]</p></div><div id=catlinks><a href=/c>(1)</a>: <ul>{_LINKS}</ul></div></div>
        <div id=footer><ul><li>(12)</li><li>(25) <a href=/l>(4)</a></li></ul></div>""",
    "old home page": """<table width=100%><tr><td colspan=2><font size=6>(4)</font></td></tr><tr><td valign=top>
        <a href=/1>(1)</a><br><a href=/2>(2)</a><br><a href=/3>(1)</a></td><td valign=top><h2>[5]</h2>[48]<br><br>[71]
        <br><br>[22]</td></tr></table><hr><center><font size=1>(8)</font></center>""",
    "server-side form": f"""<form id=mainForm method=post><div class=topbar><span>(2)</span> <a href=/in>(2)</a></div>
        <ul class=navbar>{_LINKS}</ul><div class=container><div class=col-left><ul>{_LINKS}</ul></div>
        <div class=col-middle><h2>[6]</h2><p>[45]</p><p>[39]</p><p>[8]</p></div></div>
        <div class=footer><p>(17)</p></div></form>""",
    "recipe": f"""<header><nav><ul>{_LINKS}</ul></nav></header><div class=newsletter-popup><h3>(5)</h3><p>(15)</p></div>
        <article class="recipe tag-cookies"><h1>[4]</h1><p>[58]</p><h2>[1]</h2>
        <ul class=ingredients><li>[3]<li>[4]<li>[2]</ul>
        <h2>[1]</h2><ol><li>[21]<li>[16]<li>[9]</ol><aside class=related><h3>(4)</h3><ul>{_LINKS}</ul></aside>
        </article><section class=reviews id=comments><h2>(1)</h2><div class=review><b>(2)</b><p>(23)</p></div></section>
        <footer><p>(7)</p></footer>""",
    "paper": f"""<div class=skip><a href=#m>(4)</a></div><header><ul>{_LINKS}</ul></header><main id=m>
        <h1 class=article-title>[14]</h1><article><section id=abstract><h2>[1]</h2><p>[140]</p></section>
        <section id=related-work><h2>[2]</h2><p>[95]</p><p>[60]</p></section><section id=side-effects><h2>[2]</h2>
        <p>[77]</p><table><tr><th>[1]<th>[2]<tr><td>[1]<td>[1]</table></section></article>
        <aside><h2>(2)</h2><p><a href=/r>(12)</a></p></aside></main><footer>(20)</footer>""",
    "utility classes": """<div id=root>
        <div class="flex h-16"><a href=/>(1)</a><a href=/p>(1)</a><a href=/d>(2)</a></div>
        <div class="mx-auto max-w-2xl"><div class=mb-8><h1 class="text-4xl font-bold">[8]</h1></div>
        <div class=prose><div><p>[47]</p></div><div><p>[36]</p></div><div><h2>[4]</h2></div><div><p>[55]</p></div></div>
        <div class="mt-12 rounded"><h3>(5)</h3><p>(13)</p><a href=/s>(3)</a></div></div>
        <div class="border-t py-8"><div>(6)</div><div><a href=/t>(1)</a> <a href=/v>(1)</a></div></div></div>""",
    "short notice": f"""<div class=masthead><p>(3)</p><ul class=menu>{_LINKS}</ul></div><div class=alert>(16)</div>
        <main><h1>[6]</h1><p>[19]</p><p>[7]</p></main><div class=site-footer><p>(34)</p><ul>{_LINKS}</ul></div>""",
}


def _expand_placeholder(placeholder: re.Match) -> str:
    return " ".join(["main" if placeholder[1] == "[" else "else"] * int(placeholder[2]))


def block_accuracy(
    pages: dict[str, str], classifier: Tree, keep_attributes: bool
) -> float:
    """Return the classifier's accuracy over all blocks, with or without the class, id and role attributes."""
    is_correct = []
    for page in pages.values():
        page = re.sub(r"([\[(])(\d+)[\])]", _expand_placeholder, page)
        blocks = extract_text_blocks(
            page
            if keep_attributes
            else re.sub(r" (class|id|role)=", r" data-\1=", page)
        )
        is_correct += list(
            classifier.predict(extract_block_features(blocks))
            == ["main" in block.text for block in blocks]
        )
    return sum(is_correct) / len(is_correct)
