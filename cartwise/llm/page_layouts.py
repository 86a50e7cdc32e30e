"""Labelled pages that the main-text model is fitted on.

Each page combines one way to mark up an article with some of the things that
surround articles on the web.  ``+`` before a tag marks an element as content, ``-``
as anything else.  All wording is invented filler.
"""

from __future__ import annotations

import re
from itertools import product

WRAPPERS = [("<+article>", "</article>"), ("<+main>", "</main>"), ("<+main><+article>", "</article></main>"),
            ('<+div class="post-content">', "</div>"), ('<+div id="article-body">', "</div>"),
            ('<-div id="page"><+section class="entry">', "</section></div>"), ('<+div class="story-text">', "</div>"),
            ("<+div><+div><+div>", "</div></div></div>"), ("<+section>", "</section>"), ("", "")]
PLAIN = ("<+div><+div><+div>", "<+section>", "")
BODIES = ["<+h1>A title</h1><+p>One short line.<+p>Another, longer paragraph of the article goes here.</p><+p>End.</p>",
          "<+h1>A title</h1><+div><+div><+div>Text in plain divisions.</div><+div><+p>More.</p></div>"
          "<+ul><+li>first point<+li>second point</ul></div></div>",
          "<+h2>Heading</h2><+p><a href=x>A linked sentence</a></p><+blockquote><+p>Quoted words.</p></blockquote>"
          "<+table><+tr><+td>cell</td></tr></table>",
          "<+header><+h1>Title of the article</h1></header><+p>Words.</p><-aside class=related><-p>See also</p></aside>"
          "<+p>More words.</p>",
          "Words that stand in no element of their own.<br>More of them.",
          '<+h1 class="headline">A title</h1><+p>Words.</p><+h2 id="head-office">The office</h2><+p id="share-price">The price.</p>'
          '<+div class="form-of-words"><+p class="side-note">A note.</p></div><+ul id="related-terms"><+li>A term</ul>']
BEFORE = ["<-nav><-ul><-li><a href=a>Home</a></li><-li><a href=b>News</a></li></ul></nav><-div class=ad>Buy now.</div>",
          "<-header><-h1>Site name</h1><-p>The slogan of the site</p></header><-div class='cookie-notice'><-p>We use "
          "cookies.</p></div>",
          "<-div class=menu><a href=a>Start</a></div><-form action=s><-p>Search the site</p></form>",
          "<-div id=banner><-p>Today only, a long and tempting offer for every reader of this site.</p></div>"
          "<-ul class=breadcrumb><-li><a href=x>Up</a></ul>"]
AFTER = ["<-footer>&copy; the site, all rights reserved.</footer>",
         "<-section id=comments><-h2>Comments</h2><-div class=comment><-p>I do not agree with any of this.</p></div>"
         "</section><-footer><-p>Imprint</p></footer>",
         "<-aside><-h3>Most read</h3><-p>A teaser for another story.</p></aside><-div class=newsletter><-p>Subscribe</p></div>",
         "<-div class=sidebar><-p>About the author</p></div><-div class=footer><-p>Contact</p></div>"]


def labelled_pages() -> list[tuple[str, list[bool]]]:
    """Every combination as HTML, with the state of each element in page order."""
    pages = []
    for k, ((start, end), body, before, after) in enumerate(product(WRAPPERS, BODIES, BEFORE, AFTER)):
        # Where nothing marks the article, the page's body itself holds it.
        marked = f"<{'+' if start in PLAIN else '-'}body>{before}{start}{body}{end}{after}</body>"
        if start in PLAIN and k % 2:  # the tags of the page's body may be left out
            marked = marked.removeprefix("<+body>").removesuffix("</body>")
        pages.append((re.sub(r"<[+-]", "<", marked), [sign == "+" for sign in re.findall(r"<([+-])", marked)]))
    return pages
