"""Labelled text blocks that the main-text classifier is trained on.

The pages are made up for this purpose. Each comes with one sign per text
block in page order: ``+`` for the article's own text, ``-`` for the rest.
"""

_LONG = "The river rose for three days before the old bridge gave way, and the village had to find another road to the market."
_MORE = "Nobody had expected it, since the summer had been dry and the engineers had looked at the pillars only a year before."

EXAMPLES = [
    (
        "<head><title>Bridge lost</title></head><body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>"
        f"<article><h1>Bridge lost</h1><p>{_LONG}</p><p>No one was hurt.</p><p>{_MORE}</p><p>So.</p></article>"
        "<footer>&copy; The Valley Post, all texts and pictures</footer></body>",
        "---+++++-",
    ),
    (
        f"<div class='ad'>Buy two lamps today and get one for free.</div><article><h1>On lamps</h1><p>Yes.</p><p>{_LONG}</p>"
        f"<p>See <a>our list of lamps</a></p><p>{_MORE}</p></article><footer>{_MORE}</footer>",
        "-+++++-",
    ),
    (
        f"<header><a>Valley Post</a> since 1911</header><main><h2>Weather</h2><p>{_LONG}</p><ul><li>rain</li><li>more rain</li></ul></main>"
        f"<aside><h3>Most read</h3><p>{_MORE}</p><a>Ten soups for cold days</a></aside>",
        "-++++---",
    ),
    (
        f"<div id='cookie-notice'>{_LONG}</div><div class='story'><h1>Harvest</h1><p>{_LONG}</p><p>{_MORE}</p><p>A good year.</p><p>{_LONG}</p></div>"
        "<div><a>About us</a> <a>Contact</a> <a>Imprint</a></div>",
        "-+++++-",
    ),
    (
        f"<article><header><h1>The mill</h1></header><p>{_LONG}</p><blockquote>It was loud.</blockquote>"
        f"<section class='comments'><h3>Comments</h3><p>{_MORE}</p><p>First!</p></section></article>",
        "+++---",
    ),
    (
        f"<form><label>Your mail</label><p>{_MORE}</p><button>Send</button></form><main><p>{_LONG}</p><p>Then it stopped.</p><table><tr><td>1911</td><td>flood</td></tr></table></main>",
        "---++++",
    ),
    (
        f"<div><a>Start</a></div><div><a>Sport</a></div><div><p>{_LONG}</p><p>{_MORE} <a>More on this</a></p><p>{_LONG}</p></div>"
        "<div><a>Next page</a></div><div>Share</div><div><a>Terms of use and privacy</a></div>",
        "--+++---",
    ),
    (
        f"<div class='related-links'><p>{_LONG}</p></div><article><p>Short.</p><div class='newsletter promo'>{_MORE}</div><p>It ends here.</p>"
        f"<p><a>A whole line that is a link inside the article</a></p></article><p>Log in</p>",
        "-+-++-",
    ),
    (
        "<nav><a>Start</a></nav><article><p><a>The first part</a></p><p>Not long.</p><p><a>The second part</a></p><p>Nor this.</p><p>End.</p>"
        "<p><a>Third</a></p><p>Gone.</p></article><div><a>Up</a></div><div>Page 3</div>",
        "-+++++++--",
    ),
    (
        f"<form id='aspnetForm'><nav><a>Start</a></nav><div class='content with-sidebar'><h1>The ferry</h1><p>{_LONG}</p><p>{_MORE}</p><p>{_LONG}</p></div>"
        "<div class='sidebar'><p>Most read today</p></div><footer>The Valley Post</footer></form>",
        "-++++--",
    ),
    (
        f"<div class='elementor-widget-container'><div class='menu'><a>Start</a></div><article><h1>The ferry</h1><p>{_LONG}</p><p>It runs again.</p></article>"
        f"<div class='comments'><p>{_MORE}</p></div></div>",
        "-+++-",
    ),
]
