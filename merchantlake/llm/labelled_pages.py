"""Small pages, made up to train the block classifier; ``data-main`` marks the main text."""

PAGES = (
    # An article among the usual furniture, with short paragraphs and long adverts.
    """<html><head><title>River</title><style>p{margin:0}</style></head><body>
    <header><a href="/">The Daily</a><p>News that matters to everyone in the valley, every single day</p></header>
    <nav><ul><li><a href="/a">World</a></li><li><a href="/b">Local news</a></li><li>Menu</li></ul></nav>
    <div class="ad">Buy two lamps today and get the third one for free while our stock lasts.</div>
    <article><h1 data-main>The river is back</h1><p data-main>After nine dry summers water reached the old bridge.</p>
    <p data-main>It rained.</p><p data-main>Farmers on both banks say that they had given up hope, and that the
    fields need several more wet years before anyone can speak of a recovery worth the name.</p>
    <p data-main>Read the <a href="/r">full report of the water board</a></p><p data-main>Yes.</p>
    <section class="comments"><p>I remember the flood of that year, my father lost both of his boats.</p>
    <p>Nice</p></section></article>
    <aside><h3>Most read</h3><p>Ten recipes for a rainy day that your family will love</p></aside>
    <footer>All rights reserved. Written and printed in the valley since the old days.</footer></body></html>""",
    # No article element: only words and links tell the text from the rest.
    """<html><body><div><a href="/">Home</a> <a href="/x">Archive</a> <a href="/y">About</a></div>
    <div><p data-main>The committee met on Monday to discuss the new timetable, which had drawn more letters than any
    other matter this year, and heard eleven speakers before the lights went out.</p>
    <p data-main>Trains will now leave at ten past the hour, and the last one waits for the theatre to close its doors
    so that nobody has to walk home over the pass in winter.</p>
    <p data-main>A second meeting is planned, at which the fares and the state of the waiting room are to be talked
    about in public.</p></div>
    <div><a href="/1">Older posts from the same desk</a></div><div><a href="/2">Newer</a></div>
    <div>Imprint</div></body></html>""",
    # A blog with notices, a form and readers' comments after the text.
    """<html><body><div id="cookie-notice"><p>We use cookies to make this site work and to learn how it is used.</p>
    <button>Accept all of them</button></div><div class="menu"><a href="/">Start</a> | <a href="/all">All posts</a></div>
    <main><h2 data-main>Sharpening a plane</h2><p data-main>Start with a flat stone.</p><ul><li data-main>Keep the
    angle.</li><li data-main>Count the strokes, and change sides after every ten of them.</li></ul>
    <blockquote data-main>A dull iron is a teacher of patience.</blockquote></main>
    <form><label>Your name</label><p>Leave your address and we will write to you once a month, no more.</p></form>
    <div class="comments"><article><p>Thank you, this helped me with my grandfather's tools last weekend.</p></article>
    <article><p>Which stone do you use for the first pass, and where did you buy it?</p></article></div>
    <div class="sidebar"><p>The author builds boats and writes about them when it rains.</p></div></body></html>""",
    # Short text with a long notice and links on both sides.
    """<html><body><div class="banner">The shop is closed on Friday because of the stocktaking, sorry for that.</div>
    <nav><a href="/p">Prices</a></nav><article><header><h1 data-main>Hours</h1></header>
    <p data-main>Open daily.</p><p data-main><a href="/map">Map</a></p></article>
    <nav><a href="/q">Questions</a><p>Pick a page from the list to learn more about the house</p></nav>
    <footer><p>Call us</p></footer></body></html>""",
    # The whole page stands in a form and in a part that is named after its sidebar.
    """<html><body><form action="/page"><div class="has-sidebar"><nav><a href="/">Home</a></nav>
    <article><h1 data-main>Bees in the tower</h1><p data-main>The swarm moved in over the bells in May.</p>
    <p data-main>The sexton wears a veil now, and visitors are asked to come up in small groups only.</p></article>
    <div class="sidebar"><p>Guided tours start at the gate every full hour.</p></div></div></form></body></html>""",
    # Pages that end in their text: in an article, in a main element, in a plain part, and in nothing at all.
    """<html><body><nav><a href="/">Home</a></nav><article><h1 data-main>Ferry</h1>
    <p class="ad">Rent a bicycle at the pier and see the whole island in a single afternoon.</p>
    <p data-main>The morning boat is full until August.</p><p data-main>Ask again then.</p></article></body></html>""",
    """<html><body><header><a href="/">Museum</a></header><main><p data-main>The clock room is open again after two
    years of work on its floor and windows.</p><p data-main>Welcome.</p></main></body></html>""",
    """<html><body><div><a href="/">Home</a> <a href="/letters">Letters</a></div><div><p data-main>Your paper wrote that
    the mill was sold, but it was only let, and for no more than ten years.</p><p data-main>Please put that right in your
    next issue, as people have begun to ask us where we are going to live.</p></div></body></html>""",
    """<html><body><p data-main>This page has moved to the new address of the society.</p></body></html>""",
    """<p data-main>Closed today.</p>""",
    """<p data-main>Closed.</p>""",
)
