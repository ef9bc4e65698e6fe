"""Small labelled pages, made up for training: the main text stands between ``<!--main-->`` and ``<!--/main-->``.

Boxes within an article stand between two such parts.
"""

LABELLED_PAGES = (
    """<html><head><title>River walk</title><meta charset="utf-8"></head><body><nav class="menu"><ul><li><a>Home</a></li>
    <li><a>Walks</a></li><li><a>Maps</a></li></ul></nav><div class="ad">Buy boots now with half off</div><article>
    <!--main--><h1>A walk by the river</h1><p>The path starts at the old mill and follows the water.</p><p>It takes
    <b>two</b> hours.<br>Bring <a>a map</a>.</p><ul><li>Boots</li><li>Water</li></ul><!--/main--></article>
    <footer>All rights reserved by the walking club</footer></body></html>""",
    """<body><header class="header"><div class="logo">Daily Paper</div><form class="search"><input><button>Find</button>
    </form></header><div class="breadcrumb"><a>News</a><a>Local</a></div><main><!--main--><h1>Bridge opens</h1><p>The new
    bridge opened on Monday after two years of work.</p><blockquote>We waited long</blockquote><p>Buses cross it from
    <em>June</em> on.</p><!--/main--></main><aside class="sidebar"><h3>Most read</h3><ul><li><a>Storm</a></li><li><a>Fair</a>
    </li></ul></aside><section class="comments" id="comments"><h3>Reader comments</h3><div class="comment">I will use it
    daily</div><div class="reply">So will I</div></section><footer class="footer">Contact and imprint</footer></body>""",
    """<body><div id="cookie" class="cookie notice banner">This site uses cookies to count visits <button>Accept</button></div>
    <div class="navbar navigation"><a>Start</a><a>Recipes</a></div><div class="post entry content"><!--main--><h2>Lentil
    soup</h2><p>Wash the lentils and chop an onion.</p><ol><li>Fry the onion.</li><li>Add water and lentils.</li></ol>
    <table><tr><th>Salt</th><td>one spoon</td></tr></table><p>Cook for half an hour.</p><!--/main--></div>
    <div class="share social"><a>Send</a><a>Print</a></div><div class="related recommended"><h4>You may like</h4><a>Bean stew
    </a></div><div class="newsletter subscribe"><form><label>Get a recipe a week</label><input></form></div>
    <div class="copyright">Kitchen notes</div></body>""",
    """<body><div class="topbar toolbar login"><a>Sign in</a></div><div class="advert ads sponsored promo">Learn a language in
    ten days</div><div class="story article text"><!--main--><h1>How bees find home</h1><h2>By the sun</h2><p>Bees know the
    angle of the light.</p><pre>angle = time * 15</pre><h2>By sight</h2><p>They know <span>trees</span> and <i>roofs</i>.</p>
    <figure><img><figcaption>A bee at the hive</figcaption></figure><dl><dt>Hive</dt><dd>Home of bees</dd></dl><!--/main-->
    </div><div class="pagination pager"><a>1</a><a>2</a></div><div class="widget popup modal">Win a prize today</div>
    <div class="disqus discussion responses">First to write here</div></body>""",
    """<body><nav>Home</nav><!--main--><h1>Growing peas</h1><p>Sow peas as soon as the soil is warm.</p><!--/main-->
    <div class="ad ads advert sponsored promo">Seeds for sale</div><!--main--><p>Keep the rows a hand apart.</p><!--/main-->
    <div class="newsletter subscribe"><form>Garden mail</form></div><!--main--><p>Water them twice a week.</p><!--/main-->
    <div class="notice popup widget">New shop</div><!--main--><p>Give the plants a net to climb.</p><!--/main-->
    <aside class="related recommended">Growing beans</aside><!--main--><p>Pick the pods while they are small.</p><!--/main-->
    <div class="share social">Send</div><!--main--><p>Eat them the same day.</p><!--/main-->
    <div class="comments comment reply">Mine froze</div><!--main--><p>The roots feed the soil for next year.</p><!--/main-->
    <form><label>Ask us</label><input></form><!--main--><p>Keep a few pods for seed.</p><!--/main-->
    <footer>Garden club</footer></body>""",
    """<body><div id="gdpr" class="consent">We and our partners keep data on this device <button>Agree</button></div>
    <div class="masthead">The Evening Post</div><div class="body copy"><!--main--><h1>Snow closes the pass</h1><p>The road over
    the pass is closed until Friday.</p><p>Trains run as usual.</p><!--/main--></div><div class="disclaimer">All views are the
    author's own</div><div class="outbrain taboola">Ten tricks for a warm house</div><div class="signup">Get our mail
    <input><button>Join</button></div><div class="feedback">Did this page help you</div><div class="guestbook"><div class="remark">
    Drove there last year</div></div></body>""",
)
