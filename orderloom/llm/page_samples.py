"""Small labelled web pages that the page-text model learns from.

All pages are made up.  ``keep`` marks what belongs to the article.
"""

_LONG = ("The council met on Monday, and after two hours of talk it agreed to repair the old bridge. "
         "Work starts in spring, so drivers will have to take the road along the river until autumn.")
_MIDDLE = "Nobody was hurt, but the road stayed closed for most of the day."
_SHORT = "Repairs begin"
_LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">Weather and roads</a></li></ul>'
_TALK = ("I drive there every day and I think this plan comes ten years too late, as everybody knows. "
         "They should ask the people who live there first.")
_TITLE = "A quiet harvest"
_STORY = ("Farmers along the coast brought in less wheat than in any year since the flood. Most of them blame the dry spring, "
          "though some fields were sown too late.")
_TELLING = "Prices rose at once; a loaf now costs a third more than it did in March, and bakers expect no relief before winter."
_BRIEF = "The mill will reopen next week."

PAGES = [
    f"""<body><nav>{_LINKS}</nav><div class="ad">Buy two lamps and pay for one, only this week.</div>
    <article keep><h1>{_SHORT}</h1><p>{_LONG}</p><p>{_MIDDLE}</p><p>Done.</p></article>
    <footer>&copy; The Valley Post. All rights are ours, and so is the blame.</footer></body>""",
    f"""<body><header><a href="/">The Valley Post</a><p>News from the valley since last year</p></header>
    <div class="cookie-notice"><p>{_MIDDLE} We use cookies.</p><button>Accept</button></div>
    <main><article keep><header keep><h1>{_SHORT}</h1></header><p>{_LONG}</p><h2>{_SHORT}</h2><p>{_LONG}</p>
    <ul><li>one bridge</li><li>two lanes</li></ul><blockquote>{_MIDDLE}</blockquote></article>
    <aside><h3>Also read</h3><p>{_MIDDLE}</p>{_LINKS}</aside></main>
    <section class="comments"><h2>Comments</h2><div><p>{_TALK}</p></div><div><p>{_TALK}</p></div>
    <form><p>Write a comment</p></form></section><footer><p>{_MIDDLE}</p></footer></body>""",
    f"""<body><div id="header"><h1>Valley Post</h1></div><div id="menu">{_LINKS}</div>
    <div id="content" keep><h1>{_SHORT}</h1><div><p>{_LONG}</p><p>{_LONG}</p><p>{_MIDDLE}</p></div></div>
    <div id="sidebar"><h3>Most read</h3><p>{_LONG}</p>{_LINKS}</div>
    <div id="comments"><p>{_TALK}</p><p>Yes!</p></div><div id="footer"><p>Imprint</p><p>{_MIDDLE}</p></div></body>""",
    f"""<body><div>{_LINKS}</div><div keep><h2>{_SHORT}</h2><p>{_LONG}</p><p>{_MIDDLE}</p><p>{_LONG}</p></div>
    <div><a href="/x">Next</a> <a href="/y">Back to the first page</a></div></body>""",
    f"""<body><table><tr><td>{_LINKS}</td><td keep><h1>{_SHORT}</h1><p>{_LONG}</p>{_LONG}<p>{_MIDDLE}</p></td></tr></table>
    <div class="newsletter"><p>{_MIDDLE} Get our letter every morning.</p><form><label>Mail</label></form></div></body>""",
    f"""<body><div class="banner promo"><p>{_LONG}</p></div><div role="main" keep><p>{_LONG}</p><p>{_MIDDLE}</p><table>
    <tr><td>Cost</td><td>2 million</td></tr></table><pre>a = b</pre></div><div class="share"><a href="#">Share</a></div>
    <section id="respond"><h3>Reply</h3><p>{_TALK}</p></section></body>""",
    f"""<body><article keep><h1>{_SHORT}</h1><p>{_LONG}</p><div class="advert"><p>{_MIDDLE}</p></div><p>{_MIDDLE}</p>
    <aside class="related">{_LINKS}<p>{_LONG}</p></aside><figure><figcaption>The old bridge in May.</figcaption></figure>
    <p>{_LONG}</p><footer><p>Tags: bridge</p></footer><div class="comment-list"><p>{_TALK}</p></div></article></body>""",
    f"""<body keep><h1>{_SHORT}</h1><p>{_LONG}</p><p>{_MIDDLE}</p></body>""",
    f"""<body><div class="wrapper"><div class="alert notice"><p>{_LONG}</p></div><div class="post-body" keep>{_LONG}<br>
    {_LONG}<h3>{_SHORT}</h3>{_MIDDLE}</div><form><p>{_MIDDLE}</p><p>Your name</p></form></div></body>""",
    f"""<body><section keep><h1>{_SHORT}</h1><p>{_LONG}</p></section><section keep><h2>{_SHORT}</h2><p>{_LONG}</p></section>
    <section class="sponsored"><h2>{_SHORT}</h2><p>{_LONG}</p></section><nav>{_LINKS}</nav></body>""",
    f"""<body><nav>{_LINKS}</nav><main keep><h1>{_TITLE}</h1><div><p>{_STORY}</p></div><div><div><p>{_TELLING}</p></div><p>{_BRIEF}</p></div>
    </main><footer><div><p>{_BRIEF}</p></div></footer></body>""",
    f"""<body><article keep><div><h2>{_TITLE}</h2></div><div><p>{_BRIEF}</p></div><div>{_STORY}</div><section><div><p>{_TELLING}</p></div>
    </section></article><div class="comments"><div><div><p>{_STORY}</p></div></div></div></body>""",
    f"""<body keep><p>{_BRIEF}</p></body>""",
    """<body><p keep>Closed today.</p><footer>The coast office, open from nine to five.</footer></body>""",
    f"""<body><div keep><p>{_BRIEF}</p></div><footer>{_BRIEF}</footer></body>""",
    f"""<body><nav>{_LINKS}</nav><h1 keep>{_TITLE}</h1><p keep>{_TELLING}</p><footer>{_TELLING}</footer></body>""",
    f"""<body><header>{_BRIEF}</header><article keep><p>{_BRIEF}</p></article><aside>{_BRIEF}</aside><footer>{_STORY}</footer></body>""",
    f"""<body keep>{_STORY}</body>""",
    f"""<body><div id="nav">{_LINKS}</div><div class="entry-content" keep><p>{_TELLING}</p><div><p>{_STORY}</p><div>{_BRIEF}</div></div></div>
    <div class="related-posts"><div><p>{_TELLING}</p></div></div></body>""",
]
