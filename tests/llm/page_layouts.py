"""Made-up pages in common layouts, labelled like the training pages but written apart from them."""

TALK = "<p>I grew up two streets from there, and the noise at night was far worse than this piece makes it sound.</p>"
NEWS = "<p>The council voted late on Friday to keep the old tram line open for another year, despite the rising cost of repairs.</p>"

#: The first eight also showed which variety the training pages lacked; the last three only measure.
LAYOUTS = [
    # A blog with widgets, a comment form and a notice at the end.
    f"""<body class="single single-post"><div id="page" class="site"><header id="masthead" data-label=furniture><p class="site-title"><a href="/">Tram Notes</a></p>
    <p class="site-description">Rails, wires and timetables.</p></header><div id="content" class="site-content"><div id="primary" class="content-area"><main id="main">
    <article id="post-12" class="post hentry" data-label=article><header class="entry-header"><h1 class="entry-title">One more year</h1></header>
    <div class="entry-content">{NEWS}<p>It was close.</p>{NEWS}</div></article><div id="comments" class="comments-area" data-label=furniture><h2 class="comments-title">2 thoughts</h2>
    <ol class="comment-list"><li class="comment even"><article class="comment-body"><div class="comment-content">{TALK}</div></article></li></ol>
    <div id="respond"><h3>Leave a reply</h3><form><p>Your address will not be published.</p></form></div></div></main></div>
    <aside id="secondary" class="widget-area" data-label=furniture><section class="widget widget_text"><h2>About</h2><p>This site follows the trams of one small city, and has done so for eleven years.</p></section></aside></div></div>
    <div id="cookie-law-info-bar" data-label=furniture><span>This website uses cookies to improve your visit. You can opt out if you wish.</span></div></body>""",
    # A newspaper with a column beside the story and adverts inside it.
    f"""<body><div class="gdprBanner" data-label=furniture><div><h2>Your choice</h2><p>We would like to set cookies that help us to understand how readers move through the site.</p></div></div>
    <nav class="pillars" data-label=furniture><a href="/n">News</a><a href="/o">Opinion</a></nav><div class="l-side-margins"><div class="content__main-column">
    <div class="content__article-body" data-label=article><p>{NEWS[3:]}<div class="ad-slot ad-slot--inline" data-label=furniture>Advertisement</div>{NEWS}<h2>Costs</h2>{NEWS}</div></div>
    <div class="content__secondary-column" data-label=furniture><h3>Most viewed</h3><p>The mayor who walked to work every day and what she learned on the way.</p></div></div>
    <div class="discussion__comments" data-label=furniture><ul><li class="d-comment"><div class="d-comment__body">{TALK}</div></li></ul></div></body>""",
    # Plain containers, few names.
    f"""<body><div><div data-label=furniture><a href="/">Start</a> <a href="/b">Blog</a></div><div data-label=article><h1>One more year</h1>{NEWS}{NEWS}<p>It was close.</p></div>
    <div class="comments" data-label=furniture><div>{TALK}</div><div>{TALK}</div></div><div data-label=furniture>&copy; Tram Notes</div></div></body>""",
    # A documentation site.
    f"""<body><div class="wy-grid-for-nav"><nav class="wy-nav-side" data-label=furniture><ul><li><a href="/i">Install</a></li><li><a href="/u">Use</a></li></ul></nav>
    <section class="wy-nav-content-wrap"><div class="rst-content"><div role="navigation" class="wy-breadcrumbs" data-label=furniture><a href="/">Docs</a></div>
    <div role="main" class="document" data-label=article><div itemprop="articleBody"><h1>Install</h1><p>Download the archive and unpack it into a folder of your own, then run the setup script once.</p><pre>./setup</pre><p>That is all.</p></div></div>
    <footer data-label=furniture><p>&copy; Copyright, the authors.</p></footer></div></section></div></body>""",
    # A magazine: notice as a dialog, story in sections, box with further reading inside, replies below.
    f"""<body><div role="dialog" class="cc-window cc-banner" data-label=furniture><span class="cc-message">This magazine uses cookies to ensure that you get the best experience.</span><div class="cc-compliance"><a href="#">Got it</a></div></div>
    <div class="topnav" data-label=furniture><ul><li><a href="/1">Issues</a></li><li><a href="/2">Writers</a></li></ul></div><main><section class="storyText" data-label=article><h1>One more year</h1>{NEWS}
    <aside class="relatedLinks" data-label=furniture><h4>Read more</h4><p>How a village built its own railway from scrap and sold it to the state at a profit.</p></aside>{NEWS}<blockquote>It was close.</blockquote></section>
    <section class="reader-comments" data-label=furniture><h3>Readers say</h3><div class="reader-comment"><p class="who">Jo</p>{TALK}</div></section></main></body>""",
    # A content manager's regions and blocks.
    f"""<body class="node-type-story"><div class="layout-container"><div class="region region-header" data-label=furniture><ul class="menu"><li><a href="/">Home</a></li></ul></div>
    <main role="main"><div class="layout-content"><div class="node node--type-story" data-label=article><h1>One more year</h1><div class="field field--name-body">{NEWS}{NEWS}<ul><li>It was close.</li></ul></div></div>
    <section class="comment-wrapper" data-label=furniture><h2>Comments</h2><article class="js-comment"><div class="content">{TALK}</div></article></section></div>
    <aside class="layout-sidebar-second" data-label=furniture><div class="block block-views"><h2>Recent content</h2><p>Why the night bus never came back, and who still waits for it at the corner.</p></div></aside></main>
    <div class="eu-cookie-compliance-banner" data-label=furniture><div class="popup-content info"><h2>We use cookies on this site</h2><p>By clicking any link on this page you give your consent for us to set them.</p></div></div></div></body>""",
    # An old table layout.
    f"""<body><table><tr><td class="leftmenu" data-label=furniture><a href="/a">Start</a><br><a href="/b">Guestbook</a></td><td class="maintext" data-label=article><h1>One more year</h1>{NEWS}{NEWS}<p>It was close.</p></td>
    <td class="rightcol sidebar" data-label=furniture><p>Visit our friends at the railway museum, who open their doors every second Sunday.</p></td></tr></table><div class="footer" data-label=furniture><p>Last changed in May.</p></div></body>""",
    # A post on a hosted platform with a sign-up box in it.
    f"""<body><div id="root"><div class="navbar-buttons" data-label=furniture><a href="/s">Sign in</a></div><article class="newsletter-post post" data-label=article><h1 class="post-title">One more year</h1><div class="body markup">{NEWS}
    <div class="subscription-widget-wrap" data-label=furniture><p>Thanks for reading! Subscribe for free to receive new posts and to support my work.</p></div>{NEWS}<p>It was close.</p></div></article>
    <div class="comments-page" data-label=furniture><h4>Discussion about this post</h4><div class="comment-body">{TALK}</div></div></div></body>""",
    # A regional paper: notice in front, story in a grid, author's box and teasers after it.
    f"""<body><div id="consent-layer" data-label=furniture><div class="consent-text"><h3>Before you read on</h3><p>We need your permission to store cookies and to show you adverts that fit.</p></div></div>
    <header class="pageHeader" data-label=furniture><a href="/">Front page</a> <a href="/l">Local</a></header><div class="grid"><div class="grid-item"><article class="storyContent" data-label=article><h1>One more year</h1>{NEWS}<h2>The vote</h2>{NEWS}</article>
    <div class="authorBox author" data-label=furniture><h4>Jo Miller</h4><p>Jo reports on transport and has ridden every line in the county at least twice.</p></div></div>
    <div class="sidebar-right" data-label=furniture><h2>Also of interest</h2><p>The last ferry has sailed, and the island waits for its bridge with mixed feelings.</p></div></div></body>""",
    # A question-and-answer style help page with feedback below.
    f"""<body><div class="help-center"><ul class="main-nav" data-label=furniture><li><a href="/t">Topics</a></li><li><a href="/c">Contact</a></li></ul><section class="article-content" data-label=article><h1>Change your seat</h1>
    <p>Open the booking, choose the train that you want to change, and pick one of the free seats on the plan.</p><ol><li>Open the booking.</li><li>Pick a seat.</li></ol></section>
    <div class="user-comments" data-label=furniture><h2>Notes from travellers</h2><div class="user-comment"><p>This did not work for me until I had signed out and in again on the other device.</p></div></div></div><div class="bottom-bar footer" data-label=furniture><p>Lines are open all day.</p></div></body>""",
    # A personal page without names on the story.
    f"""<body><div class="top-menu" data-label=furniture><a href="/">Me</a> <a href="/w">Writing</a></div><div data-label=article><h2>One more year</h2>{NEWS}<p>It was close.</p>{NEWS}</div>
    <div class="newsletter-box" data-label=furniture><p>I send a letter every month, with notes on what I read and where I went.</p><form><label>Address</label></form></div>
    <div id="cookieBar" data-label=furniture><p>This page sets one cookie, which remembers that you have seen this bar and nothing else at all.</p></div></body>""",
]
LAYOUTS = [page.replace("<body", "<body data-label=mixed", 1) for page in LAYOUTS]
