"""Labelled pages that the content model of :mod:`marketops.llm.html_text` is trained on.

The pages are made up: each draws its own layout, nesting, class names and
texts.  An element's ``data-label`` is ``article`` (main text), ``furniture``
(everything around it) or ``mixed`` (a container of both); the elements inside
it have the same label unless they name another.
"""

from __future__ import annotations

import random

PAGES = 1000
SENTENCE = "The committee met on Tuesday, and after a long debate it agreed to publish the full report in the spring."
PROSE = [
    SENTENCE, "It was over by noon.", "Nobody had expected the river to rise so fast.", "Why did the first attempt fail?",
    "Engineers replaced the old pump with a smaller one, which runs at night and costs half as much to keep in order.",
    "Her second book, written in a rented room above a bakery, sold slowly at first and then all at once.",
    "Mix the flour with the water and let the dough rest for an hour before you fold it.", "The results surprised everyone!",
    "In most towns the change went unnoticed, but along the coast it closed two harbours and moved a third of the fleet.",
    "Here is what you need:", "The figures in the second table were taken from the yearly reports of all nine towns along the river (see below)"]
TITLES = ["A report is due", "How the harbour was saved", "Bread without a recipe", "Five questions about the new line", "What next",
          "The harbour is saved.", "Who pays for the bridge?", "Nine towns along one river agree on a common plan for the water, the fish and the ferries"]
MENU = ["Home", "World news", "Contact", "About us", "Sport", "Log in", "Archive", "Shop", "Help", "Jobs", "Privacy policy", "Imprint"]
NOTICES = [
    "We use cookies to give you the best experience on our site.", "By continuing you accept our use of cookies.",
    "We and our partners store information on your device, and you can change your choice at any time in the settings.",
    "Your privacy matters to us.", "Some cookies are needed for the site to work, while others help us to measure how it is used."]
REMARKS = [
    "Great article, thanks for sharing.", "I don't agree with this at all!", "Has anybody tried it with rye flour?", "First", "Same here.",
    "We had the same trouble in our village ten years ago, and in the end it took a court to settle who had to pay for it.",
    "You forgot to mention that the old pump was never serviced, so of course it failed when it was needed most."]
TEASERS = [
    "Ten places to see before the summer ends", "The bridge that nobody wanted", "Our editors pick the best of the week.",
    "She has written about towns and rivers for twenty years, and lives near the coast with two dogs.", "Most read this week",
    "A quiet valley becomes the centre of a dispute over water, and both sides say that they have the older right to it."]
ADVERTS = [
    "Buy now and save half.", "Sponsored", "The new model is here, with more room for the whole family and five years of free service.",
    "Advertisement", "Switch your bank today.", "Only this week: order two pairs of shoes and we send you a third one for free."]
REQUESTS = ["Join our list today.", "Get the best stories in your inbox every morning, and leave whenever you like.", "Your e-mail", "Search",
            "Enter your name and password to go on.", "Sign up for our newsletter."]
LEGAL = ["&copy; Daily News.", "All rights reserved.", "No part of this site may be copied without the written consent of the publisher.",
         "Made with care in a small town."]

# Words that class names and ids of each kind of part are put together from.
NAMES = {
    "menu": "nav navbar navigation menu header topbar masthead logo site-header main-menu breadcrumb breadcrumbs toolbar skip-links tabs",
    "notice": "cookie cookies cookie-banner consent gdpr privacy notice popup modal overlay dialog cookie-notice banner alert disclaimer bar",
    "remarks": "comments comment comment-list discussion replies reply responses thread respond user-comments feedback reviews commentlist",
    "side": "sidebar side aside related widget widget-area rail secondary recommended more-stories trending popular teaser recent-posts column-right"
            " read-next author-bio most-read",
    "advert": "ad ads advert advertisement sponsored sponsor promo promotion banner ad-slot adsense partner-offer commercial",
    "form": "newsletter subscribe search login signup form subscription search-form sign-up register paywall",
    "share": "share social sharing share-buttons tags meta tools follow pagination pager post-navigation byline-links category-links",
    "foot": "footer site-footer copyright legal bottom colophon imprint footer-links credits",
    "article": "content post entry article story body text post-content entry-content article-body story-body post-body main-content prose"
               " markdown richtext",
    "wrapper": "wrapper page container row col site wrap layout inner main outer grid column site-content primary app root section block",
    "paragraph": "paragraph text lead intro summary drop-cap first block",
}
NAMES = {kind: words.split() for kind, words in NAMES.items()}


class PageMaker:
    """Draws the parts of one page after another."""

    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)

    def named(self, kind: str, often: float = 0.85) -> str:
        """A class or id attribute with names of this kind; now and then a name that says nothing, or none."""
        if self.draw.random() > often:
            return self.draw.choice(["", f" class=css-{self.draw.randrange(10**6)}x"])
        names = " ".join(self.draw.sample(NAMES[kind], self.draw.randint(1, 2)))
        return f" {self.draw.choice(['class', 'class', 'class', 'id'])}='{names}'"

    def some(self, texts: list[str], least: int = 1, most: int = 3) -> str:
        return " ".join(self.draw.choices(texts, k=self.draw.randint(least, most)))

    def heading(self, texts: list[str]) -> str:
        return f"<{(tag := self.draw.choice(['h2', 'h2', 'h3', 'h3', 'h4']))}>{self.draw.choice(texts)}</{tag}>"

    def links(self, texts: list[str] = MENU) -> str:
        links = [f"<a href='/{i}'>{text}</a>" for i, text in enumerate(self.draw.choices(texts, k=self.draw.randint(2, 7)))]
        return self.draw.choice(["<ul><li>" + "</li><li>".join(links) + "</li></ul>", " | ".join(links), "<div>" + "</div><div>".join(links) + "</div>"])

    def nested(self, inner: str, label: str, kind: str = "wrapper", most: int = 2) -> str:
        for _ in range(self.draw.randint(0, most)):
            inner = f"<{(tag := self.draw.choice(['div', 'div', 'section']))} data-label={label}{self.named(kind, 0.7)}>{inner}</{tag}>"
        return inner

    def furniture(self, kind: str) -> str:
        """One part of the kind: a container with its own tag and names around texts, links or both."""
        draw = self.draw
        paragraphs = {"notice": NOTICES, "remarks": REMARKS, "side": TEASERS, "advert": ADVERTS, "form": REQUESTS, "foot": LEGAL}.get(kind)
        tags = {"menu": ["nav", "header", "div", "ul"], "side": ["aside", "div", "section"], "form": ["form", "div"], "foot": ["footer", "div"],
                "remarks": ["section", "div", "ol"], "notice": ["div", "div", "section", "aside"]}.get(kind, ["div"])
        if paragraphs is None:
            inner = self.links()
        elif kind == "remarks":
            tag = draw.choice(["div", "div", "li", "li", "article"])
            inner = draw.choice(["", self.heading(["Comments", "12 comments", "What do you think?"])]) + "".join(
                f"<{tag}{self.named(kind, 0.7)}>{draw.choice(['', '<div>Ann, 3 May</div>', '<h4>Ben</h4>', '<header>Cleo</header>'])}"
                f"{self.nested(f'<p>{self.some(REMARKS)}</p>', 'furniture', kind, 1)}</{tag}>" for _ in range(draw.randint(1, 5)))
        else:
            tag = draw.choice(["p", "p", "div"])
            inner = "".join(f"<{tag}>{self.some(paragraphs)}</{tag}>" for _ in range(draw.randint(1, 3)))
            if draw.random() < 0.3:
                inner = self.some(paragraphs)
            if kind in ("side", "foot"):
                inner = draw.choice([inner, inner + self.links(TEASERS[:3] + MENU)])
            if draw.random() < 0.4:
                inner = self.heading(["Related", "More", "About the author", "Your choice", "Stay in touch.", "Recent posts"]) + inner
            if kind in ("notice", "form"):
                inner += draw.choice(["", "<button>Accept</button>", "<div><a href='#'>Settings</a></div>", "<label>Name</label>"])
        tag = draw.choice(tags)
        return self.nested(f"<{tag} data-label=furniture{self.named(kind)}>{inner}</{tag}>", "furniture", kind, 1)

    def article(self, inside: list[str]) -> str:
        """An article whose blocks have the parts ``inside`` between them."""
        draw = self.draw
        blocks = [f"<p{self.named('paragraph', 0.1)}>{self.some(PROSE, 1, 4)}</p>" for _ in range(draw.choice([1, 2, 3, 4, 6, 9]))]
        if draw.random() < 0.1:  # a talk or a poem in short lines
            blocks += [f"<p>{draw.choice([text for text in PROSE if len(text) < 60])}</p>" for _ in range(draw.randint(10, 30))]
        for extra in (f"<h2>{draw.choice(TITLES)}</h2>", f"<ul><li>{self.some(PROSE)}</li><li>{self.some(PROSE)}</li></ul>",
                      f"<blockquote><p>{self.some(PROSE)}</p></blockquote>", f"<figure><figcaption>{self.some(PROSE, 1, 1)}</figcaption></figure>",
                      "<table><tr><th>Season</th><td>Spring</td><td>12</td></tr></table>", "<pre>x = 1</pre>",
                      f"<section><h3>{draw.choice(TITLES)}</h3><p>{self.some(PROSE)}</p></section>"):
            if draw.random() < 0.25:
                blocks.insert(draw.randint(1, len(blocks)), extra)
        for part in inside:
            blocks.insert(draw.randint(1, len(blocks)), part)
        title = draw.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h2>{}</h2>", ""]).format(draw.choice(TITLES))
        tag = draw.choice(["article", "article", "div", "div", "main", "section"])
        body = "".join(blocks)
        if draw.random() < 0.4:
            body = f"<div{self.named('article')}>{body}</div>"
        return f"<{tag} data-label=article{self.named('article', 0.7)}>{title}{body}</{tag}>"

    def page(self) -> str:
        draw = self.draw
        extras = [self.furniture(kind) for kind in ("notice", "remarks", "side", "advert", "advert", "form", "share") if draw.random() < 0.5]
        draw.shuffle(extras)
        within, before = draw.choice([0, 0, 1, 2]), draw.randint(0, 2)
        inside, extras = extras[:within], extras[within:]
        middle = "".join([*extras[:before], self.nested(self.article(inside), "mixed", most=1), *extras[before:]])
        head, foot = ("".join(self.furniture(kind) for _ in range(draw.randint(0, most))) for kind, most in (("menu", 2), ("foot", 1)))
        return f"<body data-label=mixed>{self.nested(head + self.nested(middle, 'mixed') + foot, 'mixed')}</body>"


def labelled_pages() -> list[str]:
    """The training pages, the same ones in every call."""
    maker = PageMaker(11)
    return [maker.page() for _ in range(PAGES)]
