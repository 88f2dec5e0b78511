"""Generate synthetic HTML pages with known main text for training the content extractor.

Crawled pages have no main-text labels, so these pages use filler text in random layouts to model
common web conventions: landmark tags, descriptive class names, and unmarked layouts where structure
is the only signal. Every part is optional and varies in size, so the model cannot rely on any
single feature.
"""

from random import Random

from ballotlink.llm.dom import CUE_WORDS, TOPIC_WORDS

_LANDMARK_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "teasers": "aside",
    "form": "form",
}
_BOILERPLATE_TEXTS = {
    "notice": "This site uses cookies.",
    "footer": "© All rights reserved.",
    "advert": "Sponsored",
    "form": "Subscribe to our newsletter",
}
_PARAGRAPH_TEMPLATES = {"br": "{}<br>", "boxed": "<div><p>{}</p></div>"}
_FILLER_TEXT = (
    "lorem ipsum dolor sit amet, elit sed do tempor ut labore et magna aliqua. "
)


class _SyntheticPage:
    """Builder for one random page that records its main-text blocks in ``main``."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.main: list[str] = []
        self.n_texts = 0
        self.tag_rate, self.name_rate = self.random.choice(
            [(1, 1), (1, 1), (1, 0.8), (0.5, 0.9), (0, 1), (0, 0.7), (0, 0), (0, 0)]
        )

    def chance(self, rate: float) -> bool:
        return self.random.random() < rate

    def several(self, least: int, most: int, generate) -> str:
        return "".join(generate() for _ in range(self.random.randint(least, most)))

    def text(self, least: int, most: int) -> str:
        """Return filler text of log-uniform length, prefixed with a counter to make it unique."""
        self.n_texts += 1
        length = round(least * (most / least) ** self.random.random())
        return f"{self.n_texts}{_FILLER_TEXT * (1 + length // len(_FILLER_TEXT))}"[
            : max(length, 4)
        ].strip()

    def link(self, least: int = 4, most: int = 20) -> str:
        return f'<a href="/">{self.text(least, most)}</a>'

    def links(self, least: int, most: int, max_length: int = 20) -> str:
        if self.chance(0.3):
            separator = self.random.choice([" ", " | ", " > "])
            return self.several(
                least, most, lambda: self.link(most=max_length) + separator
            )
        return f"<ul>{self.several(least, most, lambda: f'<li>{self.link(most=max_length)}')}</ul>"

    def region(
        self, cue: str, inner_html: str, always_marked: bool = False, also: str = ""
    ) -> str:
        """Wrap HTML in an element whose tag, class or id may indicate the region type."""
        tag = self.random.choice(["div", "div", "section"])
        attr_value = ""
        if cue in _LANDMARK_TAGS and self.chance(self.tag_rate):
            tag = _LANDMARK_TAGS[cue]
        elif cue == "article" and self.chance(self.tag_rate):
            tag = self.random.choice(CUE_WORDS[cue].split())
        elif always_marked or self.chance(self.name_rate):
            cue = "content" if cue == "article" and self.chance(0.6) else cue
            attr_value = self.random.choice(CUE_WORDS[cue].split())
            attr_value += self.random.choice(["", "", "", "", "", "-content", "-main"])
        inner_html = f"<div>{inner_html}</div>" if self.chance(0.2) else inner_html
        use_id = not always_marked and not also and self.chance(0.2)
        return f'<{tag} {"id" if use_id else "class"}="{attr_value} {also}">{inner_html}</{tag}>'

    def anchored(self, element: str) -> str:
        """Randomly give the element a heading-style anchor id containing a misleading word."""
        anchor = (
            f' id="{self.random.choice(TOPIC_WORDS)}">' if self.chance(0.5) else ">"
        )
        return element.replace(">", anchor, 1)

    def blurb(self, cue: str) -> str:
        notice = _BOILERPLATE_TEXTS.get(cue, "") if self.chance(0.5) else ""
        text = f"{self.text(10, 400)} {notice} {self.several(0, 1, self.link)}"
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def heading(self) -> str:
        return f"<h3>{self.text(6, 25)}</h3>" if self.chance(0.6) else ""

    def comment(self) -> str:
        author = self.link() if self.chance(0.4) else self.text(6, 30)
        body = self.several(1, 2, lambda: f"<p>{self.text(20, 700)}</p>")
        inner_html = self.several(0, 1, lambda: f"<div>{author}</div>") + body
        wrapper_cue = self.random.choice(
            ["comments", "comments", "article", None, None]
        )
        return (
            self.region(wrapper_cue, inner_html)
            if wrapper_cue
            else f"<div>{inner_html}</div>"
        )

    def teaser(self) -> str:
        inner_html = f"<h3>{self.link(15, 70)}</h3><p>{self.text(40, 200)}</p>"
        return (
            self.region("article", inner_html)
            if self.chance(0.3)
            else f"<div>{inner_html}</div>"
        )

    def boilerplate(self, cue: str, always_marked: bool = False) -> str:
        if cue == "menu":
            inner_html = self.links(2, 12)
        elif cue == "header":
            tag = self.random.choice(["h1", "div", "div", "p"])
            site_name = self.link() if self.chance(0.6) else self.text(5, 25)
            inner_html = f"<{tag}>{site_name}</{tag}>{self.several(0, 1, lambda: self.text(15, 90))}"
            inner_html += self.some("menu", "form")
        elif cue == "comments":
            inner_html = (
                self.heading() + self.several(1, 7, self.comment) + self.some("form")
            )
        elif cue in ("sidebar", "teasers"):
            generators = [
                lambda: self.links(2, 8, 70),
                lambda: self.blurb(cue),
                self.teaser,
            ]
            inner_html = self.several(
                1, 3, lambda: self.heading() + self.random.choice(generators)()
            )
        else:
            inner_html = self.several(1, 2, lambda: self.blurb(cue))
            inner_html += (
                self.links(2, 8) if cue == "footer" and self.chance(0.5) else ""
            )
        if always_marked and cue != "header" and self.chance(0.15):
            class_name = self.random.choice(CUE_WORDS[cue].split())
            return f'<p class="{class_name}">{self.text(10, 400)}</p>'
        return self.region(cue, inner_html, always_marked)

    def some(self, *cues: str, rate: float = 0.4) -> str:
        return "".join(self.boilerplate(cue) for cue in cues if self.chance(rate))

    def prose(self, tag: str, least: int, most: int, link_rate: float = 0.15) -> str:
        text = self.text(least, most)
        self.main.append(text)
        if self.chance(link_rate):
            link_end = self.random.randint(3, 40)
            text = f'<a href="/">{text[:link_end]}</a>{text[link_end:]}'
        return _PARAGRAPH_TEMPLATES.get(tag, f"<{tag}>{{}}</{tag}>").format(text)

    def passage(self, tag: str, least: int, most: int) -> str:
        sample = self.random.random()
        if sample < 0.08:
            return self.anchored(self.prose("h2", 6, 70)) + self.prose(tag, least, most)
        if sample < 0.13:
            return f"<ul>{self.several(2, 6, lambda: self.prose('li', 4, 200))}</ul>"
        if sample < 0.16:
            return f"<blockquote>{self.prose('p', 20, 400)}</blockquote>"
        if sample < 0.18:
            return f"<figure>{self.prose('figcaption', 10, 150)}</figure>"
        if sample < 0.2:
            rows = [
                self.several(2, 3, lambda: self.prose("td", 4, 40)) for _ in range(3)
            ]
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if sample < 0.28:
            cue = self.random.choice(
                ["advert", "advert", "teasers", "sidebar", "form", "notice"]
            )
            return self.boilerplate(cue, always_marked=True) + self.prose(
                tag, least, most
            )
        return self.prose(tag, least, most)

    def article(self) -> str:
        title = (
            self.prose("h1" if self.chance(0.85) else "h2", 4, 120)
            if self.chance(0.9)
            else ""
        )
        title = self.region("header", title) if self.chance(0.2) else title
        title = f"<div>{title}</div>" if self.chance(0.1) else title
        tag = self.random.choice(["p"] * 8 + ["div", "br", "boxed"])
        # Very short articles cannot be detected from text alone, so only marked pages have them.
        is_marked = self.name_rate == 1
        length_range = self.random.choice(
            [(4, 30), (4, 3000), (60, 900)] if is_marked else [(40, 1500)]
        )
        passage_limit = self.random.choice([1, 3, 8, 20])
        body = self.several(
            2 - is_marked, passage_limit + 1, lambda: self.passage(tag, *length_range)
        )
        if self.chance(0.25):
            extra_section = self.several(1, 4, lambda: self.passage(tag, *length_range))
            extra_section = (
                self.several(0, 1, lambda: self.prose("h2", 6, 70)) + extra_section
            )
            body = self.random.choice(["{}", "<section>{}</section>"]).format(body)
            body += self.anchored(f"<section>{extra_section}</section>")
        body = self.region("content", body) if self.chance(0.3) else body
        trailer_cues = ("teasers", "footer", "comments", "menu")
        trailer = "".join(
            self.boilerplate(cue, True) for cue in trailer_cues if self.chance(0.1)
        )
        if self.chance(0.08):
            return title + self.region("article", body + trailer)
        # An article's classes may describe its topics or features using misleading cue words.
        topics = [self.random.choice(words.split()) for words in CUE_WORDS.values()]
        extra_classes = " ".join(
            self.random.sample(topics, self.random.choice([0] * 10 + [1, 2]))
        )
        return self.region(
            "article",
            title + body + trailer,
            also=extra_classes * (self.name_rate == 1),
        )

    def page(self) -> str:
        if self.chance(0.06):
            return self.several(
                1, 3, lambda: self.passage(self.random.choice(["p", "br"]), 4, 300)
            )
        if self.name_rate == 1 and self.chance(0.1):
            return self.some("menu", rate=0.7) + self.some(
                "sidebar", "comments", "footer"
            )
        top = self.some("notice", rate=0.25) + self.some(
            "header", "menu", "advert", rate=0.6
        )
        if self.name_rate == 1 and self.chance(0.12):
            content = ""
        elif self.name_rate == 1 and self.chance(0.12):
            title = self.several(0, 1, lambda: self.prose("h1", 4, 120))
            content = title + self.several(1, 4, lambda: self.passage("p", 10, 900))
        else:
            content = self.article()
        content += self.some("teasers", "comments", rate=0.3)
        if self.chance(0.3):
            content = self.region("article", self.some("menu", rate=0.3) + content)
        columns = [
            self.some("sidebar", rate=0.2),
            content,
            self.some("sidebar", "advert", rate=0.3),
        ]
        layouts = ["{}{}{}"] * 6 + [
            "<div>{}{}{}</div>",
            "<table><tr><td>{}<td>{}<td>{}</table>",
        ]
        layout = self.random.choice(
            [*layouts, '<div class="with-sidebar">{}{}{}</div>']
        )
        bottom = self.some("form", "notice", rate=0.15) + self.some("footer", rate=0.85)
        wrappers = ["{}"] * 12 + ["<div>{}</div>"] * 5
        wrappers += ["<div><div>{}</div></div>", "<form>{}</form>"]
        return self.random.choice(wrappers).format(
            top + layout.format(*columns) + bottom
        )


def generate_training_pages(count: int, first_seed: int = 0) -> list[tuple[str, str]]:
    """Return ``count`` pairs of ``(html, main_text)``, deterministic for the given seeds."""
    builders = map(_SyntheticPage, range(first_seed, first_seed + count))
    return [(builder.page(), "\n".join(builder.main)) for builder in builders]
