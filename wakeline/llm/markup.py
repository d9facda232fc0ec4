"""Reading one HTML page into hashed subtrees and blocks of text, inside a task. Broken markup never raises."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?  # a tag
           | !--.*?(?:-->|\Z)                                                                 # a comment
           | [!?/][^>]*+>? )                                                                  # a declaration""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Kinds of HTML elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(f"</{tag}", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset figcaption figure footer form header hgroup hr main menu "
    "nav section summary".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS
_MAIN_CONTENT_TAGS = frozenset("article h1 main".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that mark something other than the article.
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
_HEADER_WORDS = frozenset("banner header masthead topbar".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "footer menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe widget".split()
)

# Words that may stand beside those in one name, as in `ad-slot` or `relatedPosts`, without changing its meaning.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons col column container content form global icons inner item items "
    "left link links list main media outer page panel post posts primary reader right section secondary signup site "
    "slot stories tools top unit user wrap wrapper".split()
)
_KNOWN_WORDS = _BOILERPLATE_WORDS | _HEADER_WORDS | _LAYOUT_WORDS
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """`content` holds text and child elements. `digest` and `size`, the characters of text, cover the whole subtree.

    `own_size` leaves out the blocks inside. `words` come from those of its class names, id and role that have no other
    words than known ones. From names such as `market-share`, which may mean anything, come only `hints`.
    """

    __slots__ = ("tag", "kind", "words", "hints", "parent", "content", "removed")
    __slots__ += ("digest", "size", "own_size", "link_size", "holds_story")

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.kind = tag
        self.parent = parent
        self.content = []
        self.removed = False
        self.words = self.hints = frozenset()
        if attributes and tag != "a":
            for name, *values in _ATTRIBUTE.findall(attributes):
                name, value = name.lower(), "".join(values)
                if name in ("class", "id", "role", "itemprop"):
                    self._read_names(value)
                if name == "class":
                    self.kind = f"{tag} {value}"
                self.removed |= name == "hidden" or (
                    name == "style" and "display:none" in value.replace(" ", "")
                )

    def _read_names(self, names: str) -> None:
        for name in names.split():
            words = frozenset(word.lower() for word in _WORD.findall(name))
            if words <= _KNOWN_WORDS:
                self.words |= words
            else:
                self.hints |= words - _LAYOUT_WORDS & _KNOWN_WORDS


class PageHashes(NamedTuple):
    """What a page adds to the counts of its site.

    The `story` tells copies of the page. Block `subtrees`, and the `boxes` among them, are hashed with their text.
    `slots` are the boxes hashed without it, and `story_slots` those that hold, or lie in, this page's story.
    """

    story: int
    subtrees: list[int]
    boxes: list[int]
    slots: list[int]
    story_slots: list[int]


def compute_subtree_hashes(html: str, trust_markup: bool = True) -> PageHashes:
    """The distinct hashes of one page."""
    elements = _parse_html(html)
    blocks = [
        element for element in elements if element.size and element.tag in _BLOCK_TAGS
    ]
    if trust_markup:
        _remove_boilerplate(elements)
    subtrees, boxes = (
        {_digest_to_long(element.digest) for element in own}
        for own in (blocks, filter(_is_container, blocks))
    )
    story = _find_main_content(elements)
    slots = _hash_slots(elements)
    story_slots = {
        slots[element]
        for element in _collect_content_elements(story, elements)
        if element in slots
    }
    return PageHashes(
        _digest_to_long(story.digest),
        *map(list, (subtrees, boxes, set(slots.values()), story_slots)),
    )


def extract_page_text(
    html: str, recurring: Mapping[int, bool], trust_markup: bool = True
) -> str:
    """The page's story without its site's template: `recurring` hashes, and whether each is on nearly every page.

    Without `trust_markup`, no tag or name removes anything, and all that doesn't recur is kept.
    """
    elements = _parse_html(html)
    template = {
        element
        for element in elements
        if element.tag in _BLOCK_TAGS and _digest_to_long(element.digest) in recurring
    }
    for element in template:
        element.removed |= recurring[_digest_to_long(element.digest)]
    _remove_slots(
        elements,
        {
            element
            for element, slot in _hash_slots(elements).items()
            if slot in recurring
        },
    )
    if trust_markup:
        _remove_boilerplate(elements)
    story = _find_main_content(elements)
    _remove_recurring_containers(elements, story, template)
    if trust_markup and story.tag != "article":
        for element in elements:
            element.removed |= (
                element.tag in _BLOCK_TAGS
                and element.tag != "h1"
                and element.link_size > 0.9 * element.size
            )
    parts = (
        [*_find_preceding_headline(story, elements), story]
        if trust_markup
        else elements[:1]
    )
    blocks = (" ".join(block.split()) for part in parts for block in _blocks(part))
    return "\n\n".join(block for block in blocks if block)


def _is_container(element: Element) -> bool:
    return (
        element.tag in _CONTAINER_TAGS
        or element.kind != element.tag
        or bool(element.words or element.hints)
    )


def _hash_slots(elements: list[Element]) -> dict[Element, int]:
    """Each box with text, hashed by its tag and class and those of the boxes around it, whatever it says."""
    paths, slots = {None: b""}, {}
    for element in elements:
        paths[element] = paths[element.parent]
        if element.size and element.tag in _BLOCK_TAGS and _is_container(element):
            paths[element] = blake2b(
                paths[element] + element.kind.encode(), digest_size=8
            ).digest()
            slots[element] = _digest_to_long(paths[element])
    return slots


def _collect_content_elements(story: Element, elements: list[Element]) -> set[Element]:
    """The story and its headline, all that is in or around them, and whatever else is most of the page's prose."""
    parts = {story, *_find_preceding_headline(story, elements)}
    for element in elements:
        if element.parent in parts:
            parts.add(element)
    for element in reversed(elements[1:]):
        if (
            element in parts
            or 2 * (element.size - element.link_size) > elements[0].size
        ):
            parts.update((element, element.parent))
    return parts


def _remove_slots(elements: list[Element], slots: set[Element]) -> None:
    """An unusual page may have its story where others have a sidebar. That slot stays if no story is left outside."""
    in_slot = {None: False}
    for element in elements:
        if not element.removed and element.parent in in_slot:
            in_slot[element] = element in slots or in_slot[element.parent]
    marks = [
        element
        for element in elements
        if element.tag in _MAIN_CONTENT_TAGS and element in in_slot
    ]
    headlines = [element for element in marks if element.tag == "h1"]
    has_story_outside = not all(in_slot[element] for element in headlines or marks)
    for element in slots:
        is_most = 2 * (element.size - element.link_size) > elements[0].size
        element.removed |= has_story_outside or not (element.holds_story or is_most)


def _remove_recurring_containers(
    elements: list[Element], story: Element, template: set[Element]
) -> None:
    """Articles repeat each other's paragraphs too, and revisions of a story repeat most of it.

    So a box stays if it is most of the story. Within the story, so do all paragraphs of the kind that holds most of its
    own text, and all boxes of a kind that together are most of it.
    """
    is_open = {story: True}
    sizes = Counter()
    own_sizes = Counter()
    boxes = {
        element
        for element in template
        if _is_container(element) and 2 * element.size <= story.size
    }
    for element in elements:
        if element.parent in is_open:
            is_left = is_open[element.parent] and not element.removed
            is_open[element] = is_left and element not in boxes
            if is_left and element in boxes:
                sizes[element.kind] += element.size - element.link_size
            elif is_left and element.own_size and element not in template:
                own_sizes[element.kind] += element.own_size * (
                    element.tag in _BLOCK_TAGS
                )
    is_kept = {None: False}
    own_size = own_sizes.total()
    for element in elements:
        is_kept[element] = is_kept[element.parent]
        if element in boxes and is_open.get(element.parent):
            is_paragraph = element.own_size and 2 * own_sizes[element.kind] > own_size
            is_kept[element] = is_paragraph or 2 * sizes[element.kind] > story.size
        element.removed |= element in boxes and not is_kept[element]


def _find_preceding_headline(story: Element, elements: list[Element]) -> list[Element]:
    """For an article without a headline, the last one before it in the main element, or else in its own box."""
    if story.tag != "article":
        return []
    around = [story]
    while around[-1].parent:
        around.append(around[-1].parent)
    scope = next((element for element in around if element.tag == "main"), story.parent)
    in_story = {scope: False}
    headlines = []
    has_begun = False
    for element in elements:
        has_begun |= element is story
        if (
            element.parent in in_story
            and not element.removed
            and (element is story or element.tag != "article")
        ):
            in_story[element] = element is story or in_story[element.parent]
            if element.tag == "h1" and in_story[element]:
                return []
            if element.tag == "h1" and not has_begun and element not in around:
                headlines.append(element)
    return headlines[-1:]


def _digest_to_long(digest: bytes) -> int:
    return int.from_bytes(digest, "little", signed=True)


def _parse_html(html: str) -> list[Element]:
    """All elements in page order, under one root."""
    elements = [Element("", "", None)]
    open_count = {}
    position = 0
    current = elements[0]

    def close(tag: str) -> Element:
        element = current
        while True:
            open_count[element.tag] -= 1
            if element.tag == tag:
                return element.parent
            element = element.parent

    while token := _TOKEN.search(html, position):
        if token.start() > position:
            current.content.append(unescape(html[position : token.start()]))
        position, (is_end, tag, attributes) = token.end(), token.groups()
        tag = tag and tag.lower()
        if tag in (None, "html", "head", "body"):
            continue
        if tag == "br":
            current.content.append(" ")
        elif is_end:
            if open_count.get(tag):
                current = close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end.start() if end else len(html)
        else:
            if tag in _BLOCK_TAGS and open_count.get("p"):
                current = close("p")
            while current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                current = close(current.tag)
            elements.append(Element(tag, attributes, current))
            current.content.append(elements[-1])
            if tag not in _VOID_TAGS and (
                tag in _BLOCK_TAGS or not attributes.endswith(('"/', "'/", " /"))
            ):
                current, open_count[tag] = elements[-1], open_count.get(tag, 0) + 1
    current.content.append(unescape(html[position:]))

    for element in reversed(elements):
        digest = blake2b(element.tag.encode(), digest_size=8)
        size = 0
        link_size = 0
        element.holds_story, element.own_size = element.tag in _MAIN_CONTENT_TAGS, 0
        for item in element.content:
            if isinstance(item, str):
                digest.update((item := item.strip()).encode())
                size += len(item)
                element.own_size += len(item)
            elif item.size:
                digest.update(item.digest)
                size = size + item.size
                link_size = link_size + item.link_size
                element.holds_story |= item.holds_story
                element.own_size += 0 if item.tag in _BLOCK_TAGS else item.own_size
        element.digest, element.size = digest.digest(), size
        element.link_size = size if element.tag == "a" else link_size
    return elements


def _remove_boilerplate(elements: list[Element]) -> None:
    """Remove what the markup itself declares not to be the article, unless it merely wraps most of the page.

    A mere hint counts only for an element that is mostly links.
    """
    in_article = {None: False}
    for element in elements:
        in_article[element] = (
            element.tag in ("article", "main") or in_article[element.parent]
        )
        words = (
            element.words | element.hints
            if 2 * element.link_size > element.size
            else element.words
        )
        is_header = element.tag == "header" or words & _HEADER_WORDS
        heads_site = is_header and not (in_article[element] and element.holds_story)
        if element.tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or heads_site:
            wraps_page = element.holds_story and 2 * element.size > elements[0].size
            is_comments = bool(words & _COMMENT_WORDS) and element.tag not in (
                "article",
                "main",
            )
            element.removed |= is_comments or not wraps_page


def _find_main_content(elements: list[Element]) -> Element:
    """The largest article, else the main element, else the headline's box with enough text, else the root."""
    left = {None: 0}
    for element in elements:
        if not element.removed and element.parent in left:
            left[element] = element.size
    del left[None]
    for element in reversed(elements[1:]):
        if element.parent in left:
            left[element.parent] -= element.size - left.get(element, 0)
    for is_marked in (
        lambda element: element.tag == "article",
        lambda element: element.tag == "main" or "main" in element.words,
    ):
        if marked := [
            element for element in left if is_marked(element) and left[element]
        ]:
            return max(marked, key=left.get)
    headline = next((element for element in left if element.tag == "h1"), None)
    story = headline.parent if headline else elements[0]
    while story.parent and 4 * (left[story] - left[headline]) <= left[elements[0]]:
        story = story.parent
    return story


def _blocks(story: Element) -> Iterator[str]:
    """The text between block borders, in page order. `None` stands for a border."""
    pending = [None, *reversed(story.content)]
    texts = []
    while pending:
        item = pending.pop()
        if isinstance(item, str):
            texts.append(item)
        elif item is None:
            yield "".join(texts)
            texts = []
        else:
            border = [None] * (item.tag in _BLOCK_TAGS)
            pending += (
                border if item.removed else [*border, *reversed(item.content), *border]
            )
