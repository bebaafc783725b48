"""Extract the main text of a page, given which of its subtrees recur across the site."""

import re
from collections.abc import Collection

from skytally.llm.html_tree import Element, Page

# Tags, ARIA roles and class/id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

_LABEL_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_LAYOUT_STATE_PATTERN = re.compile(
    r"(?<![\w-])(?:has|no|with|tag|category)[-_]\S+", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_PATTERN = re.compile(r"(?<![\w-])hidden(?![\w-])", re.IGNORECASE)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_MAIN_ROLE_PATTERN = re.compile(r"""role\s*=\s*["']?main""", re.IGNORECASE)

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())


def extract_page_text(
    page: Page, recurring: Collection[int], site_wide: Collection[int]
) -> tuple[str, int, int]:
    """Return the main text and the character counts removed as template and as other boilerplate.

    Outside the article, every ``recurring`` subtree counts as template. Inside it, only
    ``site_wide`` subtrees do, because articles quote and syndicate each other. Markup heuristics
    catch what recurrence misses, such as comments, rotating ads or menus on sites with few pages.
    """
    elements = page.elements
    subtree_chars = _count_subtree_chars(page, [False] * len(elements))
    is_boilerplate = _flag_boilerplate(page, subtree_chars)
    is_recurring = _propagate_to_descendants(
        page, [element.digest in recurring for element in elements]
    )
    articles = _find_article_elements(page, is_boilerplate)
    roots = articles or {_find_densest_container(page, is_boilerplate, is_recurring)}

    is_root = [index in roots for index in range(len(elements))]
    in_article = _propagate_to_descendants(page, is_root)
    contains_article = _sum_over_subtrees(page, is_root)
    is_template = _propagate_to_descendants(
        page,
        [
            element.digest
            in (
                site_wide if in_article[index] or contains_article[index] else recurring
            )
            for index, element in enumerate(elements)
        ],
    )

    paragraphs, template_chars, other_chars = [], 0, 0
    for run in page.runs:
        is_menu = 2 * run.link_chars > len(run.text)
        if is_template[run.element]:
            template_chars += len(run.text)
        elif (
            is_boilerplate[run.element]
            or not in_article[run.element]
            and (articles or is_menu)
        ):
            other_chars += len(run.text)
        else:
            paragraphs.append(run.text)
    return "\n\n".join(paragraphs), template_chars, other_chars


def _flag_boilerplate(page: Page, subtree_chars: list[int]) -> list[bool]:
    """Flag boilerplate subtrees, exempting wrappers around the headline and most of the text."""
    elements = page.elements
    in_article = _propagate_to_descendants(
        page, [element.tag in ("article", "main") for element in elements]
    )
    has_headline = _sum_over_subtrees(
        page, [element.tag in ("h1", "main") for element in elements]
    )
    return _propagate_to_descendants(
        page,
        [
            _is_boilerplate(element, in_article[index])
            and not (
                has_headline[index] and 2 * subtree_chars[index] > subtree_chars[0]
            )
            for index, element in enumerate(elements)
        ],
    )


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    """Check whether an element's tag or attributes mark it as boilerplate.

    Headers count as boilerplate only outside an article, since an article's header has its headline.
    """
    if element.tag in _BOILERPLATE_TAGS or element.tag == "header" and not in_article:
        return True
    attributes = element.attributes
    if not attributes or element.tag == "body":
        return False
    if _DISPLAY_NONE_PATTERN.search(attributes) or _HIDDEN_PATTERN.search(
        _QUOTED_PATTERN.sub("", attributes)
    ):
        return True
    labels = _LAYOUT_STATE_PATTERN.sub("", " ".join(_LABEL_PATTERN.findall(attributes)))
    words = {word.lower() for word in _WORD_PATTERN.findall(labels)}
    return bool(words & _BOILERPLATE_WORDS) or "header" in words and not in_article


def _find_article_elements(page: Page, is_boilerplate: list[bool]) -> set[int]:
    """Find articles with a headline, falling back to the longest article, then to main elements."""
    chars = _count_subtree_chars(page, is_boilerplate)
    candidates = [
        (index, element) for index, element in enumerate(page.elements) if chars[index]
    ]
    if articles := [index for index, element in candidates if element.tag == "article"]:
        has_headline = _sum_over_subtrees(
            page, [element.tag == "h1" for element in page.elements]
        )
        return {i for i in articles if has_headline[i]} or {
            max(articles, key=chars.__getitem__)
        }
    return {
        index
        for index, element in candidates
        if element.tag == "main" or _MAIN_ROLE_PATTERN.search(element.attributes)
    }


def _find_densest_container(
    page: Page, is_boilerplate: list[bool], is_recurring: list[bool]
) -> int:
    """Find the innermost container with over two thirds of the page-specific text."""
    chars = _count_subtree_chars(
        page, [a or b for a, b in zip(is_boilerplate, is_recurring)]
    )
    candidates = (
        index
        for index, element in enumerate(page.elements)
        if element.tag in _CONTAINER_TAGS and 3 * chars[index] > 2 * chars[0]
    )
    return max(candidates, default=0)


def extract_dedup_text(page: Page) -> str:
    """Extract the text used to detect duplicate captures of a page."""
    return extract_page_text(page, (), ())[0]


def _count_subtree_chars(page: Page, is_excluded: list[bool]) -> list[int]:
    chars = [0] * len(page.elements)
    for run in page.runs:
        chars[run.element] += 0 if is_excluded[run.element] else len(run.text)
    return _sum_over_subtrees(page, chars)


def _sum_over_subtrees(page: Page, values: list) -> list[int]:
    """Return the sum of ``values`` over each element and its descendants."""
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[page.elements[index].parent] += sums[index]
    return sums


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    flags = list(flags)
    for index, element in enumerate(page.elements):
        flags[index] = flags[index] or flags[element.parent]
    return flags
