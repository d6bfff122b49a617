"""Extract content and boilerplate keywords from an element's class, id and role attributes."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

# Common label keywords for main content, ads, off-topic content and other boilerplate.
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
OFF_TOPIC_KEYWORDS = AD_KEYWORDS | frozenset(
    "comment comments disqus related replies reply".split()
)
BOILERPLATE_KEYWORDS = OFF_TOPIC_KEYWORDS | frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright dialog footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup share sharing sidebar signup social subscribe toolbar topbar "
    "widget".split()
)

# Keywords that only describe position or layout, as in `sidebar-left` or `ad-slot`.
_NEUTRAL_KEYWORDS = CONTENT_KEYWORDS | frozenset(
    "area articles bar block body bottom box buttons container form global google inline inner "
    "item items left links list outer page panel posts primary reader right secondary section site "
    "slot stories text thread top unit user wrap wrapper".split()
)

# Classes such as `has-sidebar` or `tag-cookies` do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(r"(?:category|has|no|tag|with|without)[-_]")

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ElementLabels(NamedTuple):
    """All `words` in an element's labels, and the BOILERPLATE_KEYWORDS that a whole label `declares`.

    For example, `cookie-banner` declares a banner, whereas `share` in `market-share` is only a hint.
    """

    words: tuple[str, ...] = ()
    declares: frozenset[str] = frozenset()


@lru_cache(maxsize=4096)
def read_names(labels: str) -> ElementLabels:
    """Parse space-separated `labels` into their words and declared boilerplate keywords."""
    words, declared = set(), set()
    for label in labels.split():
        label_words = (
            set()
            if _QUALIFIER_PATTERN.match(label)
            else set(map(str.lower, _WORD_PATTERN.findall(label)))
        )
        words |= label_words
        # Ignore words of one or two letters, which are prefixes such as `js`.
        if all(
            len(word) <= 2
            for word in label_words - BOILERPLATE_KEYWORDS - _NEUTRAL_KEYWORDS
        ):
            declared |= label_words & BOILERPLATE_KEYWORDS
    return ElementLabels(tuple(sorted(words)), frozenset(declared))
