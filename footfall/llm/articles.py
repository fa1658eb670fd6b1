"""Article text extraction, using per-slot statistics from the host's wrapper (its learned page template)."""

from __future__ import annotations

from footfall.llm.markup import BOILERPLATE_MARKER, get_tag
from footfall.llm.wrappers import TEXT_SLOT, TemplateNode, align_nodes

# A slot is boilerplate below this fraction of the article's text diversity, and a link list above this link density.
BOILERPLATE_DIVERSITY_THRESHOLD = 0.5
LINK_DENSITY_THRESHOLD = 0.6

# Weight of boilerplate relative to page-specific text. This matters when a host has only boilerplate.
BOILERPLATE_WEIGHT = 0.02

# Tags that group text within an article. Their parent block belongs to the same article.
GROUPING_TAGS = frozenset("blockquote dd dl figure li ol ul".split())
HEADLINE_TAG = "h1"
SUBHEADING_TAGS = frozenset(["h2", "h3", "h4", "h5", "h6"])
TEXT_BLOCK_TAGS = SUBHEADING_TAGS | {"blockquote", "dl", "ol", "pre", "table", "ul"}

# A repeated block is treated as a user comment if it starts with a byline shorter than this and more content follows.
SIGNATURE_CHARS = 60


def extract_article_text(page: TemplateNode, wrapper: TemplateNode | None) -> str:
    """Return the article's text blocks in document order, one per line. Mutates ``page``, so do not reuse it.

    The article consists of the headline and the block whose paragraphs have the most page-specific text, averaged
    over the host's pages. Blocks marked as boilerplate, user comments, and slots that are mostly links or text shared
    across pages are excluded. Nodes with no match in the wrapper are scored on this page's statistics alone.
    """
    node_stats = _match_to_wrapper(page, wrapper)
    headlines = _find_headlines(page, node_stats)
    parents = _remove_boilerplate(page, sum(map(_non_link_chars, node_stats)))

    semantic_nodes = [
        descendant
        for node in parents
        if _is_semantic_content(node)
        for descendant in node.walk()
    ]
    blocks = _blocks_with_text(semantic_nodes, page) or _blocks_with_text(
        page.walk(), page
    )
    if not blocks:
        return ""
    body = max(
        blocks,
        key=lambda block: sum(map(_content_score, _paragraph_slots(node_stats[block])))
        / node_stats[block].seen,
    )
    main_slot = max(
        _paragraph_slots(body), key=lambda slot: _content_score(node_stats[slot])
    )

    def is_page_specific(slot: TemplateNode) -> bool:
        slot = node_stats[slot]
        return (
            slot.variety
            >= BOILERPLATE_DIVERSITY_THRESHOLD * node_stats[main_slot].variety
            and slot.link_chars <= LINK_DENSITY_THRESHOLD * slot.chars
        )

    ancestors = [body]
    while ancestors[-1] in parents:
        ancestors.append(parents[ancestors[-1]])
    article_nodes = [_find_article_container(ancestors, node_stats)]
    for node in article_nodes:
        article_nodes += [
            child
            for child in node.parts
            if child in ancestors or not _is_comment(node_stats[child])
        ]
    slots = {
        slot
        for slot in [*headlines, *article_nodes]
        if slot.label == TEXT_SLOT and is_page_specific(slot)
    }
    slots.update(_body_text_slots(body, parents[main_slot].label))
    return "\n".join(
        [
            text
            for _, text in sorted(
                [indexed_text for slot in slots for indexed_text in slot.texts]
            )
        ]
    )


def _match_to_wrapper(
    page: TemplateNode, wrapper: TemplateNode | None
) -> dict[TemplateNode, TemplateNode]:
    """Map each page node to its aligned wrapper node, or to itself if unmatched."""
    pairs = [(page, wrapper or page)]
    for node, wrapper_node in pairs:
        if node.parts:
            pairs += [
                (child, match or child)
                for child, match in align_nodes(node.parts, wrapper_node.parts)
                if child
            ]
    return dict(pairs)


def _non_link_chars(part: TemplateNode) -> int:
    return part.chars - part.link_chars


def _content_score(slot: TemplateNode) -> float:
    return _non_link_chars(slot) * (slot.variety + BOILERPLATE_WEIGHT)


def _find_headlines(
    page: TemplateNode, node_stats: dict[TemplateNode, TemplateNode]
) -> list[TemplateNode]:
    """Return the ``h1`` slots. Those in boilerplate outside an article count as logos unless they vary across pages."""
    slots, queue = [], [(page, False, False)]
    for node, in_article, in_boilerplate in queue:
        tag = get_tag(node.label)
        in_boilerplate = in_boilerplate or (
            node.label.endswith(BOILERPLATE_MARKER) and not in_article
        )
        if tag != HEADLINE_TAG:
            in_article = in_article or tag in ("article", "main")
            queue += [
                (child, in_article, in_boilerplate)
                for child in node.parts
                if child.parts
            ]
        elif not in_boilerplate or len(node_stats[node.walk()[-1]].sketch or ()) > 1:
            slots += [slot for slot in node.walk() if slot.label == TEXT_SLOT]
    return slots


def _remove_boilerplate(
    page: TemplateNode, page_non_link_chars: int
) -> dict[TemplateNode, TemplateNode]:
    """Prune boilerplate from the page in place and return a child-to-parent map of the remaining nodes."""
    parents, queue = {}, [page]
    for node in queue:
        node.parts = [
            child
            for child in node.parts
            if not _is_boilerplate(child, page_non_link_chars)
        ]
        parents |= dict.fromkeys(node.parts, node)
        queue += node.parts
    return parents


def _is_boilerplate(part: TemplateNode, page_non_link_chars: int) -> bool:
    """Check for the boilerplate marker, ignoring it on main content containers like ``<div class="has-sidebar">``."""
    if not part.label.endswith(BOILERPLATE_MARKER):
        return False
    subtree = part.walk()
    tags = {get_tag(node.label) for node in subtree}
    return "main" not in tags and not (
        HEADLINE_TAG in tags
        and 2 * sum(map(_non_link_chars, subtree)) > page_non_link_chars
    )


def _is_semantic_content(part: TemplateNode) -> bool:
    tag = get_tag(part.label)
    return tag == "main" or (
        tag == "article"
        and any(get_tag(child.label) == HEADLINE_TAG for child in part.parts)
    )


def _blocks_with_text(
    nodes: list[TemplateNode], page: TemplateNode
) -> list[TemplateNode]:
    """Return the blocks whose paragraphs contain non-link text."""
    blocks = [node for node in nodes if node is page or not _is_paragraph(node)]
    return [
        block for block in blocks if any(map(_non_link_chars, _paragraph_slots(block)))
    ]


def _is_comment(part: TemplateNode) -> bool:
    if (
        not part.repeated
        or len(part.parts) < 2
        or get_tag(part.label) not in ("article", "div")
    ):
        return False
    first_child = part.parts[0]
    byline = first_child.walk()[-1]
    return (
        get_tag(first_child.label) not in SUBHEADING_TAGS
        and byline.chars < SIGNATURE_CHARS * byline.seen
    )


def _is_paragraph(part: TemplateNode) -> bool:
    """Return whether the block's only child is a text slot."""
    return len(part.parts) == 1 and part.parts[0].label == TEXT_SLOT


def _paragraph_slots(block: TemplateNode) -> list[TemplateNode]:
    """Return the text slots directly under a block or under its child paragraphs."""
    children = [
        node for node in block.parts if not node.label.endswith(BOILERPLATE_MARKER)
    ]
    return [
        node.parts[0] if node.parts else node
        for node in children
        if node.label == TEXT_SLOT or _is_paragraph(node)
    ]


def _body_text_slots(body: TemplateNode, label: str) -> list[TemplateNode]:
    """Return the slots to keep even if their text is duplicated across pages: body paragraphs with this label, the
    headings, lists and tables between them, and the headline of an ``article``.
    """
    paragraph_indices = [
        i
        for i, node in enumerate(body.parts)
        if node.label == label and get_tag(label) == "p"
    ]
    paragraph_span = (
        body.parts[paragraph_indices[0] : paragraph_indices[-1] + 1]
        if paragraph_indices
        else []
    )
    content_nodes = [
        node
        for node in paragraph_span
        if node.label == label or node.label in TEXT_BLOCK_TAGS
    ]
    if get_tag(body.label) == "article":
        content_nodes += [
            node for node in body.parts if get_tag(node.label) == HEADLINE_TAG
        ]
    slots = [
        (node, slot)
        for node in content_nodes
        for slot in node.walk()
        if slot.label == TEXT_SLOT
    ]
    return [
        slot
        for node, slot in slots
        if node.label == label or slot.link_chars <= LINK_DENSITY_THRESHOLD * slot.chars
    ]


def _find_article_container(
    ancestors: list[TemplateNode], node_stats: dict[TemplateNode, TemplateNode]
) -> TemplateNode:
    """Return the nearest ``article`` among the body and its ancestors, or else the nearest non-grouping block."""

    def is_grouping_block(part: TemplateNode) -> bool:
        return get_tag(part.label) in GROUPING_TAGS or (
            get_tag(part.label) == "section" and node_stats[part].repeated
        )

    articles = [node for node in ancestors if get_tag(node.label) == "article"]
    return (articles or [node for node in ancestors if not is_grouping_block(node)])[0]
