"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Article content has many
characters per tag and little link text. Each element is scored by this density, and the one with the highest sum of
child densities is the main container. The minimum density on the path from that container to the body sets the
threshold for including other nodes.

Density alone cannot distinguish long comments or legal notices from article text, so naming and structural heuristics
down-weight subtrees after the whole tree has been scored. They never remove the main container or its ancestors.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from tripflow.llm.columns import map_texts, sanitize_text
from tripflow.llm.html_tree import (
    DOUBTFUL,
    FURNITURE,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Node,
    parse_page,
)

# Menus lower the body's density, so the threshold is floored at this fraction of the main container's density.
MIN_THRESHOLD_RATIO = 0.5
# Density weight for subtrees outside the <article> or <main> that encloses the main container.
BOILERPLATE_WEIGHT = 0.1
# A low-density container is treated as a menu if more than this fraction of its characters is link text.
MENU_LINK_DENSITY = 0.8

# Patterns for comment section headings and boilerplate notices in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(reader |leave a )?(comments?|repl(y|ies)|responses|kommentare|commentaires|comentarios)[\W\d]*",
    re.I,
)
_NOTICE = re.compile(
    r"©|copyright \W*\d|rights reserved|rechte vorbehalten|droits réservés|derechos reservados|"
    r"(uses?|accept|verwende[nt]|utilis\w+ des|utiliza\w*) (all )?cookies|"
    r"(cookie|privacy) policy|terms of (use|service)|our newsletter|powered by",
    re.I,
)
_PLAIN_SENTENCE = re.compile(r"(?:[^\W\d]|[\s,;'’-])++[.!?…。！？][\"'”’»)]?\s*")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main content of each full `html` document, with one line per block and whitespace collapsed.

    Pages that are null, empty or have no article yield an empty string. Malformed markup and arbitrarily deep nesting
    are supported. Ties in density sum are broken by document order. Rows are processed independently, so null ids,
    duplicate rows and empty input need no special handling. An existing `text` column is replaced; others pass through.
    """
    return pages.withColumn(
        "text", map_texts(main_text, "string", sanitize_text("html"))
    )


def main_text(html: str) -> str:
    body = parse_page(html)
    if not body.chars:
        return ""
    nodes = body.in_page_order()
    for node in nodes:
        node.density = composite_density(node, body)
    _apply_structural_weights(nodes)
    path = [_find_main_container(nodes)]
    while path[-1].parent:
        path.append(path[-1].parent)
    min_path_density = min(node.density for node in path)
    threshold = max(min_path_density, MIN_THRESHOLD_RATIO * path[0].density)
    return "\n".join(
        _extract_lines(
            path,
            set(_select_content_nodes(path, min_path_density, threshold)),
            threshold,
        )
    )


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, penalised for link text and link tags. As in the paper, zero counts become one."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    log_base = math.log(
        link_penalty + body.link_chars / body.chars * node.chars + math.e
    )
    return (
        node.chars
        / tags
        * max(
            math.log(node.chars / link_chars * tags / max(node.links, 1), log_base),
            0.01,
        )
    )


def _apply_structural_weights(nodes: list[Node]) -> None:
    """Down-weight comment-like nodes, and restore full weight to nodes containing <main> or a headline with prose.

    An <article> whose heading is missing or ranks below another article's is treated as a comment or teaser.
    """
    heading_rank = defaultdict(lambda: len(HEADING_TAGS))
    protected_nodes = set()
    for node in reversed(nodes[1:]):
        if node.tag in HEADING_TAGS and node.link_chars < node.chars:
            heading_rank[node] = HEADING_TAGS.index(node.tag)
        heading_rank[node.parent] = min(heading_rank[node.parent], heading_rank[node])
        has_headline = heading_rank[node] == 0 and (
            node.tag == "article" or _count_paragraphs(node) > 1
        )
        if node in protected_nodes or node.tag == "main" or has_headline:
            protected_nodes.update((node, node.parent))
    best_rank = min(
        (heading_rank[node] for node in nodes if node.tag == "article"), default=0
    )
    for node in nodes[1:]:
        if node in protected_nodes:
            node.weight = 1.0
        elif (
            node.tag == "article"
            and heading_rank[node] > best_rank
            or _has_comments_heading(node)
        ):
            node.weight = FURNITURE
        elif _is_comment_thread(node):
            node.weight = min(node.weight, BOILERPLATE_WEIGHT)


def _find_main_container(nodes: list[Node]) -> Node:
    """Return the container with the highest weighted density sum. Within boilerplate, only prose nodes qualify."""
    weights, density_sums = {None: 1.0}, {}
    for node in nodes:
        weights[node] = min(weights[node.parent], node.weight)
        is_text_container = node.is_container or node.tag == "td" and _is_prose(node)
        if is_text_container and (weights[node] > FURNITURE or _is_prose(node)):
            density_sums[node] = weights[node] * sum(
                child.weight * child.density for child in node.children
            )
    return max(density_sums, key=density_sums.get)


def _select_content_nodes(
    path: list[Node], min_path_density: float, threshold: float
) -> Iterator[Node]:
    """Yield the main container and related content from sibling subtrees along its path to the body."""
    yield path[0]
    article_depth = next(
        (depth for depth, node in enumerate(path) if node.tag == "article"), 0
    )
    is_outside = False
    for depth, (path_node, parent) in enumerate(pairwise(path)):
        is_outside = is_outside or path_node.tag in ("article", "main")
        is_after = False
        for child in parent.children:
            if child is path_node:
                is_after = True
            elif (
                depth < article_depth
                or not is_outside
                and _is_related_sibling(path_node, child, depth)
            ):
                yield child
            elif (
                is_after
                and not is_outside
                and child.density >= min_path_density
                and _is_closing_sentence(child)
            ):
                yield child
            else:
                yield from _select_dense_nodes(
                    child, threshold / BOILERPLATE_WEIGHT if is_outside else threshold
                )


def _is_related_sibling(node: Node, sibling: Node, depth: int) -> bool:
    """Check whether `sibling` is the node's headline, an accompanying paragraph, or a section of the same type."""
    is_same_type = (sibling.tag, sibling.classes) == (node.tag, node.classes) and (
        node.classes or node.tag == "section"
    )
    is_paragraph = (
        sibling.tag in PARAGRAPH_TAGS - {"td", "th"} and node.parent.parent is not None
    )
    return (
        sibling.tag == "h1"
        and depth < 2
        or not depth
        and (is_paragraph or bool(is_same_type) and _is_prose(sibling))
    )


def _select_dense_nodes(root: Node, threshold: float) -> Iterator[Node]:
    """Yield `root` if it meets the threshold, else prose descendants that do, as menus can dilute a wrapper."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.weight < DOUBTFUL:
            continue
        if node.weight * node.density < threshold or not (
            node is root or _is_prose(node)
        ):
            stack += node.children
        elif not _is_notice(node):
            yield node


def _extract_lines(
    path: list[Node], content_nodes: set[Node], threshold: float
) -> Iterator[str]:
    """Yield text lines from the content nodes, skipping nested menus, forms, notices and other boilerplate."""
    path_nodes, stack = set(path), [(path[-1], False)]
    has_article_tag = any(node.tag == "article" for node in path)
    while stack:
        node, is_content = stack.pop()
        is_menu = (
            node.is_container
            and node.links > 1
            and node.link_chars > MENU_LINK_DENSITY * node.chars
        )
        if is_menu and (
            node is path[0] or node not in path_nodes and node.density < threshold
        ):
            continue
        may_be_notice = (
            not has_article_tag and node.parent in content_nodes and node.tag == "div"
        )
        if node not in path_nodes and (
            _is_boilerplate(node, threshold) or may_be_notice and _is_notice(node)
        ):
            continue
        is_content = is_content or node in content_nodes
        if is_content and (words := "".join(node.pieces).split()):
            yield " ".join(words)
        stack += ((child, is_content) for child in reversed(node.children))


def _is_boilerplate(node: Node, threshold: float) -> bool:
    """Check whether a node is known boilerplate, a form, or suspected boilerplate that is neither dense nor prose."""
    is_likely_boilerplate = (
        node.weight == DOUBTFUL and node.density < threshold and not _is_prose(node)
    )
    return node.weight == FURNITURE or node.tag == "form" or is_likely_boilerplate


def _count_paragraphs(node: Node) -> int:
    return sum(
        child.tag == "p" and 2 * child.link_chars < child.chars
        for child in node.children
    )


def _is_prose(node: Node) -> bool:
    return (
        _count_paragraphs(node)
        + any(child.tag in HEADING_TAGS for child in node.children)
        > 1
    )


def _is_comment_thread(node: Node) -> bool:
    """Check whether a node is mostly a series of posts: multi-line blocks with a short, non-heading first line."""
    posts = [
        post
        for post in node.children
        if post.tag in ("div", "li", "article")
        and len(lines := [line for line in post.children if line.chars]) > 1
        and lines[0].tag not in HEADING_TAGS
        and 4 * lines[0].chars < post.chars
        and (lines[0].tag != "p" or lines[0].tags)
    ]
    return len(posts) > 1 and 4 * sum(post.chars for post in posts) > 3 * node.chars


def _has_comments_heading(node: Node) -> bool:
    first_child = next((child for child in node.children if child.chars), None)
    return bool(
        first_child
        and first_child.tag in HEADING_TAGS
        and _COMMENTS_HEADING.fullmatch(_own_text(first_child))
    )


def _is_notice(node: Node) -> bool:
    """Check whether most of a node's characters are in text runs that match the notice pattern."""
    return (
        2
        * sum(
            run.chars
            for run in node.in_page_order()
            if _NOTICE.search("".join(run.pieces))
        )
        > node.chars
    )


def _is_closing_sentence(node: Node) -> bool:
    """Check for a single words-only sentence without markup, which only needs to meet the minimum path density."""
    return (
        not node.tags
        and bool(_PLAIN_SENTENCE.fullmatch(_own_text(node)))
        and not _is_notice(node)
    )


def _own_text(node: Node) -> str:
    return "".join(
        fragment for run in (node, *node.children) for fragment in run.pieces
    )
