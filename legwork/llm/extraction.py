"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

import re
from collections import Counter
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from legwork.functions.columns import alias_columns
from legwork.llm.chain_crf import Chain, ChainCrf
from legwork.llm.corpus import to_utf8, apply_text_udf
from legwork.llm.fitting import collect_texts, sample_by_hash
from legwork.llm.html_blocks import Block, Element, extract_leaf_blocks

# Phrases that are common in short boilerplate blocks.
BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|comments?|cookies?|copyright|log ?in|newsletter|powered by|privacy|"
    r"read more|related|reply|share|sign (?:in|up)|sponsored|subscribe|terms of)\b"
)

_SAME_CONTAINER, _NEXT_CONTAINER, _FAR_CONTAINER = _LINK_KINDS = range(3)
_SENTENCE_ENDS = tuple('.!?…。"”»')
_MAX_BOILERPLATE_BLOCK_LENGTH = 240
_MIN_MENU_LINK_DENSITY = 0.7
_MIN_ARTICLE_RATIO = 0.8
_UNINFORMATIVE_FEATURES = frozenset({"in:html", "in:body", "in:div"})
_CONTENT_FEATURES = frozenset({"in:article", "in:main", "within:content"})
_ASIDE_FEATURES = frozenset({"in:aside", "within:comments"})


def _parent_container(container: Element) -> Element:
    return container.parent.container if container.parent else container


def _transition_type(source: Element, target: Element) -> int:
    if source is target:
        return _SAME_CONTAINER
    return (
        _NEXT_CONTAINER
        if {source, _parent_container(source)} & {target, _parent_container(target)}
        else _FAR_CONTAINER
    )


def _is_marked_aside(block: Block) -> bool:
    return block.element.zone not in (
        None,
        "content",
    ) or not _ASIDE_FEATURES.isdisjoint(block.element.ancestry)


def build_feature_chain(blocks: list[Block]) -> Chain:
    """Build each block's features from its ancestors, text and position relative to the headline and main container."""
    containers = [block.element.container for block in blocks]
    text_scores = Counter()
    propagated_scores = Counter()
    for block, container in zip(blocks, containers):
        score = (
            len(block.text)
            * (1 - block.link_share)
            * (0.02 if _is_marked_aside(block) else 1)
        )
        text_scores[container] += score
        propagated_scores[container] += score
        propagated_scores[_parent_container(container)] += 0.7 * score
    main_container = max(propagated_scores, key=propagated_scores.get, default=None)
    total_score = text_scores.total() or 1
    headline_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.block.tag == "h1" and block.link_share < 0.5
    ]
    headline_container = containers[headline_indices[-1]] if headline_indices else None
    non_aside_ancestry = {
        name
        for block in blocks
        if not _is_marked_aside(block)
        for name in block.element.ancestry
    }
    # Ancestors shared by every block, such as a form wrapping the whole page, are not discriminative.
    common_ancestry = (
        frozenset.intersection(*(block.element.ancestry for block in blocks))
        if blocks
        else frozenset()
    )
    ignored_features = _UNINFORMATIVE_FEATURES | common_ancestry - _CONTENT_FEATURES

    features = []
    for i, (block, container) in enumerate(zip(blocks, containers)):
        element, length_bucket = block.element, min(len(block.text).bit_length(), 10)
        block_features = [
            "bias",
            *sorted(element.ancestry - ignored_features),
            *(
                f"outside:{name}"
                for name in sorted(
                    non_aside_ancestry & _CONTENT_FEATURES - element.ancestry
                )
            ),
            f"tag:{element.block.tag}",
            f"zone:{element.zone}",
            f"length:{length_bucket}",
            f"links:{round(block.link_share * 3)}",
            f"sentence:{block.text.endswith(_SENTENCE_ENDS)}",
            f"prose:{min(int(text_scores[container] / total_score * 32), 31).bit_length()}",
            f"core:{0 if container is main_container else 1 if _parent_container(container) is main_container else 2}",
        ]
        if len(text_scores) == 1:
            block_features.append("only_container")
        if headline_container:
            block_features += [
                f"headline:{_transition_type(headline_container, container)}",
                f"after_headline:{i >= headline_indices[0]}",
            ]
        if len(
            block.text
        ) <= _MAX_BOILERPLATE_BLOCK_LENGTH and BOILERPLATE_PATTERN.search(
            block.text.lower()
        ):
            block_features.append("cue")
        features.append(block_features)
    return Chain(
        features,
        [
            _transition_type(*pair)
            for pair in zip(containers[:1] + containers, containers)
        ],
    )


def _parse_blocks(html: bytes) -> list[Block]:
    return extract_leaf_blocks(html.decode(errors="replace"))


def _align_labels(blocks: list[Block], main_text: bytes) -> list[bool]:
    """Label a page's blocks by aligning them with the lines of its main text."""
    lines = [
        " ".join(line.split())
        for line in main_text.decode(errors="replace").split("\n")
    ]
    matcher = SequenceMatcher(None, [block.text for block in blocks], lines)
    labels = [False] * len(blocks)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def label_by_markup(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Weakly label pages whose content is in an ``article`` element, adding that element's text as ``main_text``.

    Pages with substantial unmarked text outside the article are dropped, since the article may be only a teaser.
    """

    def extract_article_text(html: bytes) -> str:
        content_blocks = [
            block
            for block in _parse_blocks(html)
            if block.link_share < _MIN_MENU_LINK_DENSITY
            and (block.element.block.tag == "h1" or not _is_marked_aside(block))
        ]
        article_blocks = [
            block for block in content_blocks if "in:article" in block.element.ancestry
        ]
        text = "\n".join(block.text for block in article_blocks)
        may_be_teaser = any(
            "within:sidebar" in block.element.ancestry for block in article_blocks
        )
        meets_min_ratio = len(text) >= _MIN_ARTICLE_RATIO * sum(
            len(block.text) for block in content_blocks
        )
        return text if meets_min_ratio and not may_be_teaser else ""

    def label_batch(texts: list[bytes]) -> dict:
        return {"main_text": [extract_article_text(html) for html in texts]}

    return apply_text_udf(pages, html_col, label_batch, "main_text string").where(
        col("main_text") != ""
    )


def train_extractor(
    labelled_df: DataFrame,
    *,
    max_pages: int = 2000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
    id_col: str = "page_id",
    html_col: str = "html",
    text_col: str = "main_text",
) -> ChainCrf:
    """Train on at most ``max_pages`` pages and ``max_bytes`` of HTML. The main text must have one line per block.

    Pages whose main text is null are ignored. A model trained on no pages keeps every block.
    """
    non_null_df = labelled_df.where(col(text_col).isNotNull())
    pages = non_null_df.select(
        *alias_columns(id=id_col, html=to_utf8(html_col), main_text=to_utf8(text_col))
    )
    sample = collect_texts(
        sample_by_hash(pages, "id", max_pages, seed), "html", max_bytes
    )
    examples = []
    for html, main_text in zip(sample["html"], sample["main_text"]):
        blocks = _parse_blocks(html.as_py())
        examples.append(
            (build_feature_chain(blocks), _align_labels(blocks, main_text.as_py()))
        )
    return ChainCrf.fit(examples, len(_LINK_KINDS))


def extract_main_text(
    pages: DataFrame, model: ChainCrf, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each full page's main content blocks in document order, joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed. Null and empty pages, and pages
    without main content, yield an empty string. Malformed HTML is parsed on a best-effort basis. Rows are processed
    independently, so ids and duplicates don't affect the result.
    """

    def extract_page_text(html: bytes) -> str:
        blocks = _parse_blocks(html)
        return "\n".join(
            block.text
            for block, is_main in zip(blocks, model.decode(build_feature_chain(blocks)))
            if is_main
        )

    return apply_text_udf(
        pages,
        html_col,
        lambda texts: {"text": list(map(extract_page_text, texts))},
        "text string",
    )
