"""Tests for leaf block parsing, CRF inference against brute force, and extraction on held-out synthetic pages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from legwork.llm.chain_crf import Chain, ChainCrf, compute_marginals
from legwork.llm.extraction import extract_main_text, label_by_markup, train_extractor
from legwork.llm.html_blocks import extract_leaf_blocks
from tests.llm.samples import prose, add_conflicting_columns
from tests.support import collect_sorted_values

LABELLED_PAGE_SCHEMA = "page_id long, html string, main_text string"


def page(seed: int) -> tuple[int, str, str]:
    rng = random.Random(seed)

    def generate_text(max_words: int) -> str:
        return " ".join(prose(rng, rng.randint(1, max_words)))

    def render_section(tag: str, css_class: str, inner_html: str) -> str:
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if seed % 2
            else f'<div class="{css_class}">{inner_html}</div>'
        )

    lines = [
        generate_text(8),
        *(generate_text(60) + "." for _ in range(rng.randint(1, 6))),
    ]
    body = [f"<h1>{lines[0]}</h1>", *(f"<p>{line}" for line in lines[1:])]
    body.insert(
        rng.randint(1, len(body)), f'<div class="ad">{generate_text(30)}.</div>'
    )
    sections = [
        render_section(
            "nav",
            "menu",
            "".join(f'<li><a href="/">{generate_text(2)}</a>' for _ in range(4)),
        ),
        render_section("article", "post", "".join(body)),
        render_section("aside", "sidebar", f"<p>{generate_text(60)}.</p>"),
        f'<section id="comments"><p>{generate_text(60)}.</p></section>',
        render_section("footer", "footer", generate_text(20)),
    ]
    return seed, "".join(sections), "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    edge_case_rows = [(None, None, ""), (1, "<p>unlabelled", None), (2, "", "lost")] * 2
    return train_extractor(
        add_conflicting_columns(
            spark.createDataFrame(
                [*map(page, range(80)), *edge_case_rows], LABELLED_PAGE_SCHEMA
            ),
            "id place",
        )
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;&amp;&#x41;<br>e<p>f", ["a bc d &A e", "f"]),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p hidden>h<p>shown",
            ["shown"],
        ),
        (
            "<p>one <button><div>press</div></button><span style='display: none'>x</span>two",
            ["one two"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></i><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("<![odd[ x ]]>1 < 2 &#" + "9" * 5000 + ";", ["1 < 2 �"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_viterbi_and_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    for length in [1, 2, 5, 8] * 5:
        scores, links = rng.normal(size=length), rng.integers(3, size=length)
        transitions = rng.normal(size=(3, 2, 2))
        paths = np.array(list(product((0, 1), repeat=length)))
        transition_scores = [
            sum(
                transitions[link][pair] for link, pair in zip(links[1:], pairwise(path))
            )
            for path in paths
        ]
        path_weights = np.exp(paths @ scores + transition_scores)
        crf = ChainCrf(
            {str(n): score for n, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert (
            crf.decode(Chain([[str(n)] for n in range(length)], links))
            == paths[path_weights.argmax()].tolist()
        )
        log_partition, node_marginals, _ = compute_marginals(
            np.outer(scores, [0, 1]), transitions[links], np.array([length])
        )
        assert log_partition == pytest.approx(np.log(path_weights.sum()))
        assert node_marginals[:, 1] == pytest.approx(
            path_weights @ paths / path_weights.sum()
        )


def test_held_out_pages_are_extracted_exactly(spark, model):
    pages = spark.createDataFrame(map(page, range(1000, 1200)), LABELLED_PAGE_SCHEMA)
    assert extract_main_text(pages, model).where("text != main_text").count() == 0


def test_handles_edge_case_pages(spark, model):
    long_lines = [
        f"Paragraph number {n} of a very long article." for n in range(20_000)
    ]
    long_page = "<article><p>" + "<p>".join(long_lines)
    rows = [
        (1, None, ""),
        (1, None, ""),
        (None, "", ""),
        (2, "<nav><a href=x>home", ""),
    ]
    pages = spark.createDataFrame(
        [*rows, (3, long_page, "\n".join(long_lines))], LABELLED_PAGE_SCHEMA
    )
    assert (
        extract_main_text(add_conflicting_columns(pages, "text"), model)
        .where("text = main_text")
        .count()
        == 5
    )


def test_labels_only_pages_with_main_article_markup(spark):
    rows = list(map(page, range(20)))
    teaser_row = (20, page(20)[1] + "<article>Read on</article>", None)
    labelled_df = label_by_markup(
        spark.createDataFrame([*rows, teaser_row], LABELLED_PAGE_SCHEMA).drop(
            "main_text"
        )
    )
    assert (
        collect_sorted_values(labelled_df, "page_id", "html", "main_text") == rows[1::2]
    )


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], LABELLED_PAGE_SCHEMA)
    untrained_model = train_extractor(empty_df)
    assert extract_main_text(empty_df, untrained_model).collect() == []
    assert untrained_model.decode(Chain([["a"], ["b"]], [0, 0])) == [True, True]
