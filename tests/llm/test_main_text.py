import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradtrail.llm.html_blocks import LABEL_ATTRIBUTE, leaf_blocks
from gradtrail.llm.linear import SparseRows
from gradtrail.llm.lstm import BiLstm, CumulativeBags
from gradtrail.llm.main_text import BlockLabeller, extract_main_text
from gradtrail.llm.page_layouts import generate_synthetic_pages
from gradtrail.llm.queries import page_main_texts
from tests.llm.corpora import create_test_df, prose
from tests.llm.sample_pages import (
    FIRST_PARAGRAPH,
    MENU_HTML,
    PAGES,
    generate_unmarked_comment_pages,
)

PAGE_SCHEMA = "page_id long, html string"


@pytest.fixture(scope="module")
def labeller(spark):
    return BlockLabeller.bootstrap(create_test_df(spark, [], PAGE_SCHEMA))


def extract_tag_paths(html: str) -> list[tuple[str, ...]]:
    paths = [()]
    for block in leaf_blocks(html):
        paths.append(
            (*(token for token in paths[-1] if token not in block.left), *block.entered)
        )
    return paths[1:]


def test_blocks_split_only_at_block_level_tags():
    html = "a<b>b</b> c<br>d<p>e &lt;f&gt;<script>g</script>h<li>i<span style='display: none'>j</span></li> k < l"
    assert [block.text for block in leaf_blocks(html)] == [
        "ab c d",
        "e <f>h",
        "i",
        "k < l",
    ]


@pytest.mark.parametrize(
    "markup",
    [
        '<b title="x > y">',
        "<!-- <p> -->",
        "<!-->",
        "<?php x ?>",
        "<![if x]>",
        "<svg/>",
        "<SCRIPT>'</p><!--'</Script >",
        "<i HIDDEN>x</i>",
        "<i style=display:none>x</i>",
        "<textarea><p></textarea>",
        '<script src="a.js"/>var x=1;</script>',
        "<script/><script>x</script>",
        "<svg><title/></svg>",
    ],
)
def test_invisible_markup_does_not_split_block(markup):
    assert [
        block.text for block in leaf_blocks(f"<p>a{markup}b<i class='cut short")
    ] == ["ab"]


def test_unclosed_paragraph_is_excluded_from_later_tag_paths():
    assert extract_tag_paths('<div class="postBody"><p><b>one<p>two<h2>three')[-1] == (
        "div",
        ".post",
        ".body",
        "h2",
    )


def test_token_stays_in_tag_path_until_outermost_element_closes():
    html = '<div class="a"><div class="a b">one</div><nav></nav><p>two</div>three'
    assert extract_tag_paths(html) == [("div", ".a", ".b"), ("div", ".a", "p"), ()]


def test_deep_tag_path_is_complete_and_uses_linear_space():
    tags = ["aside", *(f"x-{depth}" for depth in range(1000))]
    html = "".join(f"<{tag}>text" for tag in tags)
    assert extract_tag_paths(html)[-1] == tuple(tags)
    assert sum(len(block.left + block.entered) for block in leaf_blocks(html)) == len(
        tags
    )


def test_position_tokens_are_relative_to_titled_section_with_most_prose():
    site = "<h1>Site</h1>"
    teaser = "<div><h2>More</h2><a>a link that is longer than the story</a></div>"
    blocks = leaf_blocks(
        f"{site}{teaser}<div><h2>Title</h2><div><p>the story</div></div><div><p>a reader</div>"
    )
    assert [block.tokens[-1] for block in blocks] == ["lead:before"] * 3 + [
        "lead:within"
    ] * 2 + ["lead:after"]
    assert {"h1:within:3", "h2:within:2"} <= set(blocks[4].tokens)
    assert "h2:after" in blocks[5].tokens


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&/\"'= x",
                "<p>",
                "</p>",
                "<li",
                "<![",
                "<!--",
                "<svg/>",
                "</td>",
                "&#",
                "9999",
            ]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in leaf_blocks("".join(fragments))
    )


def test_batched_forward_pass_matches_per_sequence_reference():
    rng = np.random.default_rng(0)
    network = BiLstm([(7, 3)], units=2)
    lengths = np.array([2, 0, 4, 1])
    network.embeddings, weights = [rng.normal(size=(7, 3))], network.weights

    def iter_hidden_states(inputs: np.ndarray, direction: int):
        state = cell = np.zeros(2)
        for vector in inputs:
            logits = (
                vector @ weights["input"][direction]
                + state @ weights["recurrent"][direction]
                + weights["bias"][direction, 0]
            )
            input_gate, forget_gate, output_gate = (
                1 / (1 + np.exp(-logits[:6]))
            ).reshape(3, 2)
            cell = input_gate * np.tanh(logits[6:]) + forget_gate * cell
            yield (state := output_gate * np.tanh(cell))

    expected = [
        np.concatenate(parts) @ weights["output"][:, 0]
        for sequence in np.split(np.tanh(network.embeddings[0]), np.cumsum(lengths))
        for parts in zip(
            iter_hidden_states(sequence, 0),
            list(iter_hidden_states(sequence[::-1], 1))[::-1],
            sequence,
            strict=True,
        )
    ]
    bag = SparseRows(np.arange(7), np.ones(7), np.ones(7, int))
    assert network.log_odds([bag], lengths) == pytest.approx(expected, abs=1e-6)


def test_cumulative_bags_match_materialized_bags():
    def to_sparse_rows(counts: np.ndarray) -> SparseRows:
        return SparseRows(
            np.tile(np.arange(5), 7), counts.ravel().astype(float), np.full(7, 5)
        )

    rng = np.random.default_rng(0)
    network = BiLstm([(5, 3)], units=2)
    lengths = np.array([2, 0, 4, 1])
    network.embeddings, (local_counts, deltas) = [
        rng.normal(size=(5, 3))
    ], rng.integers(-1, 2, (2, 7, 5))
    total_counts = local_counts + np.concatenate(
        [part.cumsum(axis=0) for part in np.split(deltas, np.cumsum(lengths))]
    )
    actual = network.log_odds(
        [CumulativeBags(to_sparse_rows(local_counts), to_sparse_rows(deltas))], lengths
    )
    assert actual == pytest.approx(
        network.log_odds([to_sparse_rows(total_counts)], lengths)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm([(4, 2), (3, 1)], units=2)
    lengths = np.array([2, 0, 4, 1])
    network.embeddings = [rng.normal(size=table.shape) for table in network.embeddings]
    network.weights = {
        name: weight.astype(float) for name, weight in network.weights.items()
    }
    local_bag, delta_bag, plain_bag = (
        SparseRows(np.arange(14) % size, rng.random(14), np.full(7, 2))
        for size in (4, 4, 3)
    )
    bags = [CumulativeBags(local_bag, delta_bag), plain_bag]
    labels = rng.integers(0, 2, 7)

    def compute_perturbed_loss(
        parameter: np.ndarray, index: tuple, step: float
    ) -> float:
        parameter[index] += step
        log_odds = network.log_odds(bags, lengths)
        parameter[index] -= step
        return np.logaddexp(0, log_odds).sum() - labels @ log_odds

    weight_grads, embedding_grads = network.gradients(bags, lengths, labels)
    gradients = [
        *(weight_grads[name] for name in network.weights),
        *(gradient for _, gradient in embedding_grads),
    ]
    for parameter, gradient in zip(
        [*network.weights.values(), *network.embeddings], gradients, strict=True
    ):
        for index in np.ndindex(parameter.shape):
            numerical_grad = (
                compute_perturbed_loss(parameter, index, 1e-6)
                - compute_perturbed_loss(parameter, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-6)


def test_block_label_uses_bidirectional_context(spark):
    def make_page(before: str, after: str) -> str:
        is_main = int(before == after == "on")
        return f'<h1>{before}</h1><p>x</p><p {LABEL_ATTRIBUTE}="{is_main}">middle</p><p>x</p><h2>{after}</h2>'

    pages = [
        make_page(before, after) for before in ("on", "off") for after in ("on", "off")
    ]
    labelled_df = create_test_df(
        spark,
        [(n, f"{html}<!-- {n} -->") for n, html in enumerate(pages * 250)],
        PAGE_SCHEMA,
    )
    assert BlockLabeller.fit(labelled_df).main_texts(pages) == ["middle", "", "", ""]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_handwritten_layouts(labeller, layout):
    html, expected = PAGES[layout]
    assert labeller.main_texts([html]) == [expected]


@pytest.mark.parametrize(
    "form",
    ["<form>", '<form id="aspnetForm">', '<form class="site-form" method="post">'],
)
def test_extracts_main_text_from_page_wrapped_in_form(labeller, form):
    pages = [
        f"{form}{menu}<article><p>{FIRST_PARAGRAPH}</p></article></form>"
        for menu in ("", f"<nav>{MENU_HTML}</nav>")
    ]
    assert labeller.main_texts(pages) == [FIRST_PARAGRAPH] * 2


def test_most_unmarked_comments_are_detected_by_position(labeller):
    pages, expected = zip(*generate_unmarked_comment_pages(), strict=True)
    assert np.mean(np.array(labeller.main_texts(pages)) == expected) > 0.8


def test_repeated_boilerplate_word_does_not_outweigh_layout(labeller):
    texts = [
        " ".join([word] * 12)
        for word in ("cookies", "Advertisement", "comments", "Copyright")
    ]
    pages = [
        f"<nav>{MENU_HTML}</nav><article><h1>{text}</h1><p>{FIRST_PARAGRAPH}</p></article>"
        for text in texts
    ]
    assert labeller.main_texts(pages) == [f"{text} {FIRST_PARAGRAPH}" for text in texts]


def test_most_held_out_pages_are_extracted_exactly(labeller):
    pages = generate_synthetic_pages([prose(random.Random(1), 5000)], 300, seed=1)
    expected_texts = [
        " ".join(block.text for block in leaf_blocks(page) if block.is_main)
        for page in pages
    ]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    labeller.main_texts(pages), expected_texts, strict=True
                )
            ]
        )
        > 0.8
    )


def test_saved_labeller_round_trips_and_works_in_query(spark, labeller, tmp_path):
    labeller.save(spark, f"{tmp_path}/model")
    np.testing.assert_equal(
        vars(BlockLabeller.load(spark, f"{tmp_path}/model").network),
        vars(labeller.network),
    )
    pages = [(0, layout, html) for layout, (html, _) in PAGES.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = page_main_texts(spark, str(tmp_path), model=f"{tmp_path}/model")
    assert {row.url: row.text for row in result_df.collect()} == {
        layout: text for layout, (_, text) in PAGES.items()
    }


def test_handles_edge_case_pages(spark, labeller):
    long_html = (
        f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 5000}</article>"
    )
    nested_html = "<div>" * 20_000 + f"<article><p>{FIRST_PARAGRAPH}"
    expected = {
        None: "",
        "": "",
        "<script>x": "",
        long_html: " ".join([FIRST_PARAGRAPH] * 5000),
        nested_html: FIRST_PARAGRAPH,
    }
    pages_df = create_test_df(
        spark, [(None, html) for html in expected] * 2, PAGE_SCHEMA
    ).withColumnRenamed("row", "text")
    actual = [
        (row.text, row.n_chars)
        for row in extract_main_text(pages_df, labeller).collect()
    ]
    assert actual == [(text, len(text)) for text in expected.values()] * 2
    assert (
        extract_main_text(create_test_df(spark, [], PAGE_SCHEMA), labeller).collect()
        == []
    )


def test_synthetic_pages_include_end_of_text_without_spaces():
    assert "水" in "".join(generate_synthetic_pages(["山" * 100 + "水"], 10))
