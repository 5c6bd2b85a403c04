"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The element trees of all pages on a host are merged into one tree. A node is important if its text
or the layout of its children varies across pages; both are measured by entropy. Low-importance
branches are then pruned from each page.

Entropy alone would keep rotating ads and user comments, and gives no signal for single-page sites.
Links and elements that the markup identifies as boilerplate therefore do not count as content.

The merged tree is stored only as rows aggregated by node, so it scales to hosts of any size.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storylink.llm.arrays import block_ranges
from storylink.llm.page_outline import Outline, hash_text
from storylink.operators.skew import find_hot_keys, broadcast_or_skew_join, skew_join
from storylink.scratch import Workspace, materialize_with_metrics

# Importance thresholds relative to a page's most informative node. Below the first, a node's own
# text is dropped. Below the second, its whole branch is pruned, even if parts of it vary.
MIN_CONTENT_IMPORTANCE = 0.5
MIN_BRANCH_IMPORTANCE = 0.2
# Text with a lower fraction of non-link characters is treated as navigation on any page.
_MIN_NON_LINK_SHARE = 0.25
_HOST = r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OUTLINES_SCHEMA = (
    "page_id bigint, url string, story bigint, block_nodes array<int>, block_texts array<string>,"
    " nodes array<struct<key: bigint, parent: int, style: bigint, chars: int, plain_chars: int,"
    " has_headline: boolean>>, contents array<struct<key: bigint, content: bigint, chars: int>>"
)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and site-wide boilerplate.

    ``pages_df`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one
    row per input row with ``page_id``, ``url`` and ``text``. Text blocks are in document order and
    separated by blank lines, with character references decoded and whitespace normalised. Null or
    empty HTML yields an empty string. Pages without a URL are treated as one site. Duplicate pages
    and rows count once in the tree, but each gets its own output row.
    """
    outlines_df, outline_metrics = materialize_with_metrics(
        _build_outlines(pages_df), "outlines", n_pages=F.count("*")
    )
    with Workspace(pages_df.sparkSession, "style-tree") as workspace:
        tree_df = workspace.hold(_build_style_tree(outlines_df))
        nodes_df = outlines_df.select("page_no", F.posexplode("nodes")).select(
            "page_no", "pos", "col.*"
        )
        hot_keys = find_hot_keys(nodes_df, ["key"], outline_metrics["n_pages"])
        node_cols = [
            "pos",
            "parent",
            "chars",
            "plain_chars",
            "has_headline",
            *tree_df.columns[1:],
        ]
        classified_df = (
            skew_join(nodes_df, tree_df, ["key"], hot=hot_keys)
            .groupBy("page_no")
            .agg(F.sort_array(F.collect_list(F.struct(*node_cols))).alias("nodes"))
            .mapInArrow(_classify_page_nodes, "page_no bigint, noisy array<boolean>")
        )
        noise_flags_df, noise_metrics = materialize_with_metrics(
            classified_df, "noise", n_bytes=F.sum(F.size("noisy") + 64)
        )
    content_blocks = F.filter(
        "block_texts", lambda _, i: ~F.col("noisy")[F.col("block_nodes")[i]]
    )
    return broadcast_or_skew_join(
        outlines_df, noise_flags_df, noise_metrics["n_bytes"] or 0, ["page_no"]
    ).select("page_id", "url", F.array_join(content_blocks, "\n\n").alias("text"))


def _build_outlines(pages_df: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_OUTLINES_SCHEMA))

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in block_ranges(batch["html"]):
                outlines = [
                    _build_page_outline(**page) for page in batch[row_slice].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(outlines, schema)

    site = F.lower(F.regexp_extract("url", _HOST, 1)).alias("site")
    pages_with_site_df = pages_df.select(
        F.col("page_id").cast("long"), "url", "html", site
    )
    outlines_df = pages_with_site_df.mapInArrow(parse_pages, _OUTLINES_SCHEMA)
    return outlines_df.withColumn("page_no", F.monotonically_increasing_id())


def _build_page_outline(
    page_id: int | None, url: str | None, html: str | None, site: str | None
) -> dict:
    outline = Outline(site or "", html or "")
    nodes = [
        {
            "key": node.key,
            "parent": node.parent,
            "style": hash_text("\n".join(node.child_labels)),
            "chars": 0,
            "plain_chars": 0,
            "has_headline": False,
        }
        for node in outline.nodes
    ]
    contents, content_hash = [], 0
    for block in outline.blocks:
        node = nodes[block.node]
        node["chars"] += len(block.text)
        if not outline.nodes[block.node].is_furniture:
            node["plain_chars"] += len(block.text) - (
                0 if block.is_headline else block.link_chars
            )
            node["has_headline"] |= block.is_headline
            contents.append((node["key"], hash_text(block.text), len(block.text)))
            content_hash = hash_text(block.text, content_hash)
    return {
        "page_id": page_id,
        "url": url,
        "story": content_hash,
        "block_nodes": [block.node for block in outline.blocks],
        "block_texts": [block.text for block in outline.blocks],
        "nodes": nodes,
        "contents": contents,
    }


def _build_style_tree(outlines_df: DataFrame) -> DataFrame:
    """Compute each node's distinct page count and two entropies, in nats.

    ``style_entropy`` is the entropy of the node's child layouts. ``spread`` is the length-weighted
    mean entropy of its blocks' distributions over pages: 0 if each block is on only one page.
    """
    n_pages = F.col("n_pages")
    styles_df = (
        outlines_df.select("story", F.inline("nodes"))
        .groupBy("key", "style")
        .agg(F.count_distinct("story").alias("n_pages"))
        .groupBy("key")
        .agg(
            F.sum(n_pages).alias("n_pages"),
            (
                F.log(F.sum(n_pages)) - F.sum(n_pages * F.log(n_pages)) / F.sum(n_pages)
            ).alias("style_entropy"),
        )
    )
    total_chars = n_pages * F.col("chars")
    contents_df = (
        outlines_df.select("story", F.inline("contents"))
        .groupBy("key", "content", "chars")
        .agg(F.count_distinct("story").alias("n_pages"))
        .groupBy("key")
        .agg((F.sum(total_chars * F.log(n_pages)) / F.sum(total_chars)).alias("spread"))
    )
    # Round so that Spark's floating-point summation order cannot change a comparison.
    entropies = [
        F.round(F.zeroifnull(name), 9).alias(name)
        for name in ("style_entropy", "spread")
    ]
    return styles_df.join(contents_df, "key", "left").select(
        "key", "n_pages", *entropies
    )


def _classify_page_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        noise_flags = [_flag_noisy_nodes(nodes.as_py()) for nodes in batch["nodes"]]
        yield pa.record_batch({"page_no": batch["page_no"], "noisy": noise_flags})


def _flag_noisy_nodes(nodes: list[dict]) -> list[bool]:
    """Flag the nodes of a page whose text should be dropped.

    The root appears on every page, so its ``n_pages`` is the page count of the site.
    """
    max_entropy = math.log(max(nodes[0]["n_pages"], 2))
    novelty = [max(1 - node["spread"] / max_entropy, 0) for node in nodes]
    information = [score * node["plain_chars"] for score, node in zip(novelty, nodes)]
    best_idx = max(
        range(len(nodes)), key=lambda i: (information[i], nodes[i]["plain_chars"])
    )
    is_noisy = [
        node["plain_chars"] < _MIN_NON_LINK_SHARE * node["chars"]
        or score < MIN_CONTENT_IMPORTANCE * novelty[best_idx]
        for score, node in zip(novelty, nodes)
    ]
    protected_nodes = {
        best_idx,
        *(i for i, node in enumerate(nodes) if node["has_headline"]),
    }
    char_counts = [node["plain_chars"] for node in nodes]
    is_pruned = [False] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i]["parent"]
        style_diversity = nodes[i]["style_entropy"] / max_entropy
        importance = style_diversity + (1 - style_diversity) * information[i] / max(
            char_counts[i], 1
        )
        is_pruned[i] = (
            i not in protected_nodes
            and importance < MIN_BRANCH_IMPORTANCE * novelty[best_idx]
        )
        information[parent] += information[i]
        char_counts[parent] += char_counts[i]
        if i in protected_nodes:
            protected_nodes.add(parent)
    for i in range(1, len(nodes)):
        is_pruned[i] |= is_pruned[nodes[i]["parent"]]
    return [noisy or pruned for noisy, pruned in zip(is_noisy, is_pruned)]
