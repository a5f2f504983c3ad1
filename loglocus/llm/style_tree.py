"""Extract main text using site style trees (Yi, Liu and Li, "Eliminating noisy information in web pages").

The outlines of all pages on a host are merged into one tree, with nodes identified by their path from the root.
Repeated parts are treated as boilerplate and varying parts as content. A node's *presentation importance* is the
entropy of its child layouts, and its *content importance* is one minus the entropy of its blocks' distribution
across pages. The tree is a DataFrame built with aggregations, so it scales to hosts of any size.

Ads and comments vary as much as articles do, and a single-page site has no other pages to compare against.
Links and branches whose markup indicates boilerplate are therefore treated as unimportant from the start.
"""

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    make_valid_utf8,
    md5,
    posexplode,
    regexp_extract,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglocus.llm.arrays import split_batches
from loglocus.llm.branches import BranchScores, NodeImportance
from loglocus.llm.outline import Outline, parse_outline
from loglocus.operators.skew import lookup_join, skew_join
from loglocus.workspace import materialize

# A block, such as an inline notice, is boilerplate if it is on at least this fraction and number of its node's pages.
_BOILERPLATE_MIN_RATIO = 0.9
_BOILERPLATE_MIN_PAGES = 5
_PAGE_BATCH_SIZE = 256

_PROFILE_SCHEMA = (
    "layout bigint, nodes array<bigint>, styles array<bigint>, "
    "holders array<bigint>, blocks array<bigint>, lengths array<int>"
)
_PARSED_PAGE_SCHEMA = (
    "page_id bigint, url string, layout bigint, parents array<int>, labels array<string>, kinds array<int>, "
    "holders array<int>, texts array<string>, plain_chars array<int>"
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for each input row of ``page_id``, ``url`` and ``html``.

    Branches scoring below ``threshold`` times the importance of the page's main branch are pruned. The
    text contains the remaining blocks in page order, one per line, with character references decoded and
    whitespace collapsed. It is empty if the HTML is null or has no text. A page whose URL has no host is
    treated as its own site. Every row produces a result, but duplicate pages count only once in the tree.
    """
    host = lower(
        regexp_extract("url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)", 1)
    )
    html = coalesce(make_valid_utf8("html"), lit(""))
    site = when(host != "", host).otherwise(md5(html))
    site_pages = pages.select(
        col("page_id").cast("bigint"), make_valid_utf8("url"), site, html
    )
    site_pages = site_pages.toDF("page_id", "url", "site", "html")

    page_profiles = _map_pages(site_pages, _profile_page, _PROFILE_SCHEMA)
    profiles = materialize(
        page_profiles.groupBy(*page_profiles.columns).agg(F.count("*").alias("copies"))
    )
    # Pages with the same nodes share a *layout* and need the same small subset of their site's tree.
    layouts = profiles.groupBy("layout", "nodes").agg(F.sum("copies").alias("uses"))
    layout_nodes = materialize(
        layouts.select("layout", "uses", posexplode("nodes").alias("at", "node"))
    )
    node_score = when(isnotnull("content"), struct("at", "presentation", "content"))
    layout_scores = (
        skew_join(layout_nodes, _build_style_tree(profiles), ["node"])
        .groupBy("layout", "uses")
        .agg(
            collect_list(node_score).alias("ratings"),
            flatten(collect_list("fixtures")).alias("fixtures"),
        )
    )

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_PAGE_BATCH_SIZE):
                texts = pa.array(
                    [_extract_page_text(page, threshold) for page in chunk.to_pylist()],
                    pa.string(),
                )
                yield chunk.select(["page_id", "url"]).append_column("text", texts)

    # Re-parsing is cheaper than materializing and shuffling the text of every page.
    parsed = _map_pages(site_pages, _parse_page, _PARSED_PAGE_SCHEMA)
    row_bytes = 32 * (size("ratings") + 1) + 8 * size("fixtures")
    joined = lookup_join(parsed, layout_scores, ["layout"], row_bytes, uses=col("uses"))
    return joined.mapInArrow(extract_texts, "page_id bigint, url string, text string")


def _build_style_tree(profiles: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance and boilerplate (``fixtures``) per multi-page ``node``."""
    pages, count = col("pages"), col("count")
    styles = profiles.select(
        inline(arrays_zip("nodes", "styles")).alias("node", "style")
    )
    nodes = styles.groupBy("node", "style").count().groupBy("node")
    nodes = nodes.agg(
        F.sum(count).alias("pages"), _weighted_mean_log(count, count).alias("sameness")
    ).where("pages > 1")
    nodes = materialize(nodes)

    blocks = profiles.select(
        inline(arrays_zip("holders", "blocks", "lengths")).alias(
            "node", "block", "length"
        )
    )
    blocks = materialize(blocks.groupBy("node", "block", "length").count())
    block_entropy = blocks.groupBy("node").agg(
        _weighted_mean_log(count, count * col("length")).alias("spread")
    )
    frequent = skew_join(
        blocks.where(count >= _BOILERPLATE_MIN_PAGES), nodes, ["node"]
    ).where(count >= _BOILERPLATE_MIN_RATIO * pages)
    # A node's boilerplate blocks occur on nearly all its pages, so the list is about as small as one page's blocks.
    boilerplate = frequent.groupBy("node").agg(collect_list("block").alias("fixtures"))

    # Down-weight repetition across only a few pages, since it may be coincidental.
    content = 1 - zeroifnull("spread") / log(pages) * pages / (pages + 1)
    presentation = 1 - col("sameness") / log(pages)
    node_stats = nodes.join(block_entropy, "node", "left").join(
        boilerplate, "node", "left"
    )
    return node_stats.select(
        "node", presentation.alias("presentation"), content.alias("content"), "fixtures"
    )


def _weighted_mean_log(count: Column, weight: Column) -> Column:
    return F.sum(weight * log(count)) / F.sum(weight)


def _map_pages(
    pages: DataFrame, build_record: Callable[[dict, Outline], dict], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            records = [
                build_record(page, parse_outline(page["html"]))
                for page in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return pages.mapInArrow(parse_batches, schema)


def _profile_page(page: dict, outline: Outline) -> dict:
    """Return a page's contribution to its site's style tree: one style per node, and its distinct blocks."""
    nodes = _node_ids(page["site"], outline)
    blocks = dict.fromkeys(zip(outline.holders, outline.texts, strict=True))
    return {
        "layout": _hash(str(nodes)),
        "nodes": nodes,
        "styles": [_hash(" ".join(style)) for style in outline.styles],
        "holders": [nodes[node] for node, _ in blocks],
        "blocks": [_block_id(outline, node, text) for node, text in blocks],
        "lengths": [len(text) for _, text in blocks],
    }


def _parse_page(page: dict, outline: Outline) -> dict:
    return {
        **page,
        **outline._asdict(),
        "layout": _hash(str(_node_ids(page["site"], outline))),
    }


def _extract_page_text(page: dict, threshold: float) -> str:
    outline = Outline(*map(page.get, Outline._fields))
    importances = [NodeImportance()] * len(outline.parents)
    for node_score in page["ratings"] or ():
        importances[node_score["at"]] = NodeImportance(
            node_score["presentation"], node_score["content"]
        )
    is_kept = BranchScores(outline, importances).kept(threshold)
    boilerplate = set(page["fixtures"] or ())

    def is_boilerplate(node: int, text: str) -> bool:
        # If nearly all of a retained node's text repeats, the pages are duplicates of one article, so keep it.
        return (
            importances[node].content >= threshold
            and _block_id(outline, node, text) in boilerplate
        )

    blocks = zip(outline.holders, outline.texts, strict=True)
    return "\n".join(
        text
        for node, text in blocks
        if is_kept[node] and not (boilerplate and is_boilerplate(node, text))
    )


def _node_ids(site: str, outline: Outline) -> list[int]:
    """Hash each node's path, disambiguating siblings with the same label by their order."""
    ids, sibling_counts = [_hash(site)], Counter()
    for sibling_key in zip(outline.parents[1:], outline.labels[1:], strict=True):
        sibling_counts[sibling_key] += 1
        ids.append(
            _hash(
                f"{ids[sibling_key[0]]}/{sibling_counts[sibling_key]}/{sibling_key[1]}"
            )
        )
    return ids


def _block_id(outline: Outline, node: int, text: str) -> int:
    return _hash(f"{outline.labels[node]}>{text}")


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
