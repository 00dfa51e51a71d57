"""Wrapper induction: find the positions in each host's pages that contain constant text.

Every page is used, represented as an outline without its text. Only blocks that are frequent on a
host can be constant, so outlines are pruned to those, leaving most pages with one of a few
layouts. The layouts are merged into a skeleton and aligned with it to count votes per position.
The data collected per host grows with page size, not with page count.
"""

from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from aerotally.llm.corpus import sanitize_text
from aerotally.llm.dom import parse
from aerotally.llm.frames import null_safe_join, with_struct_fields
from aerotally.llm.page_regions import find_article_candidates, is_furniture
from aerotally.llm.tree_matching import Shape, align_blocks, build_skeleton
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.workspace import materialize, materialize_columnar

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Articles quote each other, so paragraphs in the body text need stricter thresholds.
_PROSE_PAGES, _PROSE_SHARE = 5, 0.9

_TREE_TYPE = pa.struct({"tree": pa.string(), "marks": pa.list_(pa.int64())})
_OUTLINE_TYPE = pa.struct([*_TREE_TYPE, pa.field("digest", pa.int64())])


def extract_host(url_col: str = "url") -> Column:
    """Extract the lowercase host from a URL, or null if it has none."""
    return nullif(regexp_extract(lower(sanitize_text(url_col)), _HOST, 1), lit(""))


def induce_wrappers(pages: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Return the ``skeleton`` and its ``constant`` positions for each ``host``.

    A position is constant if at least ``min_share`` of the host's pages, and at least two, have the
    same text there. ``constant_prose`` lists those shared by at least five pages and 90% of pages.
    Pages are deduplicated by content, so an article served at many URLs is not mistaken for a
    template. Hosts with no constant positions are omitted. Pages without a host are skipped, null
    ``html`` is treated as an empty page, and other columns are ignored.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"need a share above 0 and up to 1, not {min_share}")
    outlines = materialize_columnar(_build_outlines(pages))
    hosts = materialize(_find_frequent_marks(outlines, min_share))
    layouts = materialize_columnar(_count_layouts(outlines, hosts))
    skeletons = materialize(_build_skeletons(layouts))

    positions = arrow_udf(_align_batch, "array<long>")("tree", "skeleton")
    layout_votes = layouts.join(broadcast_if_small(skeletons), "host")
    layout_votes = layout_votes.select(
        "host", "pages", "votes", explode(positions).alias("place")
    )
    position_votes = layout_votes.groupBy("host", "pages", "place").agg(
        F.sum("votes").alias("votes")
    )
    prose_position = when(
        _meets_vote_threshold(_PROSE_PAGES, _PROSE_SHARE), col("place")
    )
    constants = (
        position_votes.where(_meets_vote_threshold(2, min_share))
        .groupBy("host")
        .agg(collect_list("place"), collect_list(prose_position))
        .toDF("host", "constant", "constant_prose")
    )
    return materialize(skeletons.join(constants, "host"))


def _meets_vote_threshold(min_votes: int, min_share: float) -> Column:
    return col("votes") >= greatest(lit(min_votes), col("pages") * min_share)


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Build each page's ``tree`` and ``marks``, deduplicated by ``host`` and content."""
    host_pages = pages.select(
        extract_host().alias("host"), sanitize_text("html").alias("html")
    )
    outline_udf = arrow_udf(_outline_batch, from_arrow_type(_OUTLINE_TYPE))
    outlines = with_struct_fields(host_pages.dropna(subset="host"), outline_udf("html"))
    representative = F.max(struct("tree", "marks")).alias("chosen")
    return (
        outlines.groupBy("host", "digest")
        .agg(representative)
        .select("host", "chosen.*")
    )


def _find_frequent_marks(outlines: DataFrame, min_share: float) -> DataFrame:
    """Return each host's page count (``pages``) and its ``frequent`` marks.

    The number of frequent marks is at most the mean blocks per page divided by ``min_share``.
    """
    marks = outlines.select("host", explode("marks").alias("mark"))
    shared_marks = (
        marks.groupBy("host", "mark").agg(count("*").alias("votes")).where("votes > 1")
    )
    page_counts = outlines.groupBy("host").agg(count("*").alias("pages"))
    frequent = null_safe_join(shared_marks, page_counts, ["host"]).where(
        _meets_vote_threshold(2, min_share)
    )
    return frequent.groupBy("host", "pages").agg(collect_list("mark").alias("frequent"))


def _count_layouts(outlines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Prune trees to their frequent marks and count the pages per distinct tree as ``votes``."""
    pruned = arrow_udf(_prune_batch, from_arrow_type(_TREE_TYPE))("tree", "frequent")
    layouts = with_struct_fields(
        outlines.join(broadcast_if_small(hosts), "host"), pruned
    )
    return layouts.groupBy("host", "pages", "tree", "marks").agg(
        count("*").alias("votes")
    )


def _build_skeletons(layouts: DataFrame) -> DataFrame:
    """Build each host's ``skeleton`` by merging the largest layout for each frequent mark."""
    score = struct(size("marks"), "votes", xxhash64("tree"))
    scored = layouts.withColumn("merit", score)
    candidates = scored.select("host", "merit", explode("marks").alias("mark"))
    best_scores = candidates.groupBy("host", "mark").agg(F.max("merit").alias("merit"))
    ranked_layouts = sort_array(collect_list(struct("merit", "tree")), asc=False)
    return (
        scored.join(best_scores, ["host", "merit"], "left_semi")
        .groupBy("host")
        .agg(ranked_layouts["tree"].alias("trees"))
        .select("host", arrow_udf(_merge_batch, "string")("trees").alias("skeleton"))
    )


def _outline_batch(pages: pa.Array) -> pa.Array:
    rows = []
    for html in pages:
        page = parse(html.as_py(), is_furniture)
        content = "\n".join(block.text for block in find_article_candidates(page))
        shape = Shape.of(page)
        digest = xxhash.xxh3_64_intdigest(content.encode()) >> 1
        rows.append((shape.dumps(), sorted(shape.marks), digest))
    return pa.array(rows, _OUTLINE_TYPE)


def _prune_batch(trees: pa.Array, frequent: pa.Array) -> pa.Array:
    shapes = (
        Shape.loads(t.as_py()).reduced_to(set(f.as_py()))
        for t, f in zip(trees, frequent)
    )
    return pa.array(
        [(shape.dumps(), sorted(shape.marks)) for shape in shapes], _TREE_TYPE
    )


def _merge_batch(groups: pa.Array) -> pa.Array:
    skeletons = (build_skeleton(map(Shape.loads, group.as_py())) for group in groups)
    return pa.array([skeleton.dumps() for skeleton in skeletons], pa.string())


def _align_batch(trees: pa.Array, skeletons: pa.Array) -> pa.Array:
    load_cached = lru_cache(maxsize=256)(Shape.loads)
    aligned = (
        align_blocks(Shape.loads(t.as_py()), load_cached(s.as_py()))
        for t, s in zip(trees, skeletons)
    )
    return pa.array(
        [[position for _, position in blocks] for blocks in aligned],
        pa.list_(pa.int64()),
    )
