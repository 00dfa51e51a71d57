"""Extract the main text of web pages using wrapper induction.

Each page is aligned with the skeleton of its host's wrapper. Constant positions are template;
variable positions are content, unless their markup identifies them as ads, comments or other
boilerplate. Pages are aligned independently, so a very large host does not cause task skew.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length
from pyspark.sql.pandas.types import from_arrow_type

from aerotally.llm.corpus import read_corpus, sanitize_text
from aerotally.llm.dom import parse
from aerotally.llm.frames import with_struct_fields
from aerotally.llm.page_regions import find_article_candidates, is_furniture
from aerotally.llm.tree_matching import Shape, match_page_blocks
from aerotally.llm.wrappers import extract_host, induce_wrappers
from aerotally.operators.broadcast import broadcast_if_small

_EXTRACTION_TYPE = pa.struct({"text": pa.string(), "n_template": pa.int64()})


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and template block count ``n_template``.

    ``wrappers`` is the output of :func:`induce_wrappers`, induced from ``pages`` by default; persist
    it to extract later crawls in a single pass. Pages with no host or no matching wrapper are
    extracted from their markup alone. Null or empty html yields an empty string. Duplicate rows and
    ids are preserved, and other columns are ignored.
    """
    if wrappers is None:
        wrappers = induce_wrappers(pages)
    with_host_df = pages.select(
        "page_id",
        "url",
        extract_host().alias("host"),
        sanitize_text("html").alias("html"),
    )
    joined_df = with_host_df.join(broadcast_if_small(wrappers), "host", "left")
    extract_udf = arrow_udf(_extract_batch, from_arrow_type(_EXTRACTION_TYPE))
    extracted_df = with_struct_fields(
        joined_df, extract_udf("html", "skeleton", "constant", "constant_prose")
    )
    return extracted_df.select("page_id", "url", "text", "n_template")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text, its length, and its number of host template blocks."""
    texts = extract_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template")


def _extract_batch(
    pages: pa.Array, skeletons: pa.Array, constants: pa.Array, prose_constants: pa.Array
) -> pa.Array:
    load_shape = lru_cache(maxsize=256)(Shape.loads)
    rows = []
    for html, skeleton, *constant_lists in zip(
        pages, skeletons, constants, prose_constants
    ):
        constant, constant_prose = (
            set(values.as_py() or ()) for values in constant_lists
        )
        page = parse(html.as_py(), is_furniture)
        positions = (
            match_page_blocks(page, load_shape(skeleton.as_py()))
            if skeleton.is_valid
            else {}
        )
        content = (
            block.text
            for block, is_prose in find_article_candidates(page).items()
            if positions.get(block) not in (constant_prose if is_prose else constant)
        )
        rows.append((" ".join(content), len(constant.intersection(positions.values()))))
    return pa.array(rows, _EXTRACTION_TYPE)
