"""Extract the main text of web pages using gradient-boosted trees over DOM nodes.

The model predicts the log odds that each element or text block contains main text, based on its
subtree's density, attribute keywords, depth and siblings. The predictions are then decoded jointly
over the DOM tree, so descendants of a dropped element are never kept.
"""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ballotlink.llm.arrays import sizes_to_offsets
from ballotlink.llm.boosting import BoostedTrees, fit_trees
from ballotlink.llm.dom_features import DomForest
from ballotlink.llm.page_layouts import generate_training_pages
from ballotlink.llm.tasks import make_batched_udf, sanitize_text

NUM_SYNTHETIC_PAGES = 1500


def _fit(pages: Sequence[tuple[str, str]]) -> BoostedTrees:
    forest = DomForest(html for html, _ in pages)
    main_blocks = [set(main_text.split("\n")) for _, main_text in pages]
    is_main = [
        text in main_blocks[page]
        for page, text in zip(forest.page, forest.texts.to_pylist())
    ]
    return fit_trees(
        forest.features(), forest.within(np.array(is_main) & forest.is_text) > 0
    )


@cache
def general_extractor() -> BoostedTrees:
    """Train a site-agnostic model on ``NUM_SYNTHETIC_PAGES`` random layouts, in a few seconds."""
    return _fit(generate_training_pages(NUM_SYNTHETIC_PAGES))


def train_extractor(annotated_df: DataFrame, max_examples: int = 2000) -> BoostedTrees:
    """Train a model on synthetic pages plus up to ``max_examples`` rows of ``html`` and ``text``.

    ``text`` holds the main text blocks, one per line, as :func:`with_main_text` would return them.
    """
    pages = annotated_df.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    sample = pages.orderBy(xxhash64("html", "text")).limit(max_examples).collect()
    return _fit([*generate_training_pages(NUM_SYNTHETIC_PAGES), *sample])


def main_texts(pages: pa.Array, model: BoostedTrees) -> pa.Array:
    """Return each page's main text blocks in document order, one per line."""
    forest = DomForest(pages.to_pylist())
    is_main = forest.decode(model.logits(forest.features())) & forest.is_text
    offsets = sizes_to_offsets(is_main)[forest.page_offsets]
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, forest.texts.filter(is_main)), "\n"
    )


def with_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a ``text`` column with the main text of the untruncated ``html``, minus boilerplate.

    Block elements and ``<br>`` end a block. Within a block, character references are decoded and
    whitespace is collapsed. Malformed markup is parsed on a best-effort basis. Null or empty HTML,
    or a page without main text, produces an empty string. Rows are processed independently, so
    duplicates and null ids are preserved. An existing ``text`` column is replaced and other columns
    are preserved. Empty input produces empty output.
    """
    extract_fn = partial(main_texts, model=model or general_extractor())
    return pages.withColumn(
        "text",
        make_batched_udf(pages.sparkSession, extract_fn, "string")(
            sanitize_text("html")
        ),
    )
