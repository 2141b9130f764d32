"""Main-text extraction for web pages by removing boilerplate shared with neighbouring pages.

Pages with similar URL paths on the same host tend to use the same template. Each page's lines are therefore
aligned with those of its nearest neighbours by longest common subsequence, and shared lines are removed. The
alignment shuffles only line hashes, and large hosts are split across as many tasks as needed.
"""

from collections.abc import Sequence
from itertools import pairwise, starmap
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.alignment import lcs_mask
from starwright.llm.frames import broadcast_if_small, with_global_rank
from starwright.llm.html_lines import LineKind, visible_lines
from starwright.llm.workers import make_batch_udf
from starwright.operators.relational import lookup_join
from starwright.sources.scratch import materialize, scratch_scope

# Scheme, user, host (group 1), port, and path with query (group 2). Matches any string.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"


def remove_boilerplate(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    num_neighbours: int = 2,
    check_markup: bool = True,
) -> DataFrame:
    """Return ``key``, ``url``, main ``text``, ``n_lines`` (total visible lines) and ``n_shared`` for each row.

    A line is shared if it aligns with all ``num_neighbours`` nearest pages, or as many as the host has. Using
    more than one neighbour prevents a second copy of an article from removing the text of the first. Pages with
    identical lines count as one. If every line is shared, the page is treated as a duplicate of its neighbours
    and no line counts as shared. The remaining lines are joined with blank lines.

    Differencing alone keeps adverts and comments that vary between pages, and removes paragraphs that
    neighbours quote. With ``check_markup``, explicit markup in the page corrects both cases; see
    ``visible_lines``.

    Null or empty HTML yields empty text. A page with no URL or no other page on its host has no shared lines.
    Ids are passed through, so they may be null or duplicated. Other columns are ignored.
    """
    parsed_html = make_batch_udf(
        _parse_pages, "lines array<string>, kinds array<tinyint>"
    )(html).alias("read")
    parsed = pages.select(
        F.col(key).alias("id"), F.col(url).alias("url"), parsed_html
    ).select("id", "url", "read.*")
    parsed = parsed.withColumns(
        {
            "host": F.lower(F.regexp_extract("url", _URL_PATTERN, 1)),
            "hashes": F.transform("lines", lambda line: F.xxhash64(line)),
        }
    )
    parsed = parsed.withColumn(
        "page",
        F.struct(F.xxhash64("host").alias("host"), F.xxhash64("hashes").alias("lines")),
    )
    parsed = materialize(parsed, "page-lines", compression="zstd")
    with scratch_scope() as scope:
        shared_lines = scope.keep(
            _find_shared_lines(parsed, num_neighbours), "shared-lines"
        )

    def is_content_line(_: Column, line_no: Column) -> Column:
        is_unshared = ~F.coalesce(F.get("shared", line_no), F.lit(False))
        kind = F.get("kinds", line_no)
        return (
            (kind == LineKind.PROSE.value)
            | (is_unshared & (kind == LineKind.UNKNOWN.value))
            if check_markup
            else is_unshared
        )

    return lookup_join(
        parsed, broadcast_if_small(shared_lines, "shared"), ["page"]
    ).select(
        F.col("id").alias(key),
        F.col("url").alias(url),
        F.concat_ws("\n\n", F.filter("lines", is_content_line)).alias("text"),
        F.array_size("lines").alias("n_lines"),
        F.coalesce(F.array_size(F.array_remove("shared", False)), F.lit(0)).alias(
            "n_shared"
        ),
    )


def _parse_pages(pages: pa.Array) -> dict:
    lines, kinds = zip(*map(visible_lines, pages.to_pylist()), strict=True)
    return {"lines": lines, "kinds": kinds}


def _find_shared_lines(parsed: DataFrame, num_neighbours: int) -> DataFrame:
    """Return a per-line boolean mask, ``shared``, for each distinct ``page`` that shares some but not all lines."""
    distinct_pages = parsed.where(
        (F.col("host") != "") & (F.size("hashes") > 0)
    ).groupBy("page")
    distinct_pages = distinct_pages.agg(
        F.min(F.regexp_extract("url", _URL_PATTERN, 2)).alias("path"),
        F.first("hashes").alias("hashes"),
    )
    ranked = with_global_rank(
        distinct_pages, ["page.host", "path", "page.lines"], "rank"
    )

    # When sorted by path, the pages with the longest common prefix come directly before or after each page.
    replicated = ranked.withColumn(
        "step", F.explode(F.sequence(F.lit(-num_neighbours), F.lit(num_neighbours)))
    )
    is_target = F.col("step") == 0
    neighbourhoods = replicated.groupBy("page.host", F.col("rank") + F.col("step")).agg(
        F.max(F.when(is_target, F.col("page"))).alias("page"),
        F.sort_array(
            F.collect_list(F.struct(F.abs("step").alias("distance"), "path", "hashes"))
        ).alias("pages"),
    )

    def align_pages(groups: pa.Array) -> dict:
        paths, hashes = (
            groups.flatten().field(name).to_numpy(zero_copy_only=False)
            for name in ("path", "hashes")
        )
        offsets = groups.offsets.to_numpy()
        spans = starmap(slice, pairwise(offsets - offsets[0]))
        return {
            "shared": [
                _shared_line_mask(paths[span], hashes[span], num_neighbours)
                for span in spans
            ]
        }

    shared_mask = make_batch_udf(align_pages, "shared array<boolean>")("pages")[
        "shared"
    ]
    aligned = neighbourhoods.where(F.isnotnull("page") & (F.size("pages") > 1)).select(
        "page", shared_mask.alias("shared")
    )
    return aligned.where(
        F.array_contains("shared", True) & F.array_contains("shared", False)
    )


def _shared_line_mask(
    paths: Sequence[str], line_hashes: Sequence[np.ndarray], num_neighbours: int
) -> np.ndarray:
    """Flag the first page's lines that align with all its nearest neighbours, chosen by longest common path prefix."""
    nearest = sorted(
        range(1, len(paths)), key=lambda i: -len(commonprefix([paths[0], paths[i]]))
    )
    return np.logical_and.reduce(
        [lcs_mask(line_hashes[0], line_hashes[i]) for i in nearest[:num_neighbours]]
    )
