"""Extract the main text of web pages using DOM paths learned per host.

Single-page heuristics can pick the wrong container, such as a long comment under a short post. Pages
on the same host share templates, so each votes for the paths of its highest-scoring containers, and
the winning paths are used to extract all of them.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.frames import Workspace, temp_column_name, materialize, sanitize_text
from playtally.llm.layout import Layout
from playtally.llm.markup import HEADINGS
from playtally.llm.tasks import apply_arrow_udf

# A page that matches none of its host's paths falls back to its own highest-scoring container.
MAX_PATHS_PER_HOST = 32
# A path is boilerplate if it has this many times fewer distinct texts per page than the article path.
TEMPLATE_REPEAT_THRESHOLD = 4

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PATH_VOTES_SCHEMA = pa.list_(
    pa.struct({"path": pa.string(), "checksum": pa.int64(), "vote": pa.int32()})
)


def url_host(url: str | Column = "url") -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _compute_path_votes(html: str) -> list[tuple[str, int, int]]:
    """Return a text checksum and a vote from 0 to 100 for each candidate article or boilerplate path."""
    layout, path_stats = Layout(html), {}
    candidates = layout.candidates()
    for region in candidates:
        vote = round(100 * (region.score / candidates[0].score) ** 2)
        path_stats.setdefault(region.path, [0, vote])
    for region in layout.regions:
        tag = region.container.tag
        is_identifiable = tag == "h1" or region.name and tag not in HEADINGS
        if (
            region.path in path_stats
            or is_identifiable
            and region.chars
            and not region.is_clutter
        ):
            path_stats.setdefault(region.path, [0, 0])[0] += region.checksum
    return [(path, checksum, vote) for path, (checksum, vote) in path_stats.items()]


def _compute_path_votes_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(_compute_path_votes, pages.to_pylist()), _PATH_VOTES_SCHEMA)


def _top_paths_per_host(paths: DataFrame, order_col: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc(order_col), F.desc("path"))
    )
    return paths.withColumn("place", rank).filter(F.col("place") <= MAX_PATHS_PER_HOST)


def learn_host_paths(pages: DataFrame) -> DataFrame:
    """Return, per ``host``, the article paths with their votes (``winners``) and boilerplate paths (``templates``).

    Votes are deduplicated by path and text, so neither duplicate pages nor a long site-wide notice
    can dominate. Votes are partially aggregated before the shuffle, regardless of host size.
    """
    pages_with_host = pages.select(url_host().alias("host"), "html").filter(
        F.col("host").isNotNull()
    )
    path_votes = apply_arrow_udf(
        pages,
        _compute_path_votes_batch,
        "array<struct<path: string, checksum: long, vote: int>>",
        sanitize_text("html"),
    )
    distinct_texts = (
        pages_with_host.select("host", path_votes.alias("ballot"))
        .select("host", F.inline("ballot"))
        .groupBy("host", "path", "checksum")
        .agg(F.max("vote").alias("vote"), F.count("*").alias("pages"))
    )
    path_stats = distinct_texts.groupBy("host", "path").agg(
        F.sum("vote").alias("votes"),
        F.avg("vote").alias("support"),
        F.sum("pages").alias("pages"),
        (F.count("*") / F.sum("pages")).alias("variety"),
    )
    with Workspace() as workspace:
        path_stats = workspace.table(path_stats)
        ranked_paths = _top_paths_per_host(
            path_stats.filter(F.col("votes") > 0), "votes"
        )
        selected_paths = ranked_paths.filter(
            (F.col("place") == 1) | (F.col("support") >= 80)
        )
        winner_struct = F.struct(
            "place", "variety", F.struct("path", "votes").alias("winner")
        )
        winners = selected_paths.groupBy("host").agg(
            F.array_sort(F.collect_list(winner_struct))
        )
        repetitive_paths = _top_paths_per_host(
            path_stats.filter(F.col("variety") * TEMPLATE_REPEAT_THRESHOLD <= 1),
            "pages",
        )
        template_candidates = repetitive_paths.groupBy("host").agg(
            F.collect_list(F.struct("path", "variety"))
        )
        hosts = winners.join(template_candidates, "host", "left").toDF(
            "host", "elected", "suspects"
        )
        article_distinct_ratio = F.col("elected")[0]["variety"]
        templates = F.filter(
            "suspects",
            lambda candidate: candidate["variety"] * TEMPLATE_REPEAT_THRESHOLD
            <= article_distinct_ratio,
        )
        hosts = hosts.withColumn(
            "templates", F.coalesce(F.array_sort(templates["path"]), F.array())
        )
        article_paths = F.filter(
            "elected.winner",
            lambda winner: ~F.array_contains("templates", winner["path"]),
        )
        return materialize(
            hosts.select(
                "host", F.map_from_entries(article_paths).alias("winners"), "templates"
            )
        )


def _extract_articles(
    pages: pa.Array, winners: pa.Array, templates: pa.Array
) -> pa.Array:
    rows = zip(pages.to_pylist(), winners.to_pylist(), templates.to_pylist())
    texts = [
        Layout(html).article(dict(path_votes or ()), set(template_paths or ()))
        for html, path_votes, template_paths in rows
    ]
    return pa.array(texts, pa.string())


def with_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract each page's article from ``html`` into ``text``, using :func:`learn_host_paths` for its ``url``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are excluded.
    Blocks keep their order and are joined by blank lines, with HTML entities decoded and whitespace
    collapsed. Null pages and pages without an article produce an empty string. A page without a host
    is scored on its own, and duplicate rows are preserved. ``paths`` can come from an earlier crawl.
    Spark broadcasts that table if its stored size is small, and otherwise splits skewed hosts.
    """
    paths = learn_host_paths(pages) if paths is None else paths
    temp_col = temp_column_name()
    host_paths = F.col(temp_col)
    joined = pages.join(
        paths.select(F.struct("*").alias(temp_col)),
        url_host() == host_paths["host"],
        "left",
    )
    text = apply_arrow_udf(
        pages,
        _extract_articles,
        "string",
        sanitize_text("html"),
        host_paths["winners"],
        host_paths["templates"],
    )
    return joined.withColumn("text", text).drop(temp_col)
