"""Main content extraction for web pages, using per-host voting on the article's DOM path.

The first pass scores each page's containers and casts a vote for the generalised path of the best one.
The second pass parses each page again and extracts the text under its host's top-voted path. This finds
the article even when it is shorter than the unmarked boilerplate around it.
"""

from collections.abc import Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.llm.arrays import map_texts
from clubstats.llm.corpus import null_to_empty, make_temp_column_names, materialize
from clubstats.llm.page_outline import Container, Outline, parse_outline

# Fraction of a container's score propagated to its parent, which ranks higher if no child has this share of the text.
PARENT_SHARE = 0.7
ARTICLE_BONUS = 2

# Keep multiple paths per host, since a host may use several page templates.
N_TOP_PATHS = 4


def _score_containers(outline: Outline) -> list[float]:
    """Score each container. An article, or a headline with a single body, gets its full subtree weight and a bonus."""
    subtree_weights, base_scores, scores = {}, {}, []
    for container in reversed(outline.containers):
        child_ids = [id(child) for child in container.children]
        subtree_weights[id(container)] = total_weight = container.weight + sum(
            subtree_weights[child_id] for child_id in child_ids
        )
        is_article_like = (
            container.is_article
            or container.has_headline
            and sum(subtree_weights[child_id] != 0 for child_id in child_ids) <= 1
        )
        score = (
            total_weight
            if is_article_like
            else container.weight
            + PARENT_SHARE * sum(base_scores[child_id] for child_id in child_ids)
        )
        base_scores[id(container)] = score
        has_bonus = is_article_like and container is not outline.containers[0]
        scores.append(ARTICLE_BONUS * max(score, 0.5) if has_bonus else score)
    return scores[::-1]


def _select_best_container(outline: Outline, votes: Mapping[str, int]) -> Container:
    """Return the container whose path has the most votes, breaking ties by highest score and then document order."""
    scored = zip(outline.containers, _score_containers(outline))
    return max(
        scored, key=lambda pair: (votes.get(pair[0].path, 0) if votes else 0, pair[1])
    )[0]


def page_text(html: str, votes: Mapping[str, int]) -> str:
    """Extract the main text of a page, given the vote counts of its host's top paths."""
    outline = parse_outline(html)
    return outline.text_of(_select_best_container(outline, votes))


def _compute_path_vote(html: str) -> tuple[str, int] | None:
    outline = parse_outline(html)
    best_container = _select_best_container(outline, {})
    text = outline.text_of(best_container)
    return (
        (best_container.path, xxhash.xxh3_64_intdigest(text.encode()) >> 1)
        if text
        else None
    )


def _compute_path_votes(htmls: pa.Array) -> pa.Array:
    return pa.array(
        map(_compute_path_vote, htmls.to_pylist()),
        pa.struct({"path": pa.string(), "content": pa.int64()}),
    )


def extract_host(url: Column | str = "url") -> Column:
    """Return the lowercase host of a URL without the ``www.`` prefix, or null if there is no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^:/?#\s]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


def find_top_paths(pages: DataFrame, n_paths: int = N_TOP_PATHS) -> DataFrame:
    """Return the paths with the most ``votes`` per ``host`` as ``winners``, breaking ties by path name.

    Votes are deduplicated by the text of the best container, so neither duplicate pages nor a long
    site-wide notice can dominate. Pages without a host or without text are ignored.
    """
    vote = map_texts(_compute_path_votes, "path string, content long", "html")
    page_votes = (
        pages.select(extract_host().alias("host"), vote.alias("ballot"))
        .dropna()
        .select("host", "ballot.*")
    )
    vote_counts = (
        page_votes.distinct().groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    )
    top_paths = vote_counts.withColumn("rank", rank).where(F.col("rank") <= n_paths)
    return materialize(
        top_paths.groupBy("host").agg(
            F.sort_array(F.collect_list(F.struct("path", "votes"))).alias("winners")
        )
    )


def extract_article_text(
    pages: DataFrame, top_paths: DataFrame | None = None
) -> DataFrame:
    """Add each page's article as ``text``, one block per line, with HTML entities decoded and whitespace collapsed.

    ``top_paths`` may be the output of ``find_top_paths`` for an earlier crawl; by default it is computed
    from ``pages``. A page with no host, or with none of its host's top paths, falls back to its own best
    container. Null or empty ``html``, or a page without an article, produces an empty string. Pages are
    parsed in full regardless of length or depth. All rows are preserved, including duplicates, and an
    existing ``text`` column is replaced.
    """

    def extract_batch(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        votes = (
            {entry["path"]: entry["votes"] for entry in host_paths or ()}
            for host_paths in paths.to_pylist()
        )
        return pa.array(map(page_text, htmls.to_pylist(), votes), pa.string())

    host_col, paths_col = make_temp_column_names(pages, "host", "paths")
    top_paths = (
        (find_top_paths(pages) if top_paths is None else top_paths)
        .select("host", "winners")
        .toDF(host_col, paths_col)
    )
    text = F.arrow_udf(extract_batch, "string").asNondeterministic()(
        null_to_empty("html"), paths_col
    )
    return (
        pages.join(top_paths, extract_host() == F.col(host_col), "left")
        .withColumn("text", text)
        .drop(host_col, paths_col)
    )
