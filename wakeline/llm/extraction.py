"""Extract the main text of web pages by detecting and removing each site's template."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm import markup
from wakeline.llm.frames import unwrap_columns, wrap_columns
from wakeline.llm.url_filter import url_host
from wakeline.llm.words import clean_text
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize


def extract_main_text(
    pages: DataFrame,
    *,
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 3,
    min_share: float = 0.005,
    site_wide_share: float = 0.8,
    trust_markup: bool = True,
) -> DataFrame:
    """Add a `text` column with the article's blocks in page order, whitespace-normalized and joined by blank lines.

    Each block element's subtree is hashed and counted across the pages of its host, with duplicate articles counted
    once. A subtree on at least `min_pages` pages is removed as boilerplate, regardless of host size. Bare paragraphs
    and headings, which articles can legitimately share, must appear on twice `min_pages` pages and on
    `site_wide_share` of the host. The same applies to containers inside the article that resemble its paragraphs or
    make up most of it, as with revisions of one article.

    Ads, teasers and reader comments vary between pages, but their containers do not. Containers are therefore also
    hashed and counted without their text, as slots. A slot on twice `min_pages` pages is removed if it is outside the
    article on `site_wide_share` of them, even from a page where it is larger than the article.

    Frequency counts cannot detect the template of a host with few pages, or a changing ad within the article. With
    `trust_markup`, remaining elements marked as boilerplate by tag, role or exact class name are also removed.
    `min_share` does not affect the result: subtrees on that share of a host's pages are stored once per host, while
    rarer containers are joined to the pages that contain them.

    Null or empty HTML produces empty text. Pages without a host belong to no site. Malformed, very long or deeply
    nested markup is parsed in full. Duplicate rows are preserved, empty input produces an empty result, and an
    existing `text` column is overwritten.
    """
    host = url_host(F.col(url_col))
    df = wrap_columns(
        pages,
        site=F.when(host != "", F.xxhash64(host)),
        url=F.col(url_col),
        html=clean_text(html_col),
    )
    df = df.withColumn("page", F.xxhash64("site", "html"))
    with_site = df.filter(F.col("site").isNotNull())
    templates, containers = _detect_site_templates(
        with_site, min_pages, min_share, site_wide_share, trust_markup
    )

    @F.arrow_udf("string")
    def extract_text(
        htmls: pa.Array,
        sites: pa.Array,
        subtrees: pa.Array,
        site_wide: pa.Array,
        page_containers: pa.Array,
    ) -> pa.Array:
        texts, templates_by_site = [], {}
        for i, site in enumerate(sites.to_pylist()):
            if site not in templates_by_site:
                templates_by_site[site] = dict(
                    zip(subtrees[i].as_py() or (), site_wide[i].as_py() or ())
                )
            rare = dict.fromkeys(page_containers[i].as_py() or (), False)
            recurring = (
                rare | templates_by_site[site] if rare else templates_by_site[site]
            )
            texts.append(
                markup.extract_page_text(htmls[i].as_py(), recurring, trust_markup)
            )
        return pa.array(texts, pa.string())

    df = lookup_join(df, containers, ["page"], "left", spread_by=["url"])
    joined = lookup_join(df, templates, ["site"], "left", spread_by=["url", "page"])
    # Marked non-deterministic only so that downstream expressions reuse the column instead of re-evaluating the UDF.
    text = extract_text.asNondeterministic()(
        "html", "site", "template.subtree", "template.site_wide", "boxes"
    )
    return unwrap_columns(joined, text=text)


def _detect_site_templates(
    df: DataFrame,
    min_pages: int,
    min_share: float,
    site_wide_share: float,
    trust_markup: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return each `site`'s `template` (`subtree` hashes with a `site_wide` flag) and each `page`'s `boxes`.

    Template size is bounded regardless of site size, at 1 / `min_share` times the number of subtrees per page.
    `boxes` holds the page's recurring containers that are too rare to include in the template.
    """

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = [
                markup.compute_subtree_hashes(html.as_py(), trust_markup)
                for html in batch["html"]
            ]
            hashes = pa.array(
                hashed,
                pa.struct(
                    {"story": pa.int64()} | dict.fromkeys(fields, pa.list_(pa.int64()))
                ),
            )
            yield pa.record_batch(
                [batch["site"], batch["page"], *hashes.flatten()],
                ["site", "page", "story", *fields],
            )

    fields = markup.PageHashes._fields[1:]
    schema = ", ".join(
        [
            "site long, page long, story long",
            *(f"{name} array<long>" for name in fields),
        ]
    )
    hashed = materialize(
        df.select("site", "page", "html").mapInArrow(hash_subtrees, schema)
    )
    site_counts = hashed.groupBy("site").agg(
        F.count_distinct("story").alias("site_pages")
    )
    occurrences = hashed.select("site", "story", F.explode("subtrees").alias("subtree"))
    counts = occurrences.groupBy("site", "subtree").agg(
        F.count_distinct("story").alias("pages")
    )
    n_pages = F.col("pages")
    n_site_pages = F.col("site_pages")
    is_site_wide = (n_pages >= 2 * min_pages) & (
        n_pages >= site_wide_share * n_site_pages
    )
    counts = counts.filter(n_pages >= min_pages).union(
        _detect_template_slots(hashed, 2 * min_pages, site_wide_share)
    )
    recurring = lookup_join(
        materialize(counts), site_counts, ["site"], spread_by=["subtree"]
    )
    is_frequent = is_site_wide | (n_pages >= min_share * n_site_pages)
    template = F.collect_list(
        F.struct("subtree", is_site_wide.alias("site_wide"))
    ).alias("template")
    rare = materialize(recurring.filter(~is_frequent).select("site", "subtree"))
    containers = hashed.select(
        "site", "page", F.explode(F.concat("boxes", "slots")).alias("subtree")
    )
    containers = lookup_join(
        containers, rare, ["site", "subtree"], "left_semi", spread_by=["page"]
    )
    return (
        materialize(recurring.filter(is_frequent).groupBy("site").agg(template)),
        materialize(
            containers.groupBy("page").agg(F.collect_set("subtree").alias("boxes"))
        ),
    )


def _detect_template_slots(
    hashed: DataFrame, min_pages: int, min_outside_share: float
) -> DataFrame:
    """Return each `site`'s template slots as `subtree`, with their `pages` count.

    A slot must appear on at least `min_pages` pages and be outside the article on `min_outside_share` of them.
    """
    slots = hashed.select(
        "site", "story", "story_slots", F.explode("slots").alias("subtree")
    )
    is_outside = F.bool_and(~F.array_contains("story_slots", F.col("subtree"))).alias(
        "is_beside"
    )
    flags = slots.groupBy("site", "subtree", "story").agg(is_outside)
    counts = flags.groupBy("site", "subtree").agg(
        F.count("*").alias("pages"), F.count_if("is_beside").alias("beside")
    )
    n_pages = F.col("pages")
    return counts.filter(
        (n_pages >= min_pages) & (F.col("beside") >= min_outside_share * n_pages)
    ).drop("beside")
