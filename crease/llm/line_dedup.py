"""Remove boilerplate lines by how common they are on their own site.

A line's frequency is the number of the site's pages that contain it divided
by all pages of the site, so a menu line of a small site is found as surely as
one of a large site, and a phrase that is merely common on the whole web stays.
Pages with the same lines are one page in both numbers, however often they were
copied: a copied page says nothing about what the site repeats.  Two pages are
enough evidence where they are a large enough part of their site.

Near copies do count one by one, and their common lines may look like
boilerplate.  A page that would lose most of its words is therefore left whole.

Rows: NULL texts stay NULL and count as no page.  Rows without a site have
nothing to be compared with and stay as they are.  Blank lines are never
boilerplate.  Repeated rows get the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.columns import fresh_name, words
from crease.session import ensure_checkpoint_dir

RATIO = 0.02
BROADCAST_BYTES = 32 << 20

_LINE_KEYS = "transform(split({text}, '\\n'), x -> IF(x RLIKE '[^ \\\\x09-\\\\x0D]', xxhash64(trim(x)), NULL))"


def boilerplate_lines(docs: DataFrame, site: str, text: str, ratio: float = RATIO) -> DataFrame:
    """Per site, the keys of the lines on several pages and on more than ``ratio`` of its distinct pages.

    A site's list holds at most (mean lines per page / ratio) keys, because each
    listed line uses up that share of all its lines.
    """
    keys = F.array_compact(F.array_distinct(F.expr(_LINE_KEYS.format(text="text"))))
    pages = (docs.where(F.col(site).isNotNull() & F.col(text).isNotNull())
             .select(F.col(site).alias("site"), F.col(text).alias("text"))
             .select("site", keys.alias("lines")).withColumn("page", F.xxhash64("lines")))
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("pages_of_site"))
    with_line = (pages.select("site", "page", F.explode_outer("lines").alias("line"))
                 .where(F.col("line").isNotNull())
                 .groupBy("site", "line").agg(F.count_distinct("page").alias("pages"))
                 .where(F.col("pages") > 1))
    return (with_line.join(totals, "site")
            .where(F.col("pages") > ratio * F.col("pages_of_site"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO,
                     dropped: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``; ``dropped`` names a column for their number."""
    ensure_checkpoint_dir(docs.sparkSession)
    site_key, found, rest = (fresh_name(docs, stem) for stem in ("site", "lines", "rest"))
    listed = boilerplate_lines(docs, site, text, ratio).toDF(site_key, found).checkpoint()
    n_bytes = listed.agg(F.sum(F.size(found) * 8 + F.octet_length(F.col(site_key).cast("string")) + 32)).first()[0] or 0
    if n_bytes <= BROADCAST_BYTES:
        listed = F.broadcast(listed)
    keep = F.expr(f"filter(split(`{text}`, '\\n'), x -> x NOT RLIKE '[^ \\\\x09-\\\\x0D]' "
                  f"OR NOT array_contains(`{found}`, xxhash64(trim(x))))")
    out = docs.join(listed, docs[site] == F.col(site_key), "left").withColumn(
        rest, F.when(F.col(found).isNotNull(), F.array_join(keep, "\n")))
    cut = F.col(rest).isNotNull() & (2 * F.size(words(F.col(rest))) >= F.size(words(F.col(text))))
    columns = [F.when(cut, F.col(rest)).otherwise(F.col(text)).alias(c) if c == text else F.col(f"`{c}`")
               for c in docs.columns]
    if dropped:
        lines = F.size(F.split(F.col(text), "\n")) - F.size(F.split(F.col(rest), "\n"))
        columns.append(F.when(cut, lines).otherwise(0).cast("long").alias(dropped))
    return out.select(*columns)
